"""Type 2 diabetes phenotyping queries: cases, controls and supporting evidence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.codes import matches_codes
from careloom.operators import clinical, metrics, phenotype
from careloom.operators.joins import join_salted
from careloom.operators.phenotype import PhenotypeRules
from careloom.queries import inputs
from careloom.queries.inputs import RECORDS_SQL
from careloom.sources.clinical import ClinicalTables, read_clinical_tables
from careloom.sources.tables import read_table

PHENOTYPE_SQL = f"""{RECORDS_SQL},
thresholds AS (
    SELECT code AS result_name, min(if(list_name = 'a1c_lab', 6, 110))::DOUBLE AS threshold
    FROM code_lists WHERE list_name IN ('a1c_lab', 'glucose_lab') GROUP BY code
),
findings AS (
    SELECT member_id, event_time, lab_value >= threshold AS abnormal,
           if(source = 'diagnosis', item_name, NULL) AS dx,
           if(source = 'lab', lower(item_name), NULL) AS test,
           if(source = 'medication', lower(item_name), NULL) AS drug
    FROM records LEFT JOIN thresholds ON result_name = item_name
),
evidence AS (
    SELECT member_id,
           count(*) FILTER (dx IN (SELECT code FROM code_lists WHERE list_name = 'type1_dx')) > 0
               AS has_type1_dx,
           count(*) FILTER (dx IN (SELECT code FROM code_lists WHERE list_name = 'type2_dx')) > 0
               AS has_type2_dx,
           count(*) FILTER (dx IN (SELECT code FROM code_lists WHERE list_name = 'related_dx')
                            OR dx LIKE '250%') > 0 AS has_related_dx,
           count(*) FILTER (abnormal) > 0 AS has_abnormal_lab,
           count(*) FILTER (test LIKE '%glucose%') AS glucose_tests,
           min(event_time) FILTER (
               drug IN (SELECT code FROM code_lists WHERE list_name = 'type1_drug')) AS first_type1,
           min(event_time) FILTER (
               drug IN (SELECT code FROM code_lists WHERE list_name = 'type2_drug')) AS first_type2
    FROM findings GROUP BY member_id
),
judged AS (
    SELECT *,
           CASE WHEN NOT has_type2_dx THEN NULL
                WHEN first_type1 IS NULL THEN 'no_type1_drug'
                WHEN first_type2 IS NULL THEN 'no_type2_drug'
                WHEN first_type2 < first_type1 THEN 'type2_drug_first' END AS branch,
           glucose_tests > 0 AND NOT has_abnormal_lab AND NOT has_related_dx AS is_control,
           CASE WHEN branch IS NOT NULL THEN 1 WHEN is_control THEN 2 ELSE 3 END AS label
    FROM evidence
)"""

ABNORMAL_LABS_SQL = f"""
WITH {PHENOTYPE_SQL}
SELECT member_id, date_resulted, result_name, lab_value, threshold
FROM labs JOIN thresholds USING (result_name) WHERE lab_value >= threshold"""


def abnormal_labs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return glucose and A1c results at or above their diagnostic thresholds."""
    labs = clinical.clean_labs(read_table(spark, warehouse, "lab_results"))
    return phenotype.filter_abnormal_labs(
        labs, inputs.load_phenotype_rules(spark, warehouse)
    )


def _filter_diagnoses_by_rules(
    tables: ClinicalTables, rules: PhenotypeRules
) -> DataFrame:
    diagnoses = tables.encounter_diagnoses.filter(
        rules.bears_on_diagnosis(F.col("code_id"))
    )
    return clinical.diagnosis_records(tables.encounters, diagnoses)


def _filter_orders_by_rules(orders: DataFrame, rules: PhenotypeRules) -> DataFrame:
    return clinical.medication_records(
        orders.filter(rules.bears_on_drug(F.col("drug_name")))
    )


FIRST_DRUG_ORDER_SQL = f"""
WITH {PHENOTYPE_SQL}
SELECT member_id, first_type1, first_type2,
       coalesce(first_type2 < first_type1, false) AS type2_first
FROM evidence WHERE coalesce(first_type1, first_type2) IS NOT NULL"""


def first_drug_order(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each member's earliest type 1 and type 2 drug order times, and which came first."""
    rules = inputs.load_phenotype_rules(spark, warehouse)
    orders = _filter_orders_by_rules(
        read_table(spark, warehouse, "medication_orders"), rules
    )
    return phenotype.first_drug_orders(phenotype.build_member_evidence(orders, rules))


PHENOTYPE_CASES_SQL = f"""
WITH {PHENOTYPE_SQL}
SELECT member_id, branch, has_type1_dx FROM judged WHERE branch IS NOT NULL"""


def phenotype_cases(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return type 2 diabetes cases with the rule branch that each one matched."""
    tables = read_clinical_tables(spark, warehouse)
    rules = inputs.load_phenotype_rules(spark, warehouse)
    records = _filter_diagnoses_by_rules(tables, rules).union(
        _filter_orders_by_rules(tables.medication_orders, rules)
    )
    return phenotype.select_cases(
        phenotype.build_member_evidence(records, rules), rules
    )


PHENOTYPE_CONTROLS_SQL = f"""
WITH {PHENOTYPE_SQL}
SELECT member_id, glucose_tests FROM judged WHERE is_control"""


def phenotype_controls(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return members with a glucose test, no abnormal labs and no diabetes-related diagnoses."""
    tables = read_clinical_tables(spark, warehouse)
    rules = inputs.load_phenotype_rules(spark, warehouse)
    records = _filter_diagnoses_by_rules(tables, rules).union(
        clinical.lab_records(tables.lab_results)
    )
    return phenotype.select_controls(phenotype.build_member_evidence(records, rules))


PHENOTYPE_LABELS_SQL = f"WITH {PHENOTYPE_SQL} SELECT member_id, label FROM judged"


def phenotype_labels(spark: SparkSession, warehouse: str, **rule_options) -> DataFrame:
    """Label each member as a case (1), a control (2) or unknown (3)."""
    rules = inputs.load_phenotype_rules(spark, warehouse, **rule_options)
    evidence = phenotype.build_member_evidence(
        inputs.read_clinical_records(spark, warehouse), rules
    )
    return phenotype.labels(evidence, rules)


STRICT_PHENOTYPE_LABELS_SQL = f"""
WITH {PHENOTYPE_SQL}
SELECT member_id,
       CASE WHEN label = 1 AND NOT has_type1_dx THEN 1 WHEN is_control THEN 2 ELSE 3 END AS label
FROM judged"""


def strict_phenotype_labels(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return `phenotype_labels`, excluding members with any type 1 diagnosis from the cases."""
    return phenotype_labels(spark, warehouse, exclude_type1_patients=True)


PHENOTYPE_FUNNEL_SQL = f"""
WITH {PHENOTYPE_SQL},
stages AS (
    SELECT count(*) AS "all", count(*) FILTER (has_type2_dx) AS type2_dx,
           count(*) FILTER (branch = 'no_type1_drug') AS no_type1_drug,
           count(*) FILTER (branch = 'no_type2_drug') AS no_type2_drug,
           count(*) FILTER (branch = 'type2_drug_first') AS type2_drug_first,
           count(*) FILTER (glucose_tests > 0) AS glucose_tested,
           count(*) FILTER (glucose_tests > 0 AND NOT has_abnormal_lab) AS never_abnormal,
           count(*) FILTER (label = 2) AS control, count(*) FILTER (label = 3) AS "unknown"
    FROM judged
)
SELECT * FROM stages UNPIVOT (members FOR stage IN (COLUMNS(*)))"""


def phenotype_funnel(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report attrition: the members remaining at each step of the case and control rules."""
    rules = inputs.load_phenotype_rules(spark, warehouse)
    evidence = phenotype.build_member_evidence(
        inputs.read_clinical_records(spark, warehouse), rules
    )
    return phenotype.compute_funnel(evidence, rules)


LAB_TEST_AUC_SQL = f"""
WITH {PHENOTYPE_SQL},
ranked AS (
    SELECT result_name, has_type2_dx,
           rank() OVER (PARTITION BY result_name ORDER BY lab_value)
               + (count(*) OVER (PARTITION BY result_name, lab_value) - 1) / 2 AS mid_rank
    FROM labs JOIN evidence USING (member_id) WHERE result_name IS NOT NULL
)
SELECT result_name, count(*) FILTER (has_type2_dx) AS positives,
       count(*) FILTER (NOT has_type2_dx) AS negatives,
       (sum(mid_rank) FILTER (has_type2_dx) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY result_name"""


def lab_test_auc(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the ROC AUC of each lab test as a predictor of a type 2 diagnosis."""
    tables = read_clinical_tables(spark, warehouse)
    rules = inputs.load_phenotype_rules(spark, warehouse)
    type2_dx = tables.encounter_diagnoses.filter(
        matches_codes(F.col("code_id"), rules.type2_dx)
    )
    diagnosed_members = (
        tables.encounters.join(
            type2_dx.select("encounter_id").distinct(), "encounter_id"
        )
        .select("member_id", F.lit(1).alias("label"))
        .distinct()
    )
    labs = clinical.clean_labs(tables.lab_results).filter(
        F.col("result_name").isNotNull()
    )
    labelled_labs = join_salted(labs, diagnosed_members, ["member_id"], "left").fillna(
        {"label": 0}
    )
    return metrics.roc_auc(labelled_labs, ["result_name"], "lab_value")
