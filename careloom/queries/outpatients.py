"""Outpatient record cleaning and feature engineering queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.operators import clinical, populations
from careloom.queries import inputs
from careloom.queries.inputs import RECORDS_SQL
from careloom.session import resolve_output_location, run_concurrently
from careloom.sources.clinical import ClinicalTables, read_clinical_tables
from careloom.sources.tables import read_table, save_table

PARSE_ENCOUNTER_TIMES_SQL = f"""
WITH {RECORDS_SQL}
SELECT encounter_id, member_id,
       CASE WHEN encounter_time IS NULL THEN 'invalid' WHEN length(t) = 10 THEN 'date'
            WHEN length(t) = 19 THEN 'timestamp' ELSE 'zoned' END AS layout,
       encounter_time, encounter_time::DATE AS encounter_date,
       (encounter_time::DATE - min(encounter_time::DATE) OVER (PARTITION BY member_id))::INT
           AS days_since_first
FROM timed_encounters"""


def parse_encounter_times(spark: SparkSession, warehouse: str) -> DataFrame:
    """Parse mixed-format encounter times into UTC timestamps and per-member day offsets."""
    return clinical.encounter_times(read_table(spark, warehouse, "encounters"))


CLEAN_LAB_RESULTS_SQL = f"WITH {RECORDS_SQL} SELECT * FROM labs"


def clean_lab_results(spark: SparkSession, warehouse: str) -> DataFrame:
    """Parse lab results as numbers and drop non-numeric results."""
    return clinical.clean_labs(read_table(spark, warehouse, "lab_results"))


MEMBER_SOURCE_OVERLAP_SQL = f"""
WITH {RECORDS_SQL},
flags AS (
    SELECT bool_or(source = 'diagnosis') AS has_diagnosis, bool_or(source = 'lab') AS has_lab,
           bool_or(source = 'medication') AS has_medication
    FROM records GROUP BY member_id
)
SELECT *, count(*) AS members, count(*) / (SELECT count(*) FROM flags) AS share
FROM flags GROUP BY has_diagnosis, has_lab, has_medication"""


def member_source_overlap(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the members with each combination of diagnoses, numeric labs and medications."""
    tables = read_clinical_tables(spark, warehouse)
    diagnosed_encounter_ids = tables.encounter_diagnoses.select(
        "encounter_id"
    ).distinct()
    sources = {
        "has_diagnosis": tables.encounters.join(
            diagnosed_encounter_ids, "encounter_id"
        ),
        "has_lab": clinical.clean_labs(tables.lab_results),
        "has_medication": tables.medication_orders,
    }
    return populations.compute_overlap(sources, "member_id")


SAMPLE_MEMBERS_BY_ID_SQL = r"""
WITH tagged AS (
    SELECT member_id, 'encounter' AS kind FROM encounters
    UNION ALL
    SELECT member_id, 'diagnosis' FROM encounter_diagnoses JOIN encounters USING (encounter_id)
    UNION ALL SELECT member_id, 'lab' FROM lab_results
    UNION ALL SELECT member_id, 'order' FROM medication_orders
)
SELECT member_id, count(*) FILTER (kind = 'encounter') AS encounter_rows,
       count(*) FILTER (kind = 'diagnosis') AS diagnosis_rows,
       count(*) FILTER (kind = 'lab') AS lab_rows, count(*) FILTER (kind = 'order') AS order_rows
FROM tagged WHERE try_cast(regexp_extract(member_id, '^\d{9}') AS BIGINT) % 17 = 0
GROUP BY member_id"""


def sample_members_by_id(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Save all records for a deterministic 1-in-17 member sample and count rows per member."""
    sample_dir = f"{resolve_output_location(spark, output)}/member_sample"
    sample = clinical.sample_members(read_clinical_tables(spark, warehouse))._asdict()
    writes = (
        partial(save_table, sample[name], f"{sample_dir}/{name}.parquet")
        for name in sample
    )
    return clinical.count_rows_per_member(
        ClinicalTables(*run_concurrently(spark, writes))
    )


CLINICAL_FEATURES_SQL = f"""
WITH {RECORDS_SQL}
SELECT member_id, source, item_name AS feature_name,
       CASE WHEN source = 'lab' THEN avg(lab_value) ELSE count(*) END AS feature_value
FROM records WHERE item_name IS NOT NULL GROUP BY member_id, source, item_name"""


def clinical_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return per-member diagnosis counts, medication counts and mean lab values in long format."""
    return clinical.clinical_features(inputs.read_clinical_records(spark, warehouse))


def listed_features(
    spark: SparkSession, warehouse: str, fold_case: bool = True
) -> DataFrame:
    """Return the `clinical_features` rows that match the filter lists."""
    code_lists = read_table(spark, warehouse, "code_lists")
    tables = read_clinical_tables(spark, warehouse)
    filtered_records = clinical.listed_clinical_records(tables, code_lists, fold_case)
    return clinical.clinical_features(filtered_records)


FILTER_ENTRIES_SQL = """
filter_entries AS (
    SELECT DISTINCT lower(code) AS entry,
           CASE list_name WHEN 'dx_filter' THEN 'diagnosis' WHEN 'lab_filter' THEN 'lab'
                          WHEN 'drug_filter' THEN 'medication' END AS entry_source
    FROM code_lists
)"""

CLINICAL_FEATURE_VECTORS_SQL = f"""
WITH {FILTER_ENTRIES_SQL},
numbered AS (
    SELECT *, (dense_rank() OVER (ORDER BY feature_name, source) - 1)::INT AS feature_index
    FROM ({CLINICAL_FEATURES_SQL})
    JOIN filter_entries ON entry = lower(feature_name) AND entry_source = source
)
SELECT member_id, (SELECT max(feature_index) + 1 FROM numbered) AS width,
       list(feature_index ORDER BY feature_index) AS feature_indices,
       list(feature_value ORDER BY feature_index) AS feature_values
FROM numbered GROUP BY member_id"""


def clinical_feature_vectors(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build one sparse vector per member from the features that match the filter lists."""
    vectors, num_features = clinical.feature_vectors(listed_features(spark, warehouse))
    return vectors.select(
        "member_id", F.lit(num_features).alias("width"), *vectors.columns[1:]
    )


EXACT_CASE_FEATURES_SQL = f"""
WITH {FILTER_ENTRIES_SQL}
SELECT member_id, source, feature_name, feature_value
FROM ({CLINICAL_FEATURES_SQL})
JOIN filter_entries ON entry = feature_name AND entry_source = source"""


def exact_case_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Filter `clinical_features` by case-sensitive name match against lowercased list entries."""
    return listed_features(spark, warehouse, fold_case=False)
