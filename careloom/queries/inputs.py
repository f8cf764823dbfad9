"""Conformed inputs shared by the queries, as DataFrames and as SQL CTEs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.operators.clinical import clinical_records
from careloom.operators.features import conform_feature_map
from careloom.operators.phenotype import PhenotypeRules
from careloom.operators.timeline import conform_events
from careloom.session import repartition_scan
from careloom.sources.clinical import read_clinical_tables
from careloom.sources.sparse_text import (
    DEFAULT_WIDTH,
    parse_sparse_lines,
    select_well_formed_samples,
)
from careloom.sources.tables import read_table

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

EVENT_LOG_SQL = r"""
event_log AS (
    SELECT patient_id, event_id, event_description, event_value,
           CASE WHEN regexp_full_match(event_date, '\d{4}-\d\d-\d\d') AND event_date >= '0001'
                THEN try_cast(event_date AS DATE) END AS event_date,
           nullif(regexp_extract(event_id, '^(DIAG|DRUG|LAB)'), '') AS domain,
           CASE WHEN patient_id IN (SELECT patient_id FROM mortality_events)
                THEN 'dead' ELSE 'alive' END AS cohort
    FROM patient_events
),
feature_map AS (
    SELECT code AS event_id, min(idx) AS feature_index
    FROM code_lists WHERE list_name = 'feature_map' GROUP BY code
)"""


def read_event_log(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Read the patient events, with dates parsed, and the mortality events."""
    events = conform_events(read_table(spark, warehouse, "patient_events"))
    return events, read_table(spark, warehouse, "mortality_events")


def feature_map(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the ``event_id`` to ``feature_index`` mapping from the warehouse's code lists."""
    code_lists = read_table(spark, warehouse, "code_lists")
    return conform_feature_map(code_lists.filter(F.col("list_name") == "feature_map"))


RECORDS_SQL = rf"""
encounter_texts AS (
    SELECT *, encounter_datetime AS t,
           regexp_full_match(t, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){{2}}'
               || '|T([01]\d|2[0-3])(:[0-5]\d){{2}}(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00)))?')
               AND t >= '0001' AS laid_out
    FROM encounters
),
timed_encounters AS (
    SELECT encounter_id, member_id, t,
           CASE WHEN laid_out THEN try_cast(t[1:19] AS TIMESTAMP) - to_minutes(coalesce(
               try_cast(t[20:22] AS INT) * 60 + try_cast(t[20] || t[24:25] AS INT), 0))
           END AS encounter_time
    FROM encounter_texts
),
labs AS (
    SELECT member_id, date_resulted, result_name, try_cast(bare AS DOUBLE) AS lab_value
    FROM (SELECT *, trim(replace(numeric_result, ',', ''), ' ') AS bare FROM lab_results)
    WHERE regexp_full_match(bare, '{NUMBER_PATTERN}') AND isfinite(try_cast(bare AS DOUBLE))
),
records AS (
    SELECT member_id, 'diagnosis' AS source, encounter_time AS event_time, code_id AS item_name,
           NULL::DOUBLE AS lab_value
    FROM encounter_diagnoses JOIN timed_encounters USING (encounter_id)
    UNION ALL SELECT member_id, 'lab', date_resulted, result_name, lab_value FROM labs
    UNION ALL SELECT member_id, 'medication', order_date, drug_name, NULL FROM medication_orders
)"""


def read_clinical_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read all diagnosis, lab and medication records."""
    return clinical_records(read_clinical_tables(spark, warehouse))


def load_phenotype_rules(
    spark: SparkSession, warehouse: str, **options
) -> PhenotypeRules:
    """Load the diabetes phenotype rules from the warehouse's code lists."""
    return PhenotypeRules.from_code_lists(
        read_table(spark, warehouse, "code_lists"), **options
    )


SAMPLES_SQL = rf"""
tokenized AS (
    SELECT sample_id, split, regexp_extract_all(line_text, '[^ \t\n\v\f\r]+') AS tokens,
           try_cast(tokens[1] AS DOUBLE) AS number,
           [try_cast(split_part(t, ':', 1) AS INT) FOR t IN tokens[2:]] AS indices,
           [try_cast(split_part(t, ':', 2) AS DOUBLE) FOR t IN tokens[2:]] AS amounts
    FROM sample_lines
),
parsed_lines AS (
    SELECT sample_id, split,
           coalesce(
               regexp_full_match(array_to_string(tokens, ' '),
                                 '{NUMBER_PATTERN}( \d+:{NUMBER_PATTERN})*')
               AND number IN (0, 1)
               AND len(indices) = len([i FOR i IN list_distinct(indices) IF i < 3190])
               AND indices = list_sort(indices)
               AND len(amounts) = len([a FOR a IN amounts IF isfinite(a)]),
               false) AS well_formed,
           CASE WHEN well_formed THEN try_cast(number AS INT) END AS label,
           CASE WHEN well_formed THEN indices END AS feature_indices,
           CASE WHEN well_formed THEN amounts END AS feature_values
    FROM tokenized
),
samples AS (SELECT * FROM parsed_lines WHERE well_formed)"""


def samples(spark: SparkSession, warehouse: str, split: str | None = None) -> DataFrame:
    """Read the well-formed sparse samples, optionally filtered to one split."""
    lines = read_table(spark, warehouse, "sample_lines")
    if split:
        lines = lines.filter(F.col("split") == split)
    return select_well_formed_samples(
        parse_sparse_lines(repartition_scan(lines), DEFAULT_WIDTH)
    )
