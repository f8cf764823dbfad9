"""Queries that profile the event log and compare the deceased and living patient cohorts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.sampling import train_or_test
from careloom.operators import cohorts, profiling
from careloom.queries import inputs
from careloom.queries.inputs import EVENT_LOG_SQL
from careloom.session import resolve_output_location
from careloom.sources.tables import save_table

SPLIT_COHORT_EVENTS_SQL = f"""
WITH {EVENT_LOG_SQL}
SELECT cohort, patient_id, event_id, event_date, event_value FROM event_log"""


def split_cohort_events(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Add the patient's cohort to each event and save the result partitioned by cohort."""
    events, deaths = inputs.read_event_log(spark, warehouse)
    cohort_events = cohorts.events_with_cohort(events, deaths).select(
        "cohort", *events.columns
    )
    return save_table(
        cohort_events,
        f"{resolve_output_location(spark, output)}/cohort_events",
        ["cohort"],
    )


PATIENT_RECORD_SUMMARY_SQL = f"""
WITH {EVENT_LOG_SQL}
SELECT patient_id, cohort, count(*) AS event_count, count(DISTINCT event_date) AS encounter_count,
       min(event_date) AS first_date, max(event_date) AS last_date,
       (max(event_date) - min(event_date))::INT AS record_length
FROM event_log GROUP BY ALL"""


def patient_record_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each patient's cohort, event and encounter counts, date range and record length."""
    events, deaths = inputs.read_event_log(spark, warehouse)
    summary = cohorts.record_summary(events)
    return cohorts.patients_with_cohort(summary, deaths).select(
        "patient_id", "cohort", *summary.columns[1:]
    )


def approx_cohort_medians(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate median encounter count and record length per cohort (relative rank error 1e-4)."""
    summary = patient_record_summary(spark, warehouse)
    medians = cohorts.cohort_statistics(
        summary, ["encounter_count", "record_length"], 1e-4
    )
    return medians.select("cohort", "metric", "patients", "median_value")


CODE_FREQUENCIES_SQL = f"""
WITH {EVENT_LOG_SQL}
SELECT cohort, event_id, domain, count(*) AS event_count
FROM event_log WHERE domain IS NOT NULL GROUP BY ALL"""


def code_frequencies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the occurrences of each diagnosis, drug and lab code per cohort."""
    return cohorts.code_frequencies(*inputs.read_event_log(spark, warehouse))


TOP_CODES_SQL = f"""
SELECT cohort, domain,
       row_number() OVER (PARTITION BY cohort, domain ORDER BY event_count DESC, event_id)::INT
           AS code_rank,
       event_id, event_count
FROM ({CODE_FREQUENCIES_SQL}) QUALIFY code_rank <= 5"""


def top_codes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the five most frequent codes per cohort and domain (diagnosis, drug or lab)."""
    return cohorts.top_codes(code_frequencies(spark, warehouse))


FEATURE_PROFILE_SQL = f"""
WITH {EVENT_LOG_SQL},
mapped AS (
    SELECT *, coalesce(domain, 'other') AS part
    FROM event_log LEFT JOIN feature_map USING (event_id)
)
SELECT coalesce(part, 'all') AS domain, count(*) AS event_count,
       count(DISTINCT patient_id) AS patients, count(DISTINCT event_id) AS codes,
       count(*) - count(event_value) AS null_values, count(*) - count(event_date) AS undated_events,
       count(*) - count(feature_index) AS unmapped_events,
       count(DISTINCT event_id) FILTER (feature_index IS NULL) AS unmapped_codes
FROM mapped GROUP BY ROLLUP (part)"""


def feature_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile counts, missing values and dates, and feature map coverage per domain."""
    events, _ = inputs.read_event_log(spark, warehouse)
    return profiling.feature_profile(events, inputs.feature_map(spark, warehouse))


def approx_code_reach(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the distinct patient count per code as a measure of feature sparsity."""
    events, _ = inputs.read_event_log(spark, warehouse)
    return profiling.estimate_patients_per_code(events)


def train_test_split(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each patient's event count and deterministic 80/20 train/test assignment."""
    events, _ = inputs.read_event_log(spark, warehouse)
    patients = events.groupBy("patient_id").agg(F.count("*").alias("event_count"))
    return patients.withColumn("split", train_or_test(F.col("patient_id")))
