"""Descriptive statistics for the deceased and living patient cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careloom.functions.codes import event_domain
from careloom.operators.joins import join_size_aware

RECORD_METRICS = ("event_count", "encounter_count", "record_length")


def _dead_patients(deaths: DataFrame) -> DataFrame:
    return deaths.select("patient_id").distinct().withColumn("cohort", F.lit("dead"))


def events_with_cohort(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Add ``cohort``: 'dead' if the patient is in ``deaths``, regardless of label, else 'alive'."""
    joined = join_size_aware(events, _dead_patients(deaths), ["patient_id"], "left")
    return joined.fillna({"cohort": "alive"})


def patients_with_cohort(patients: DataFrame, deaths: DataFrame) -> DataFrame:
    """Like `events_with_cohort`, for input with one row per patient and therefore no key skew."""
    return patients.join(_dead_patients(deaths), "patient_id", "left").fillna(
        {"cohort": "alive"}
    )


def record_summary(events: DataFrame) -> DataFrame:
    """Compute each patient's event count, distinct date count, first and last date and day span.

    Events with a null date only contribute to the event count. Structured Streaming does not
    support distinct counts, so streams collect the dates into a set instead. Its size is bounded
    by the number of calendar days, regardless of how many events a patient has.
    """
    if events.isStreaming:
        encounter_count = F.size(F.collect_set("event_date")).cast("bigint")
    else:
        encounter_count = F.count_distinct("event_date")
    return (
        events.groupBy("patient_id")
        .agg(
            F.count("*").alias("event_count"),
            encounter_count.alias("encounter_count"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        .withColumn("record_length", F.datediff("last_date", "first_date"))
    )


def cohort_statistics(
    summary: DataFrame,
    metrics: Sequence[str] = RECORD_METRICS,
    relative_error: float = 0.0,
) -> DataFrame:
    """Compute the patient count, min, max, mean and lower median per ``cohort`` and metric.

    The exact median keeps one counter per distinct value. This state stays small: day counts are
    bounded by the date range, and n events allow at most sqrt(2n) distinct event counts. A non-zero
    ``relative_error`` (rank error as a fraction of patients) uses an approximate median instead.
    """
    metric_values = summary.unpivot("cohort", list(metrics), "metric", "value").dropna(
        subset="value"
    )
    if relative_error:
        median = F.percentile_approx("value", 0.5, round(2 / relative_error))
    else:
        median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)")
    return metric_values.groupBy("cohort", "metric").agg(
        F.count("*").alias("patients"),
        F.min("value").cast("bigint").alias("min_value"),
        F.max("value").cast("bigint").alias("max_value"),
        (F.sum("value") / F.count("*")).alias("mean_value"),
        median.cast("bigint").alias("median_value"),
    )


def code_frequencies(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Count events per cohort and diagnosis, drug or lab code."""
    return (
        events_with_cohort(events, deaths)
        .groupBy("cohort", "event_id")
        .agg(
            event_domain(F.col("event_id")).alias("domain"),
            F.count("*").alias("event_count"),
        )
        .filter(F.col("domain").isNotNull())
    )


def top_codes(frequencies: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent codes per cohort and domain, breaking ties by lowest code.

    Spark applies the rank limit before the shuffle, so each group receives at most ``k`` rows from
    each partition.
    """
    window = Window.partitionBy("cohort", "domain").orderBy(
        F.desc("event_count"), "event_id"
    )
    code_rank = F.row_number().over(window).alias("code_rank")
    ranked = frequencies.select(
        "cohort", "domain", code_rank, "event_id", "event_count"
    )
    return ranked.filter(F.col("code_rank") <= k)
