"""Profile an event log's size, missing values and sparsity before modelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions.codes import event_domain

_COUNT_COLUMNS = (
    "event_count",
    "patients",
    "codes",
    "null_values",
    "undated_events",
    "unmapped_events",
    "unmapped_codes",
)


def _explode_domain_with_all(domain: Column) -> Column:
    return F.explode(F.array(domain, F.lit("all")))


def feature_profile(events: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Compute exact counts per domain and overall ('all'), including unmapped codes and events."""
    domain = F.coalesce(event_domain(F.col("event_id")), F.lit("other"))
    unmapped_flag = F.col("feature_index").isNull().cast("bigint")
    code_counts = (
        events.groupBy("event_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_value").isNull()).alias("null_values"),
            F.count_if(F.col("event_date").isNull()).alias("undated_events"),
        )
        .join(feature_map, "event_id", "left")
        .withColumns(
            {
                "codes": F.lit(1),
                "unmapped_codes": unmapped_flag,
                "unmapped_events": unmapped_flag * F.col("event_count"),
                "domain": _explode_domain_with_all(domain),
            }
        )
    )
    patient_domains = (
        events.select("patient_id", _explode_domain_with_all(domain).alias("domain"))
        .distinct()
        .withColumn("patients", F.lit(1))
    )
    total_row = events.sparkSession.sql("SELECT 'all' AS domain")
    return (
        code_counts.unionByName(patient_domains, allowMissingColumns=True)
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("domain")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS)
        )
    )


def estimate_patients_per_code(events: DataFrame, precision: int = 13) -> DataFrame:
    """Compute the exact event count and approximate distinct patient count per code.

    Each code uses a HyperLogLog sketch of at most ``2**precision`` registers; the default gives a
    standard error of about 1%.
    """
    sketches = events.groupBy("event_id").agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg("patient_id", precision).alias("sketch"),
    )
    # An unmerged sketch's estimate depends on insertion order. Union the sketch with itself so
    # that the estimate depends only on the set of patients.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return sketches.select("event_id", "event_count", estimate.alias("approx_patients"))
