"""Set operations on patient populations across tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows_per_person(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per distinct ``key`` with a row count per table, in a single aggregation."""
    tagged_dfs = (
        df.select(key, F.lit(name).alias("_table")) for name, df in tables.items()
    )
    counts = (F.count_if(F.col("_table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_dfs).groupBy(key).agg(*counts)


def build_membership_flags(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per distinct ``key`` with a membership flag per table."""
    return count_rows_per_person(tables, key).withColumns(
        {name: F.col(name) > 0 for name in tables}
    )


def cohort_union(*tables: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys present in any of the tables."""
    return reduce(DataFrame.union, (df.select(key) for df in tables)).distinct()


def cohort_intersect(*tables: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys present in all of the tables."""
    named_tables = {f"in_{i}": df for i, df in enumerate(tables)}
    return (
        build_membership_flags(named_tables, key)
        .filter(" AND ".join(named_tables))
        .select(key)
    )


def cohort_except(cohort: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys present in ``cohort`` but not in ``excluded``."""
    flags = build_membership_flags({"included": cohort, "excluded": excluded}, key)
    return flags.filter("NOT excluded").select(key)


def compute_overlap(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Compute the member count and share for each observed combination of tables."""
    counts = (
        build_membership_flags(tables, key)
        .groupBy(*tables)
        .agg(F.count("*").alias("members"))
    )
    total = counts.agg(F.sum("members")).scalar()
    return counts.withColumn("share", F.col("members") / total)
