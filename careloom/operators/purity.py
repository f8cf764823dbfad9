"""Purity metrics for comparing cluster assignments with ground-truth labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careloom.functions.numbers import array_total, ratio_or_zero
from careloom.functions.scores import first_argmax


def contingency(
    assignments: DataFrame, labels: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Build a contingency table of label ``counts`` per ``cluster``, in ``labels`` order."""
    counts = F.array(*(F.count_if(F.col("label") == label) for label in labels))
    return assignments.groupBy(*by, "cluster").agg(counts.alias("counts"))


def with_empty_clusters(
    table: DataFrame, clusters: DataFrame, labels: Sequence[int]
) -> DataFrame:
    """Add a zero-filled row for each of ``clusters`` missing from the contingency table."""
    zeros = F.array_repeat(F.lit(0).cast("bigint"), len(labels))
    joined = clusters.join(table, clusters.columns, "left")
    return joined.withColumn("counts", F.coalesce("counts", zeros))


def purity_aggregates() -> list[Column]:
    """Return the ``members`` and ``purity`` aggregate expressions for a contingency table.

    Purity is the fraction of members that have their cluster's majority label.
    """
    member_count = F.sum(array_total("counts"))
    majority = F.sum(F.array_max("counts"))
    return [
        member_count.alias("members"),
        F.try_divide(majority, member_count).alias("purity"),
    ]


def purity(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``members`` and ``purity`` for each clustering in a contingency table."""
    return table.groupBy(*by).agg(*purity_aggregates())


def add_cluster_purity(table: DataFrame, labels: Sequence[int]) -> DataFrame:
    """Add each cluster's ``majority_label`` and ``cluster_purity``, and the overall ``purity``."""
    return table.withColumns(
        {
            "majority_label": F.get(F.lit(list(labels)), first_argmax(F.col("counts"))),
            "cluster_purity": F.try_divide(
                F.array_max("counts"), array_total("counts")
            ),
            "purity": purity(table).select("purity").scalar(),
        }
    )


def class_distribution(
    table: DataFrame, labels: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each label's distribution across clusters, with shares rounded to two decimals.

    Assumes a small number of clusters.
    """
    cells = table.select(
        *by,
        "cluster",
        array_total("counts").alias("cluster_members"),
        F.posexplode("counts").alias("position", "members"),
    )
    label_members = F.sum("members").over(Window.partitionBy(*by, "position"))
    return cells.select(
        *by,
        F.get(F.lit(list(labels)), "position").alias("label"),
        "cluster",
        "members",
        label_members.alias("label_members"),
        "cluster_members",
        F.round(ratio_or_zero(F.col("members"), label_members), 2).alias("share"),
    )
