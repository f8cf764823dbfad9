"""Join-based connected components using connect, shortcut and alter (Liu and Tarjan, 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.operators.joins import join_salted
from careloom.session import stage_to_parquet

# The edge count never grows, so below this limit every iteration can broadcast the parent table.
MAX_BROADCAST_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, broadcast_limit: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Given ``(node, root)`` edges, map each node to the smallest node in its component.

    The smallest node has no row of its own. Each iteration halves path lengths and is staged to
    Parquet.
    """

    def stage_edges(
        df: DataFrame, src: Column, dst: Column, changed: Column
    ) -> DataFrame:
        keys = (F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        return stage_to_parquet(
            df.filter(src != dst).groupBy(*keys).agg(F.bool_or(changed).alias("moved"))
        )

    def join_parent(df: DataFrame, join_key: str) -> DataFrame:
        parents = (
            edges.groupBy("node")
            .agg(F.min("root"))
            .toDF(join_key, f"{join_key}_parent")
        )
        if can_broadcast:
            return df.join(F.broadcast(parents), join_key, "left")
        return join_salted(df, parents, [join_key], "left")

    node = F.col("node")
    root = F.col("root")
    parent = F.col("node_parent")
    edges = stage_edges(edges, node, root, F.lit(True))
    can_broadcast = edges.count() < broadcast_limit
    while edges.filter("moved").count():
        edges = stage_edges(
            join_parent(join_parent(edges, "root"), "node"),
            F.when(root == parent, node).otherwise(parent),
            F.coalesce("root_parent", root),
            (root != parent) | F.col("root_parent").isNotNull(),
        )
    return edges.drop("moved")
