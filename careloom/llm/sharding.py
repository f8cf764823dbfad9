"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each key is assigned to the shard with the highest score. A score depends only on the key and the
shard's index and weight. Adding a shard or increasing its weight therefore moves records only into
that shard, and setting a weight to 0 reassigns only that shard's records.

Nulls and empty or very long texts need no special handling. Existing ``shard`` and ``slot`` columns
are replaced, all other columns are preserved, and empty input produces empty output.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careloom.functions.numbers import array_literal
from careloom.llm.corpus import pack_row_struct
from careloom.session import stage_to_parquet
from careloom.sources.tables import save_table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the key's zero-based shard index. Shards receive keys in proportion to their weights.

    Keys are hashed as strings, so 7 and "7" map to the same shard. Null is a valid key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2**52
        return F.struct(
            (weight / -F.log(uniform)).alias("height"), shard.alias("shard")
        )

    return F.array_max(
        F.transform(array_literal(np.array(weights, float)), score_shard)
    )["shard"]


def shard_records(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Assign each record a ``shard`` and a consecutive zero-based ``slot`` in it, ordered by key.

    Records with the same key, including null, share a shard and are ordered by content hash;
    duplicate rows get distinct slots. No shard or key has to fit in one task: records are evenly
    range-partitioned, and slots are offset by the shard's row count in preceding partitions.
    """
    rows = pack_row_struct(
        records.drop("shard", "slot"),
        key=F.col(key),
        shard=rendezvous_shard(F.col(key), weights),
    )
    # Salt with the input partition ID, which splits up identical rows and is stable across retries.
    rows = rows.withColumns(
        {
            "content": F.xxhash64(F.col("row").cast("string")),
            "salt": F.spark_partition_id(),
        }
    )
    # Range boundaries are sampled, so materialize the partitions before anything depends on them.
    partitioned = stage_to_parquet(
        rows.repartitionByRange("shard", "key", "content", "salt")
        .sortWithinPartitions("shard", "key", "content")
        .select(
            "row",
            "shard",
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    running_count = F.sum("rows").over(Window.partitionBy("shard").orderBy("range"))
    slot_offsets = (
        partitioned.groupBy("shard", "range")
        .agg(F.count("*").alias("rows"), F.min("place").alias("first"))
        .select(
            "shard",
            "range",
            (running_count - F.col("rows") - F.col("first")).alias("shift"),
        )
    )
    # Safe to broadcast: there are fewer offsets than shards plus range partitions.
    return partitioned.join(F.broadcast(slot_offsets), ["shard", "range"]).select(
        "row.*", "shard", (F.col("place") + F.col("shift")).alias("slot")
    )


def write_shards(sharded: DataFrame, location: str) -> DataFrame:
    """Write the output of `shard_records` partitioned by shard, and return the saved table."""
    return save_table(
        sharded.sortWithinPartitions("shard", "slot"), location, ["shard"]
    )


def find_moved_records(
    records: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return records reassigned by a weight change, with their ``old_shard`` and ``new_shard``."""
    weights = {"old_shard": old_weights, "new_shard": new_weights}
    assigned = records.withColumns(
        {n: rendezvous_shard(F.col(key), w) for n, w in weights.items()}
    )
    return assigned.filter(F.col("old_shard") != F.col("new_shard"))
