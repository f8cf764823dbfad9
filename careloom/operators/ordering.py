"""Row numbers and running totals for groups that are too large for one task.

A window function sends each group to a single task. These operators instead range-partition rows
by sort key, process each partition independently, and add the totals of preceding partitions as an
offset. Range boundaries are sampled, so the partitioned data is checkpointed before use.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careloom.functions.numbers import array_literal
from careloom.session import checkpoint_rows

# Number of low bits monotonically_increasing_id uses for the row's position within its partition.
_POSITION_BITS = 33
# Duplicate rows are numbered in blocks of this size to avoid one huge array per distinct row.
_BLOCK_ROWS = 2**16


def add_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a contiguous, zero-based ``int`` index and return the DataFrame and its row count."""
    partitioned = checkpoint_rows(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _POSITION_BITS).cast("int")
    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [0, *(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1))]
    )
    index = (
        F.get(array_literal(offsets), partition_id) + F.col("_id") % 2**_POSITION_BITS
    )
    return partitioned.withColumn(output_col, index.cast("int")).drop("_id"), int(
        offsets[-1]
    )


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum for each entry in ``value_exprs``, named after its key.

    Sums include the current row. ``order_by`` must uniquely identify rows within a group.
    """
    group_key = F.struct(*by) if by else F.lit(0)
    partitioned = checkpoint_rows(
        df.repartitionByRange(*by, *order_by).withColumns(
            {**value_exprs, "_group": group_key, "_range": F.spark_partition_id()}
        )
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*(F.sum(name).alias(name) for name in value_exprs))
        .select(
            "_group",
            "_range",
            F.count("*").over(offset_window).alias("_earlier"),
            F.struct(
                *(F.sum(name).over(offset_window).alias(name) for name in value_exprs)
            ).alias("_carried"),
        )
        .filter(F.col("_earlier") > 0)
    )
    sum_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_df = partitioned.withColumns(
        {name: F.sum(name).over(sum_window) for name in value_exprs}
    )
    # At most one group spans each partition boundary, so the offsets are small enough to broadcast.
    joined = local_df.join(F.broadcast(offsets), ["_group", "_range"], "left")
    totals = (
        (F.col(name) + F.coalesce(F.col("_carried")[name], F.lit(0))).alias(name)
        for name in value_exprs
    )
    return joined.select(*df.columns, *totals)


def add_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a one-based ``bigint`` row number within each group, like ``row_number``."""
    return add_running_totals(df, by, order_by, {output_col: F.lit(1)})


def with_content_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Prepend an ID hashed from the row's values and duplicate index, regardless of partitioning."""
    count, start = F.col("_copies"), F.col("_block")
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_block", F.explode(F.sequence(F.lit(1), count, F.lit(_BLOCK_ROWS)))
        )
        .withColumn(
            "_copy",
            F.explode(F.sequence(start, F.least(start + _BLOCK_ROWS - 1, count))),
        )
        .select(F.xxhash64(*df.columns, "_copy").alias(output_col), *df.columns)
    )
