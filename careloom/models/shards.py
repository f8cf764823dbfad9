"""Sharding of training data for iterative fits, and tree aggregation of per-shard arrays."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.models.weights import Weights
from careloom.session import checkpoint_rows

# Maximum feature count, since model parameters are collected and sent to every task.
MAX_WIDTH = 2**22

_MIN_SHARD_ROWS, _MAX_SHARD_ROWS = 20_000, 500_000
_TASK_ROWS = 100_000
_MAX_FAN_IN = 64
_FAN_IN_BYTES = 2**28


def check_width(num_features: int, max_features: int = MAX_WIDTH) -> None:
    """Raise if a model with ``num_features`` features would be too large to send to every task."""
    if num_features > max_features:
        raise ValueError(
            f"{num_features:,} features are more than the {max_features:,} that this model holds."
        )


def exact_shard_count(num_rows: int, row_cost: float = 1.0) -> int:
    """Return the shard count for fits that sum exact statistics, where it only affects speed.

    These fits make many passes, so a shard must be large enough to justify the task overhead yet
    fit in task memory. ``row_cost`` is the row size relative to a typical sparse sample.
    """
    total_cost = num_rows * max(row_cost, 1)
    cost_per_shard = min(
        max(32 * math.sqrt(total_cost), _MIN_SHARD_ROWS), _MAX_SHARD_ROWS
    )
    return max(math.ceil(total_cost / cost_per_shard), 1)


def shared_task_count(num_rows: int, num_cores: int, num_fits: int) -> int:
    """Return the tasks per pass for one of ``num_fits`` exact fits running concurrently.

    Launching a task and sending its sums costs as much as processing a small shard. Each task
    therefore handles several shards, as long as the fit still uses its share of the cores and the
    load per task stays bounded.
    """
    target_tasks = max(
        math.ceil(num_cores / num_fits), math.ceil(num_rows / _TASK_ROWS), 2
    )
    return min(target_tasks, exact_shard_count(num_rows))


def averaging_shard_count(num_rows: int) -> int:
    """Return the shard count for fits that train on each shard and average the results.

    Averaging is as accurate as sequential training while the shard count is below the square root
    of the row count (Zhang, Duchi and Wainwright, 2013). The count ignores cluster size, so the
    same data produces the same model on any cluster.
    """
    return max(math.ceil(math.sqrt(num_rows / 160)), 1)


@dataclass(frozen=True)
class Shards:
    """A checkpointed DataFrame with ``count`` balanced partitions and a deterministic row order."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, df: DataFrame, key_col: str, num_shards: int) -> "Shards":
        """Hash-partition rows by a unique key, and order each shard pseudo-randomly by key hash."""
        partitioned = df.repartition(num_shards, key_col).sortWithinPartitions(
            F.xxhash64(key_col)
        )
        return cls(checkpoint_rows(partitioned), num_shards)

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Persist the rows within the context. Lost partitions are reread from the checkpoint."""
        self.rows.persist()
        try:
            yield
        finally:
            self.rows.unpersist()

    def total(
        self,
        shard_fn: Callable[[Iterator[pa.RecordBatch]], Weights],
        size: int,
        sparse: bool = False,
    ) -> Weights:
        """Apply ``shard_fn`` to each shard and sum its arrays (about ``size`` elements) by name.

        Uses tree aggregation in shard order, so each task and the caller receive a bounded number
        of partial sums, and the result does not depend on task completion order. If ``sparse`` is
        set, the arrays are serialized without their zeros.
        """
        dumps, loads = (
            (_dump_sparse, _load_sparse) if sparse else (pickle.dumps, pickle.loads)
        )
        fan_in = min(max(_FAN_IN_BYTES // (8 * max(size, 1)), 2), _MAX_FAN_IN)

        def compute_partial(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _to_arrow_row(
                TaskContext.get().partitionId(), dumps(shard_fn(batches))
            ).to_batches()

        def merge_partials(group: pa.Table) -> pa.Table:
            arrays = group.sort_by("part")["arrays"].to_pylist()
            return _to_arrow_row(
                group["part"][0].as_py() // fan_in,
                dumps(sum_arrays_by_name(map(loads, arrays))),
            )

        schema = "part bigint, arrays binary"
        partials = self.rows.mapInArrow(compute_partial, schema)
        num_partials = self.count
        while num_partials > fan_in:
            partials = partials.groupBy(F.expr(f"part div {fan_in}")).applyInArrow(
                merge_partials, schema
            )
            num_partials = math.ceil(num_partials / fan_in)
        # Arrow transfers the raw bytes, whereas collecting rows would encode them as text.
        collected = partials.toArrow()
        order = np.argsort(collected["part"].to_numpy()).tolist()
        return sum_arrays_by_name(
            loads(collected["arrays"][i].as_buffer()) for i in order
        )


def sum_arrays_by_name(partials: Iterable[Weights]) -> Weights:
    """Sum arrays element-wise by name. A name may be missing from some of the partial results."""
    totals = {}
    for partial in partials:
        for name, array in partial.items():
            totals[name] = totals[name] + array if name in totals else array
    return totals


def _to_arrow_row(part_id: int, arrays: bytes) -> pa.Table:
    return pa.table({"part": [part_id], "arrays": [arrays]})


def _dump_sparse(arrays: Weights) -> bytes:
    encoded = {}
    for name, array in arrays.items():
        nonzero_mask = array != 0
        encoded[name] = (
            array.shape,
            np.packbits(nonzero_mask),
            array.take(np.flatnonzero(nonzero_mask)),
        )
    return pickle.dumps(encoded)


def _load_sparse(stored: bytes) -> Weights:
    arrays = {}
    for name, (shape, packed_mask, values) in pickle.loads(stored).items():
        array = np.zeros(math.prod(shape), values.dtype)
        array[np.flatnonzero(np.unpackbits(packed_mask).view(bool))] = values
        arrays[name] = array.reshape(shape)
    return arrays
