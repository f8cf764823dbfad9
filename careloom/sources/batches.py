"""Parquet tables written in numbered batches, for incremental loads and ``foreachBatch`` sinks.

Each batch is a directory that is committed only once Spark writes its ``_SUCCESS`` marker. An
interrupted write therefore leaves the table unchanged, and rewriting a committed batch is a no-op.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careloom.operators.joins import join_size_aware, measures_small
from careloom.session import small_table
from careloom.sources.storage import list_matching_paths

# Default for small tables. Multi-terabyte tables need thousands, set before the first batch.
BUCKETS = 16

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "partitionOverwriteMode": "static",
}


class BatchTable:
    """An append-only table with one directory per batch and one subdirectory per partition."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.columns = StructType.fromDDL(schema).names

    def batches(self, until: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, up to and including ``until``."""
        markers = list_matching_paths(self.spark, f"{self.location}/batch=*/_SUCCESS")
        batch_ids = (
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if until is None or batch_id <= until
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        batch_dir = f"{self.location}/batch={batch_id}"
        if not list_matching_paths(self.spark, f"{batch_dir}/_SUCCESS"):
            df = df.select(*self.columns)
            if self.partition_by:
                df = df.hint("rebalance", *self.partition_by)
            if self.sort_by:
                df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            writer = df.write.options(**_WRITE_OPTIONS)
            writer.parquet(batch_dir, mode="overwrite", partitionBy=self.partition_by)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in a ``batch`` column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return small_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(
            *(f"{self.location}/batch={batch_id}" for batch_id in batch_ids)
        )

    def read(self, until: int | None = None) -> DataFrame:
        """Read all committed batches up to and including ``until``."""
        return self.read_batches(self.batches(until)).drop("batch")


def newest(column: str) -> Column:
    """Return an aggregate expression for the column's value in the latest batch."""
    return F.max_by(column, "batch")


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Each batch writes only changed rows, and reads merge each key's versions with ``combine``. A
    full snapshot is written every ``snapshot_every`` batches to bound the merge cost. Rows are
    hash-partitioned into ``buckets`` directories on the first key column, so key lookups scan
    only the matching buckets. This class never removes old data: directories older than the
    latest snapshot can be left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
        buckets: int = BUCKETS,
        combine: Callable[[str], Column] = newest,
    ):
        layout = f"{buckets}-buckets"
        for existing_path in list_matching_paths(
            spark, f"{location}/{{changes,*-buckets}}"
        ):
            if not existing_path.endswith(f"/{layout}"):
                raise ValueError(
                    f"{existing_path} was not written with {buckets} buckets."
                )
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self.snapshot_every = snapshot_every
        self._combine = combine
        self._bucket = F.pmod(F.xxhash64(F.col(keys[0]).cast("string")), F.lit(buckets))
        storage_schema = f"{schema}, deleted boolean, bucket bigint"
        # Sorting by key improves compression, both on disk and in downstream shuffles.
        self._changes, self._snapshots = (
            BatchTable(
                spark, f"{location}/{layout}/{name}", storage_schema, ["bucket"], keys
            )
            for name in ("changes", "snapshots")
        )

    def batches(self) -> list[int]:
        """Return merged batch IDs in ascending order."""
        return self._changes.batches()

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert one row per key. Rows with ``deleted`` set to true delete their key."""
        self._changes.append(batch_id, self._as_stored(changes))
        if len(self._parts(batch_id)[1]) >= self.snapshot_every:
            self._snapshots.append(batch_id, self._as_stored(self.read(batch_id)))

    def read(
        self, until: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read as of batch ``until``, optionally filtering the first key column by ``among``."""
        snapshot_ids, change_ids = self._parts(until)
        df = self._read_buckets(snapshot_ids, change_ids, among)
        if among is not None:
            df = join_size_aware(df, among, among.columns, "left_semi")
        if len(snapshot_ids) + len(change_ids) > 1:
            agg_exprs = (
                self._combine(c).alias(c) for c in self.columns if c not in self.keys
            )
            df = df.groupBy(self.keys).agg(
                newest("deleted").alias("deleted"), *agg_exprs
            )
        return df.filter("NOT deleted").select(*self.columns)

    def versions(
        self, until: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return unmerged row versions with ``batch`` and ``deleted`` columns, without a shuffle.

        If ``among`` is too large to broadcast, other keys in the same buckets are also returned.
        """
        df = self._read_buckets(*self._parts(until), among).drop("bucket")
        if among is not None and measures_small(among):
            return df.join(F.broadcast(among), among.columns, "left_semi")
        return df

    def changes_between(self, after: int, until: int) -> DataFrame:
        """Return the change rows from batches in the range ``(after, until]``."""
        batch_ids = [
            batch_id for batch_id in self._changes.batches(until) if batch_id > after
        ]
        return self._changes.read_batches(batch_ids).select(*self.columns)

    def _read_buckets(
        self, snapshot_ids: list[int], change_ids: list[int], among: DataFrame | None
    ) -> DataFrame:
        df = self._changes.read_batches(change_ids)
        df = df.unionByName(self._snapshots.read_batches(snapshot_ids))
        if among is None:
            return df
        bucket_ids = [
            bucket for (bucket,) in among.select(self._bucket).distinct().collect()
        ]
        return df.filter(F.col("bucket").isin(bucket_ids))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", F.lit(False))
        return df.withColumn("bucket", self._bucket)

    def _parts(self, until: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self._snapshots.batches(until)[-1:]
        cutoff = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch for batch in self._changes.batches(until) if batch > cutoff
        ]
