"""Spark session setup, shared scratch storage and concurrent job submission."""

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careloom.sources.storage import total_bytes

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Compressed columnar data can expand to 20x its on-disk size when shuffled as rows.
_SPREAD_BYTES = 4 * 2**20


def build_session(
    app_name: str = "careloom", settings: dict | None = None
) -> SparkSession:
    """Get or create a session. The master and resources are configured by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=SETTINGS | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor reaches.

    Only a local session may leave the setting out; it then gets a temporary folder until it ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="careloom-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_location(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch location."""
    return output or new_scratch_location(spark, "output")


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, preserving partitioning and row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table so downstream reads can prune columns."""
    spark = rows.sparkSession
    location = new_scratch_location(spark, "staged")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def repartition_scan(df: DataFrame) -> DataFrame:
    """Ensure a file scan has at least one partition per core before expensive per-row work.

    When repartitioning, the partition count scales with input size to bound the data per task.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= num_cores:
        return df
    size_based_partitions = math.ceil(
        total_bytes(spark, df.inputFiles()) / _SPREAD_BYTES
    )
    return df.repartition(max(num_cores, size_based_partitions))


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local values, using Arrow so reads need no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable], parallelism: int = 8
) -> list:
    """Run independent chains of Spark jobs concurrently and return results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
