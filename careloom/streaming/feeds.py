"""Streaming file sources and query startup."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from careloom.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Feed:
    """A landing zone with one Parquet directory per table, and its trigger settings.

    With an ``interval`` such as '5 minutes', a query runs until it is stopped. Without one, it
    processes the available files and terminates.
    """

    location: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a table as a streaming DataFrame with its declared schema."""
        reader = spark.readStream.schema(SCHEMAS[table_name])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            f"{self.location}/{table_name}"
        )

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_dir: str,
    ) -> StreamingQuery:
        """Stream new or updated rows to ``write_batch``, checkpointing under ``output_dir``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()
