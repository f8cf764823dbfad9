"""Streaming queries over the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from careloom.operators.cohorts import record_summary
from careloom.operators.incremental import WindowFeatureStore
from careloom.operators.timeline import conform_events
from careloom.sources.batches import BUCKETS, KeyedTable
from careloom.streaming.feeds import Feed

_SUMMARY_SCHEMA = (
    "patient_id bigint, event_count bigint, encounter_count bigint, first_date date,"
    " last_date date, record_length int"
)


def patient_summary_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that `stream_patient_summary` upserts into without reading it back."""
    return KeyedTable(
        spark,
        f"{output_dir}/patient_summary",
        _SUMMARY_SCHEMA,
        ["patient_id"],
        buckets=1,
    )


def stream_patient_summary(
    spark: SparkSession, feed: Feed, output_dir: str
) -> StreamingQuery:
    """Incrementally update each patient's event count, encounter count and record length."""
    table = patient_summary_table(spark, output_dir)
    summary_df = record_summary(conform_events(feed.read(spark, "patient_events")))

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches():
            # Spark commits a batch's aggregation state only if all of its rows are consumed.
            updates_df.write.format("noop").mode("overwrite").save()
        table.merge(batch_id, updates_df)

    return feed.start(summary_df, upsert_batch, output_dir)


def window_feature_store(
    spark: SparkSession, output_dir: str, buckets: int = BUCKETS
) -> WindowFeatureStore:
    """Return the feature store that `stream_window_features` maintains."""
    return WindowFeatureStore(spark, f"{output_dir}/window_features", buckets=buckets)


def stream_window_features(
    spark: SparkSession,
    feed: Feed,
    deaths_df: DataFrame,
    output_dir: str,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Update observation-window counts as new events shift living patients' index dates.

    ``deaths_df`` is static and is merged only with the first batch.
    """
    store = window_feature_store(spark, output_dir, buckets)

    def merge_batch(events_df: DataFrame, batch_id: int) -> None:
        store.merge(batch_id, events_df, deaths_df if batch_id == 0 else None)

    return feed.start(
        conform_events(feed.read(spark, "patient_events")), merge_batch, output_dir
    )
