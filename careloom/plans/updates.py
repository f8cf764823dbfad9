"""Incremental and streaming updates to stored tables and models."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from careloom.operators.incremental import WindowFeatureStore
from careloom.operators.phenotype import PhenotypeRules
from careloom.plans.samples import load_event_log
from careloom.sources.batches import BUCKETS
from careloom.sources.sparse_text import DEFAULT_WIDTH
from careloom.sources.tables import read_table
from careloom.streaming import events, phenotypes, samples
from careloom.streaming.feeds import Feed

Stream = Literal[
    "patient_summary",
    "window_features",
    "phenotype_labels",
    "sample_scoring",
    "sgd_training",
]


def merge_delivery(
    spark: SparkSession,
    source: str,
    output: str,
    delivery: int,
    header: bool = True,
    multi_line: bool = False,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge a numbered batch of event and mortality files into the window feature store."""
    store = WindowFeatureStore(spark, f"{output}/window_features", buckets=buckets)
    store.merge(delivery, *load_event_log(spark, source, header, multi_line))
    return store.read()


def run_stream(
    spark: SparkSession,
    stream: Stream,
    source: str,
    output: str,
    warehouse: str | None = None,
    model: str | None = None,
    files_per_batch: int = Feed.files_per_batch,
    every_seconds: int = 0,
    buckets: int = BUCKETS,
    width: int = DEFAULT_WIDTH,
) -> None:
    """Run a streaming query over files arriving under ``source`` and wait for it to terminate.

    'window_features' and 'phenotype_labels' read their static tables from ``warehouse``, and
    'sample_scoring' requires a ``model``. If ``every_seconds`` is set, the query runs indefinitely
    with that trigger interval. Otherwise it stops after processing all available files.
    """
    if stream in ("window_features", "phenotype_labels") and not warehouse:
        raise ValueError(f"The stream {stream!r} needs a warehouse.")
    if stream == "sample_scoring" and not model:
        raise ValueError(f"The stream {stream!r} needs a model.")

    feed = Feed(
        source, files_per_batch, f"{every_seconds} seconds" if every_seconds else None
    )
    match stream:
        case "patient_summary":
            query = events.stream_patient_summary(spark, feed, output)
        case "window_features":
            deaths = read_table(spark, warehouse, "mortality_events")
            query = events.stream_window_features(spark, feed, deaths, output, buckets)
        case "phenotype_labels":
            encounters = read_table(spark, warehouse, "encounters")
            rules = PhenotypeRules.from_code_lists(
                read_table(spark, warehouse, "code_lists")
            )
            query = phenotypes.stream_phenotype_labels(
                spark, feed, encounters, rules, output, buckets
            )
        case "sample_scoring":
            query = samples.stream_sample_scoring(spark, feed, model, output, width)
        case "sgd_training":
            query = samples.stream_sgd_training(spark, feed, output, width)
        case _:
            raise ValueError(f"Unknown stream {stream!r}.")
    query.awaitTermination()
