"""Scoring and online training over a stream of sparse sample lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careloom.models import sgd
from careloom.models.sgd import SgdSettings
from careloom.session import checkpoint_rows
from careloom.sources.batches import BatchTable
from careloom.sources.sparse_text import (
    DEFAULT_WIDTH,
    select_malformed_lines,
    parse_sparse_lines,
    select_well_formed_samples,
)
from careloom.sources.tables import SCHEMAS
from careloom.streaming.feeds import Feed

_PREDICTION_SCHEMA = "sample_id bigint, label int, probability double, prediction int"


def prediction_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table that `stream_sample_scoring` appends predictions to."""
    return BatchTable(spark, f"{output_dir}/predictions", _PREDICTION_SCHEMA)


def quarantine_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table that the scoring and training streams append malformed lines to."""
    return BatchTable(spark, f"{output_dir}/quarantine", SCHEMAS["sample_lines"])


def stream_sample_scoring(
    spark: SparkSession,
    feed: Feed,
    model_path: str,
    output_dir: str,
    num_features: int = DEFAULT_WIDTH,
) -> StreamingQuery:
    """Score incoming sample lines with the linear model saved at ``model_path``."""
    # Checkpoint the weights so that retraining to the same path does not affect a running stream.
    weights_df = checkpoint_rows(sgd.load_linear_model(spark, model_path))
    predictions = prediction_table(spark, output_dir)
    quarantine = quarantine_table(spark, output_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint_rows(parse_sparse_lines(batch_df, num_features))
        quarantine.append(batch_id, select_malformed_lines(parsed_df))
        predictions.append(
            batch_id,
            sgd.score_linear(select_well_formed_samples(parsed_df), weights_df),
        )

    return feed.start(feed.read(spark, "sample_lines"), score_batch, output_dir)


def _model_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/models", sgd.MODEL_SCHEMA)


def load_online_model(
    spark: SparkSession, output_dir: str, max_batch_id: int | None = None
) -> DataFrame:
    """Load the latest `stream_sgd_training` model as of ``max_batch_id``; empty if none exists."""
    models = _model_table(spark, output_dir)
    return models.read_batches(models.batches(max_batch_id)[-1:]).drop("batch")


def stream_sgd_training(
    spark: SparkSession,
    feed: Feed,
    output_dir: str,
    num_features: int = DEFAULT_WIDTH,
    settings: SgdSettings = SgdSettings(),
) -> StreamingQuery:
    """Train a logistic model on incoming lines in the 'train' split, saving it after each batch."""

    def train_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint_rows(parse_sparse_lines(batch_df, num_features))
        quarantine_table(spark, output_dir).append(
            batch_id, select_malformed_lines(parsed_df)
        )
        samples_df = select_well_formed_samples(parsed_df)
        previous_model_df = load_online_model(spark, output_dir, batch_id - 1)
        _model_table(spark, output_dir).append(
            batch_id,
            sgd.train_sgd(samples_df, num_features, settings, previous_model_df),
        )

    train_df = feed.read(spark, "sample_lines").filter(F.col("split") == "train")
    return feed.start(train_df, train_batch, output_dir)
