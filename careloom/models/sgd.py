"""Logistic regression without an intercept, trained with one epoch of stochastic gradient descent.

A model is a DataFrame with schema `MODEL_SCHEMA` and one row per feature.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.scores import binarize_score, sigmoid
from careloom.functions.sparse import INDICES, VALUES
from careloom.models.arrays import Ragged, logistic, sparse_dot
from careloom.models.shards import Shards, averaging_shard_count, check_width
from careloom.models.weights import Weights
from careloom.sources.tables import save_table

MODEL_SCHEMA = "feature_index int, samples bigint, weight double"

# Cap each step at this fraction of the distance to the mini-batch's loss minimum.
_MAX_CURVATURE = 0.5
# Apply the accumulated weight decay once its factor drops below this, to avoid precision loss.
_MIN_SHRINKAGE = 1e-6
# Scale terms down by this power of two before summing, so that large terms of opposite sign
# cannot overflow and produce NaN.
_HEADROOM = 2.0**64


@dataclass(frozen=True)
class SgdSettings:
    """Learning rate ``eta``, L2 regularization strength ``mu`` and parallelism settings.

    Each update adds ``eta * value * (label - p)`` to a weight. With ``update="unscaled_label"`` it
    adds ``eta * (label - value * p)`` instead, to reproduce models trained with that rule. Samples
    are processed in mini-batches of ``block_rows``. One shard with ``block_rows=1`` gives strictly
    sequential SGD; ``shards=0`` derives the shard count from the row count.
    """

    eta: float = 0.001
    mu: float = 1e-7
    update: Literal["gradient", "unscaled_label"] = "gradient"
    shards: int = 0
    block_rows: int = 32


def train_sgd(
    samples: DataFrame,
    num_features: int,
    settings: SgdSettings = SgdSettings(),
    start: DataFrame | None = None,
    key_col: str = "sample_id",
) -> DataFrame:
    """Train for one epoch, starting from zero weights or warm-starting from the model ``start``.

    Shards train independently and their weight deltas are averaged (Zinkevich et al., 2010). Each
    shard scales its updates as if all shards saw the same rows (Ma et al., 2015), so the effective
    per-sample learning rate is ``eta`` for any shard count. The model's ``samples`` column counts
    the samples in which the feature is non-zero. The input is counted, then checkpointed once.
    """
    check_width(num_features)
    weights = np.zeros(num_features)
    sample_counts = np.zeros(num_features, np.int64)
    if start is not None:
        weights, sample_counts = _dense_columns(
            start, num_features, "weight", "samples"
        )
    if num_rows := samples.count():
        num_shards = settings.shards or averaging_shard_count(num_rows)
        shards = Shards.deal(
            samples.select(key_col, "label", INDICES, VALUES), key_col, num_shards
        )
        totals = shards.total(
            partial(_train_shard, weights, settings, num_shards), 2 * num_features
        )
        weights = weights + totals["change"] / shards.count
        sample_counts = sample_counts + totals["seen"]
    model = {
        "feature_index": np.arange(num_features, dtype=np.int32),
        "samples": sample_counts,
        "weight": weights,
    }
    return samples.sparkSession.createDataFrame(pa.table(model)).coalesce(1)


def _train_shard(
    start: np.ndarray,
    settings: SgdSettings,
    pace: int,
    batches: Iterator[pa.RecordBatch],
) -> Weights:
    """Train on one shard and return the weight delta and per-feature sample counts.

    Each sample counts as ``pace`` repeated updates, each of which reduces the gradient for the
    next. A mini-batch's update is therefore damped by the curvature of its loss, and is split into
    several steps if a single step would overshoot.
    """
    weights = start.copy()
    sample_counts = np.zeros(len(start), np.int64)
    # Lazy L2 regularization: the true weights are ``shrinkage * weights``, so each step only
    # touches the features present in the mini-batch.
    shrinkage = 1.0
    decay = (1 - 2 * settings.eta * settings.mu) ** pace
    for labels, indices, x in _iter_blocks(batches, settings.block_rows):
        active_features, inverse_idx = np.unique(indices.items, return_inverse=True)
        row_idx, remaining_updates = indices.owners, pace
        while remaining_updates:
            p = logistic(shrinkage * indices.sum_rows(weights[indices.items] * x))
            targets = (
                x * labels[row_idx]
                if settings.update == "gradient"
                else labels[row_idx]
            )
            step = np.bincount(inverse_idx, targets - x * p[row_idx])
            margin_delta = indices.sum_rows(step[inverse_idx] * x)
            curvature = (
                settings.eta * (p * (1 - p)) @ margin_delta**2 / (step @ step or 1)
            )
            num_updates = (
                max(int(_MAX_CURVATURE / curvature), 1)
                if remaining_updates * curvature > _MAX_CURVATURE
                else remaining_updates
            )
            step_size = (
                num_updates
                * settings.eta
                / (1 + (num_updates - 1 / len(labels)) * curvature / 2)
            )
            weights[active_features] += step_size / shrinkage * step
            remaining_updates -= num_updates
        np.add.at(sample_counts, indices.items[x != 0], 1)
        shrinkage *= decay ** len(labels)
        if shrinkage < _MIN_SHRINKAGE:
            weights *= shrinkage
            shrinkage = 1.0
    return {"change": weights * shrinkage - start, "seen": sample_counts}


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[tuple[np.ndarray, Ragged, np.ndarray]]:
    """Yield labels, feature indices and values in mini-batches of up to ``block_rows`` samples."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        values = Ragged.of(batch[VALUES]).items
        offsets, indices = Ragged.of(batch[INDICES])
        for start_row in range(0, len(batch), block_rows):
            block_offsets = offsets[start_row : start_row + block_rows + 1]
            block_slice = slice(block_offsets[0], block_offsets[-1])
            block_indices = Ragged(
                block_offsets - block_offsets[0], indices[block_slice]
            )
            yield labels[start_row : start_row + block_rows], block_indices, values[
                block_slice
            ]


def _dense_columns(
    model: DataFrame, num_features: int, *columns: str
) -> list[np.ndarray]:
    """Collect model columns as dense arrays of length ``num_features``. Missing features are 0."""
    in_range = model.where(F.col("feature_index").between(0, num_features - 1))
    table = in_range.select("feature_index", *columns).toArrow()
    arrays = [
        np.zeros(num_features, table[name].type.to_pandas_dtype()) for name in columns
    ]
    for array, name in zip(arrays, columns, strict=True):
        array[table["feature_index"].to_numpy()] = table[name].to_numpy()
    return arrays


def save_linear_model(model: DataFrame, path: str) -> DataFrame:
    """Save a model, overwriting any existing one, and return the saved copy."""
    return save_table(model, f"{path}/weights")


def load_linear_model(spark: SparkSession, path: str) -> DataFrame:
    """Load a model written by `save_linear_model`."""
    return spark.read.schema(MODEL_SCHEMA).parquet(f"{path}/weights")


def score_linear(samples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``margin`` (the weighted sum), ``probability`` (its sigmoid) and ``prediction``.

    The margin is rounded to nine decimal places, so terms that cancel give a margin of 0 and
    class 0 rather than floating-point noise.
    """
    num_features = (model.agg(F.max("feature_index")).first()[0] or 0) + 1
    check_width(num_features)
    (weights,) = _dense_columns(model, num_features, "weight")
    weights /= _HEADROOM

    @F.arrow_udf("double")
    def scaled_margin(indices: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(sparse_dot(indices, values, weights))

    margin = F.col("margin")
    rounded_margin = F.round(scaled_margin(INDICES, VALUES) * _HEADROOM, 9)
    return samples.withColumn("margin", rounded_margin).withColumns(
        {"probability": sigmoid(margin), "prediction": binarize_score(margin, 0.0)}
    )
