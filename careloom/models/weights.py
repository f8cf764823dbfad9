"""Named arrays of model parameters, stored as a Parquet table of name, shape and values."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from careloom.session import small_table
from careloom.sources.tables import save_table

Weights = dict[str, np.ndarray]

WEIGHTS_SCHEMA = "name string, shape array<int>, values array<double>"


def weights_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert weights to a DataFrame with one row per array."""
    rows = (
        (name, np.shape(arr), np.ravel(arr).astype(np.float64))
        for name, arr in weights.items()
    )
    return small_table(spark, rows, WEIGHTS_SCHEMA).coalesce(1)


def collect_weights(df: DataFrame) -> Weights:
    """Collect a `weights_table` DataFrame into named NumPy arrays."""
    arrow_table = df.select("name", "shape", "values").toArrow()
    return {
        name.as_py(): values.values.to_numpy().reshape(shape.as_py())
        for name, shape, values in zip(*arrow_table.columns, strict=True)
    }


def save_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    """Save the weights, overwriting any existing model."""
    save_table(weights_table(spark, weights), path)


def load_weights(spark: SparkSession, path: str) -> Weights:
    """Load weights written by `save_weights` as double-precision arrays."""
    return collect_weights(spark.read.schema(WEIGHTS_SCHEMA).parquet(path))
