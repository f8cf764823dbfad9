"""Batch inference. A row's scores depend only on that row and the weights."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions.scores import first_argmax, softmax
from careloom.models.arrays import iter_slices, to_list_array
from careloom.models.networks.architectures import Network
from careloom.models.weights import Weights

# Rows per forward pass, kept small so that intermediate arrays fit in the CPU cache.
_CHUNK_ROWS = 128


def batch_logits(
    network: Network, weights: Weights, inputs: pa.ListArray
) -> np.ndarray:
    """Compute the logits for one Arrow batch, with dropout disabled."""
    chunks = iter_slices(inputs, _CHUNK_ROWS)
    return np.vstack(
        [network.forward(weights, chunk, None)[0] for chunk in chunks], dtype=float
    )


def score_network(df: DataFrame, network: Network, weights: Weights) -> DataFrame:
    """Add ``logits``, ``probabilities`` (softmax) and ``prediction`` (argmax) columns."""

    @F.arrow_udf("array<double>")
    def compute_logits(inputs: pa.Array) -> pa.Array:
        return to_list_array(batch_logits(network, weights, inputs))

    return (
        df.withColumn("logits", compute_logits(network.inputs()))
        .withColumn("probabilities", softmax(F.col("logits")))
        .withColumn("prediction", first_argmax(F.col("probabilities")))
    )
