"""The three EEG classifiers and the visit-sequence classifier."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions.sparse import active_positions
from careloom.models.arrays import Ragged, to_matrix
from careloom.models.networks.layers import (
    VARIANCE_FLOOR,
    as_channel,
    batch_norm,
    chain,
    convolution,
    dense,
    dropout,
    flatten,
    gru,
    max_pool,
    multi_hot_dense,
    relu,
    standardize,
    tanh,
)
from careloom.models.shards import MAX_WIDTH, check_width
from careloom.models.weights import Weights
from careloom.operators.signals import CLASS_NAMES
from careloom.sources.signals import SIGNAL_LENGTH

_KERNEL_SIZE = 5


class Network(ABC):
    """Base class for network architectures. Stores only dimensions; weights are passed in."""

    @abstractmethod
    def inputs(self) -> Column:
        """Return the column expression that produces the input to `forward`."""

    @abstractmethod
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the weight shape of each affine layer, with the output dimension first."""

    @abstractmethod
    def forward(
        self, weights: Weights, inputs: pa.ListArray, random: np.random.Generator | None
    ):
        """Return a batch's logits and backward function, following the layer interface."""

    def initial_weights(self, train_df: DataFrame, seed: int) -> Weights:
        """Initialise each layer's weights uniformly within +/- ``1 / sqrt(fan_in)``.

        ``train_df`` holds the training inputs in a column named ``inputs``.
        """
        random = np.random.default_rng(seed)
        weights = {}
        for name, shape in self.shapes().items():
            bound = 1 / math.sqrt(max(math.prod(shape[1:]), 1))
            weights[f"{name}.weight"] = random.uniform(-bound, bound, shape)
            weights[f"{name}.bias"] = random.uniform(-bound, bound, shape[0])
        return weights


@dataclass(frozen=True)
class SignalNetwork(Network):
    """Base class for classifiers of the ``signal`` column.

    The weights include the mean and standard deviation of each time step.
    """

    length: int = SIGNAL_LENGTH
    classes: int = len(CLASS_NAMES)

    @abstractmethod
    def layers(self, batch_size: int) -> list:
        """Return the layers for a batch of ``batch_size`` signals."""

    @property
    def pooled_width(self) -> int:
        """The flattened feature count after two blocks of convolution and pooling."""
        return 16 * (((self.length - _KERNEL_SIZE + 1) // 2 - _KERNEL_SIZE + 1) // 2)

    def inputs(self) -> Column:
        return F.col("signal")

    def forward(self, weights, inputs, random):
        return chain(*self.layers(len(inputs)))(weights, to_matrix(inputs), random)

    def initial_weights(self, train_df, seed):
        mean = np.zeros(self.length)
        variance = np.ones(self.length)
        if not train_df.isEmpty():
            stats = Summarizer.metrics("mean", "variance").summary(
                array_to_vector(train_df.inputs)
            )
            mean, variance = (
                vector.toArray() for vector in train_df.agg(stats).first()[0]
            )
        input_stats = {
            "input.mean": mean,
            "input.deviation": np.sqrt(variance + VARIANCE_FLOOR),
        }
        return super().initial_weights(train_df, seed) | input_stats


class SignalMLP(SignalNetwork):
    """MLP with one hidden layer of 16 tanh units."""

    def shapes(self):
        return {"hidden": (16, self.length), "output": (self.classes, 16)}

    def layers(self, batch_size):
        return [standardize, dense("hidden"), tanh, dense("output")]


class SignalCNN(SignalNetwork):
    """CNN with two blocks of convolution, ReLU and pooling, followed by 128 ReLU units."""

    def shapes(self):
        return {
            "conv1": (6, 1, _KERNEL_SIZE),
            "conv2": (16, 6, _KERNEL_SIZE),
            "hidden": (128, self.pooled_width),
            "output": (self.classes, 128),
        }

    def initial_weights(self, train_df, seed):
        """Initialise the weights with one mean and standard deviation for all time steps.

        With shared statistics, standardisation only rescales the first layer.
        """
        weights = super().initial_weights(train_df, seed)
        for name in ("input.mean", "input.deviation"):
            weights[name] = np.full(self.length, weights[name].mean())
        return weights

    def layers(self, batch_size):
        # Pooling and ReLU commute, and pooling first halves the work.
        blocks = (
            chain(convolution(name), max_pool, relu) for name in ("conv1", "conv2")
        )
        return [
            standardize,
            as_channel,
            *blocks,
            flatten,
            dense("hidden"),
            relu,
            dense("output"),
        ]


class SignalCNNGRU(SignalNetwork):
    """Batch normalisation, two convolution blocks with dropout, one GRU step and 16 ReLU units."""

    def shapes(self):
        return {
            "conv1": (6, 1, _KERNEL_SIZE),
            "conv2": (16, 6, _KERNEL_SIZE),
            "project": (self.length, self.pooled_width),
            "gru.input": (3 * 32, self.length),
            "gru.state": (3 * 32, 32),
            "hidden": (16, 32),
            "output": (self.classes, 16),
        }

    def initial_weights(self, train_df, seed):
        identity = {
            "norm.weight": np.ones(self.length),
            "norm.bias": np.zeros(self.length),
        }
        return super().initial_weights(train_df, seed) | identity

    def layers(self, batch_size):
        drop = dropout(0.2)
        blocks = (
            chain(convolution(name), drop, max_pool, relu)
            for name in ("conv1", "conv2")
        )
        encoder = [
            batch_norm("norm"),
            as_channel,
            *blocks,
            flatten,
            drop,
            dense("project"),
        ]
        single_step_gru = gru("gru", np.arange(batch_size + 1))
        return [*encoder, single_step_gru, drop, dense("hidden"), relu, dense("output")]


@dataclass(frozen=True)
class VisitGRU(Network):
    """Mortality classifier over the ``visits`` column.

    Embeds each visit's multi-hot vector with 32 tanh units, then applies a 16-unit GRU.
    """

    width: int

    def __post_init__(self):
        check_width(self.width, MAX_WIDTH // 32)

    def inputs(self):
        return F.transform("visits", active_positions)

    def shapes(self):
        return {
            "embed": (32, self.width),
            "gru.input": (3 * 16, 32),
            "gru.state": (3 * 16, 16),
            "output": (2, 16),
        }

    def forward(self, weights, inputs, random):
        visit_sequences = Ragged.of(inputs)
        embed = chain(multi_hot_dense("embed"), tanh, dropout(0.1))
        network = chain(embed, gru("gru", visit_sequences.offsets), dense("output"))
        return network(weights, visit_sequences.items, random)


SIGNAL_NETWORKS = {"mlp": SignalMLP, "cnn": SignalCNN, "cnn_gru": SignalCNNGRU}
