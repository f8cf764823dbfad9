"""Data-parallel training with Adam, resumable after every epoch.

In each epoch, every shard starts from the global weights and trains on mini-batches of its own
rows. The weights and Adam moments are then averaged, weighted by row count (McMahan et al., 2017).
The same scan evaluates the previous epoch's weights, so an epoch takes one pass over the data.
"""

import hashlib
import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.models.arrays import log_softmax, iter_slices
from careloom.models.networks.architectures import Network
from careloom.models.networks.scoring import batch_logits
from careloom.models.shards import Shards, averaging_shard_count
from careloom.models.weights import (
    WEIGHTS_SCHEMA,
    Weights,
    collect_weights,
    weights_table,
)
from careloom.session import small_table
from careloom.sources.batches import BatchTable

_SPLITS = ("train", "validation")
_RUNNING = "running"
_CURVE_SCHEMA = "epoch int, split string, samples bigint, loss double, accuracy double, is_best boolean"
_CONFUSION_SCHEMA = "epoch int, split string, confusion array<array<bigint>>"

# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters.

    Both splits are evaluated with each epoch's final weights. With ``running_train_metrics``,
    train metrics are accumulated during training instead, which avoids a second forward pass.
    """

    epochs: int
    batch_size: int
    learning_rate: float = 0.001
    seed: int = 1
    running_train_metrics: bool = False


@dataclass(frozen=True)
class TrainedNetwork:
    """The weights of the first epoch with the best validation accuracy, and the learning curve.

    ``confusion`` holds a confusion matrix per epoch and non-empty split, with true labels as rows.
    """

    weights: Weights
    curve: DataFrame
    confusion: DataFrame


def train_network(
    network: Network,
    df: DataFrame,
    key: str,
    schedule: TrainingSchedule,
    checkpoint_dir: str,
) -> TrainedNetwork:
    """Minimise cross-entropy on the 'train' split and select the best epoch on 'validation'.

    Each completed epoch is saved under ``checkpoint_dir``. A later call with the same network,
    schedule and data resumes from the latest checkpoint; any other call starts a new run. Raises
    `FloatingPointError` if the loss is not finite.
    """
    spark = df.sparkSession
    df = df.filter(F.col("split").isin(*_SPLITS))
    df = df.select(key, "split", "label", network.inputs().alias("inputs"))
    is_train = F.col("split") == "train"
    content_hash = F.bit_xor(F.xxhash64(*df.columns))
    train_count, digest = df.agg(F.count_if(is_train), content_hash).first()
    if not train_count:
        warnings.warn(
            "Split 'train' has no rows, so the network stays untrained.", stacklevel=2
        )
    shards = Shards.deal(df, key, averaging_shard_count(train_count))

    run_id = hashlib.sha256(
        repr((network, replace(schedule, epochs=0), digest)).encode()
    ).hexdigest()
    checkpoints = BatchTable(
        spark, f"{checkpoint_dir}/run-{run_id[:16]}", WEIGHTS_SCHEMA
    )
    start_epoch = max(checkpoints.batches(schedule.epochs), default=0)
    if start_epoch:
        state = _load_checkpoint(checkpoints, start_epoch)
    else:
        state = network.initial_weights(shards.rows.filter(is_train), schedule.seed)

    running_metrics = None
    with shards.cached():
        for epoch in range(start_epoch, schedule.epochs + 1):
            do_eval, do_train = epoch > start_epoch, epoch < schedule.epochs
            metrics, next_state = _run_pass(
                shards, network, schedule, state, epoch, do_eval, do_train
            )
            if not all(np.isfinite(totals).all() for totals in metrics.values()):
                raise FloatingPointError(f"The loss is not finite after epoch {epoch}.")
            if schedule.running_train_metrics:
                metrics["train"], running_metrics = running_metrics, metrics.pop(
                    _RUNNING
                )
            if do_eval:
                checkpoints.append(epoch, weights_table(spark, state | metrics))
            state = next_state

    return _select_best_network(checkpoints, schedule.epochs)


def _run_pass(
    shards: Shards,
    network: Network,
    schedule: TrainingSchedule,
    state: Weights,
    epoch: int,
    do_eval: bool,
    do_train: bool,
) -> tuple[Weights, Weights]:
    """Evaluate ``state`` and/or train for one epoch in a single pass over the shards.

    Returns the metric totals (per split, plus running metrics if enabled) and the next state.
    """
    global_state = {
        name: np.asarray(array, np.float32) for name, array in state.items()
    }
    metric_keys = (
        (_RUNNING, "validation") if schedule.running_train_metrics else _SPLITS
    )

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Weights:
        random = np.random.default_rng(
            [schedule.seed, epoch, TaskContext.get().partitionId()]
        )
        local_state = {name: array.copy() for name, array in global_state.items()}
        metrics, train_count = dict.fromkeys(metric_keys, 0), 0
        for batch in batches:
            by_split = {
                split: batch.filter(pc.equal(batch["split"], split))
                for split in _SPLITS
            }
            for split, rows in by_split.items():
                if do_eval and split in metric_keys and len(rows):
                    metrics[split] += _batch_metrics(
                        batch_logits(network, global_state, rows["inputs"]), rows
                    )
            if do_train:
                shuffled = by_split["train"].take(
                    random.permutation(len(by_split["train"]))
                )
                for mini_batch in iter_slices(shuffled, schedule.batch_size):
                    logits, gradients = backpropagate(
                        network, local_state, mini_batch, random
                    )
                    _adam_step(local_state, gradients, schedule.learning_rate)
                    if schedule.running_train_metrics:
                        metrics[_RUNNING] += _batch_metrics(logits, mini_batch)
                train_count += len(shuffled)
        weighted = {
            name: array * train_count
            for name, array in local_state.items()
            if train_count
        }
        return weighted | metrics | {"rows": train_count}

    totals = shards.total(
        process_shard, size=3 * sum(a.size for a in global_state.values())
    )
    metrics = {
        name: np.array(totals.pop(name, 0), float, ndmin=1) for name in metric_keys
    }
    train_count = totals.pop("rows", 0)
    return (
        metrics,
        {name: total / train_count for name, total in totals.items()} or state,
    )


def backpropagate(
    network: Network,
    weights: Weights,
    batch: pa.RecordBatch,
    random: np.random.Generator,
) -> tuple[np.ndarray, Weights]:
    """Return logits and mean cross-entropy gradients for a batch of ``inputs`` and ``label``."""
    logits, backward = network.forward(weights, batch["inputs"], random)
    d_logits = np.exp(log_softmax(logits))
    d_logits[np.arange(len(batch)), batch["label"].to_numpy()] -= 1
    gradients = {}
    backward(d_logits / len(batch), gradients)
    return logits, gradients


def _adam_step(state: Weights, gradients: Weights, learning_rate: float) -> None:
    steps = state["adam.steps"] = float(state.get("adam.steps", 0)) + 1
    m_correction = 1 - _MEAN_DECAY**steps
    v_correction = 1 - _SQUARE_DECAY**steps
    for name, gradient in gradients.items():
        m = state.setdefault(f"adam.mean.{name}", np.zeros_like(state[name]))
        v = state.setdefault(f"adam.square.{name}", np.zeros_like(state[name]))
        m += (1 - _MEAN_DECAY) * (gradient - m)
        v += (1 - _SQUARE_DECAY) * (gradient * gradient - v)
        state[name] -= (
            learning_rate / m_correction * m / (np.sqrt(v / v_correction) + _EPSILON)
        )


def _batch_metrics(logits: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return the batch's total loss followed by its flattened confusion matrix."""
    labels = batch["label"].to_numpy()
    num_classes = logits.shape[1]
    loss = -log_softmax(logits.astype(float))[np.arange(len(batch)), labels].sum()
    cell_indices = labels * num_classes + logits.argmax(axis=1)
    return np.append(loss, np.bincount(cell_indices, minlength=num_classes**2))


def _load_checkpoint(checkpoints: BatchTable, epoch: int) -> Weights:
    return collect_weights(
        checkpoints.read_batches([epoch]).filter(~F.col("name").isin(*_SPLITS))
    )


def _select_best_network(checkpoints: BatchTable, last_epoch: int) -> TrainedNetwork:
    """Summarise the checkpointed metrics and load the weights with the best validation accuracy.

    Falls back to the last epoch's weights if there are no validation rows.
    """
    df = checkpoints.read_batches(checkpoints.batches(last_epoch)).filter(
        F.col("name").isin(*_SPLITS)
    )
    curve_rows, confusion_rows = [], []
    for epoch, split, (loss, *counts) in sorted(
        df.select("batch", "name", "values").collect()
    ):
        if num_rows := int(sum(counts)):
            matrix = np.array(counts, np.int64).reshape(-1, math.isqrt(len(counts)))
            curve_rows.append(
                (
                    epoch,
                    split,
                    num_rows,
                    loss / num_rows,
                    int(matrix.trace()) / num_rows,
                )
            )
            confusion_rows.append((epoch, split, matrix.tolist()))
        else:
            curve_rows.append((epoch, split, 0, None, None))
    accuracies = {
        row[0]: row[-1] for row in curve_rows if row[1] == "validation" and row[2]
    }
    best_epoch = max(accuracies, key=accuracies.get, default=None)
    state = _load_checkpoint(checkpoints, best_epoch or last_epoch)
    return TrainedNetwork(
        {name: array for name, array in state.items() if not name.startswith("adam.")},
        small_table(
            checkpoints.spark,
            ((*row, row[0] == best_epoch) for row in curve_rows),
            _CURVE_SCHEMA,
        ),
        small_table(checkpoints.spark, confusion_rows, _CONFUSION_SCHEMA),
    )
