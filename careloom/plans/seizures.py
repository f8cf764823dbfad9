"""Training and scoring pipelines for EEG segment classifiers."""

from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.numbers import array_total
from careloom.models.networks.architectures import SIGNAL_NETWORKS
from careloom.models.networks.scoring import score_network
from careloom.models.networks.training import TrainingSchedule, train_network
from careloom.models.weights import load_weights, save_weights
from careloom.operators.metrics import (
    confusion_counts_agg,
    confusion_matrix,
    compute_loss_and_accuracy,
)
from careloom.operators.signals import CLASS_NAMES, select_labelled_signals
from careloom.session import (
    checkpoint_rows,
    run_concurrently,
    small_table,
    stage_to_parquet,
)
from careloom.sources.signals import SIGNAL_LENGTH, read_signals
from careloom.sources.tables import save_table

Architecture = Literal["mlp", "cnn", "cnn_gru"]

_COMPARED_ARCHITECTURES = ("cnn", "cnn_gru")
_SPLITS = ("train", "validation", "test")


def fit_signal_network(
    signals: DataFrame,
    network: Architecture,
    schedule: TrainingSchedule,
    output: str,
    length: int = SIGNAL_LENGTH,
) -> DataFrame:
    """Train on labelled signals, save the best epoch's ``model`` and return the ``learning_curve``.

    An interrupted run resumes from the last completed epoch.
    """
    architecture = SIGNAL_NETWORKS[network](length)
    trained = train_network(
        architecture, signals, "segment_id", schedule, f"{output}/epochs"
    )
    save_weights(signals.sparkSession, trained.weights, f"{output}/model")
    return save_table(trained.curve, f"{output}/learning_curve")


def score_signals(
    signals: DataFrame, network: Architecture, model_path: str
) -> DataFrame:
    """Add ``logits``, ``probabilities`` and ``prediction`` using the model at ``model_path``."""
    weights = load_weights(signals.sparkSession, model_path)
    return score_network(
        signals, SIGNAL_NETWORKS[network](len(weights["input.mean"])), weights
    )


def seizure_classifier(
    spark: SparkSession,
    source: str,
    output: str,
    network: Architecture = "cnn_gru",
    epochs: int = 15,
    batch_size: int = 40,
    length: int = SIGNAL_LENGTH,
    ids: bool = True,
) -> DataFrame:
    """Train a five-class EEG segment classifier and evaluate the best epoch on the test split.

    Writes the ``learning_curve``, the best epoch's ``model``, and the test split's
    ``test_metrics`` and ``confusion_matrix``. Returns the test predictions.
    """
    signals = stage_to_parquet(
        select_labelled_signals(read_signals(spark, source, length, ids), length)
    )
    schedule = TrainingSchedule(epochs, batch_size, running_train_metrics=True)
    fit_signal_network(signals, network, schedule, output, length)

    test_signals = signals.filter(F.col("split") == "test")
    scored = checkpoint_rows(
        score_signals(test_signals, network, f"{output}/model").drop("signal")
    )
    save_table(compute_loss_and_accuracy(scored), f"{output}/test_metrics")
    save_table(confusion_matrix(scored, CLASS_NAMES), f"{output}/confusion_matrix")
    return scored.select("segment_id", "label", "probabilities", "prediction")


def seizure_network_report(
    spark: SparkSession,
    source: str,
    output: str,
    epochs: int = 15,
    batch_size: int = 40,
    length: int = SIGNAL_LENGTH,
    ids: bool = True,
) -> DataFrame:
    """Compare the CNN and CNN-GRU networks on the train, validation and test splits.

    The ``network_report`` has one row per network and split, with the learning curve and the loss,
    accuracy and confusion counts of the best epoch's reloaded model. An empty split has zero counts
    and a null loss. Each network's directory contains its ``model`` and test ``confusion_matrix``.
    """
    signals = stage_to_parquet(
        select_labelled_signals(read_signals(spark, source, length, ids), length)
    )
    schedule = TrainingSchedule(epochs, batch_size, running_train_metrics=True)

    def train_and_evaluate(network: Architecture) -> DataFrame:
        network_dir = f"{output}/{network}"
        curve = fit_signal_network(signals, network, schedule, network_dir, length)
        scored = score_signals(signals, network, f"{network_dir}/model")
        scored = checkpoint_rows(
            scored.select("split", "label", "logits", "prediction")
        )
        test_scored = scored.filter(F.col("split") == "test")
        save_table(
            confusion_matrix(test_scored, CLASS_NAMES),
            f"{network_dir}/confusion_matrix",
        )
        return _build_split_report(scored, curve).select(
            F.lit(network).alias("network"), "*"
        )

    reports = run_concurrently(
        spark,
        (partial(train_and_evaluate, network) for network in _COMPARED_ARCHITECTURES),
    )
    return save_table(reduce(DataFrame.union, reports), f"{output}/network_report")


def _build_split_report(scored: DataFrame, curve: DataFrame) -> DataFrame:
    num_classes = len(CLASS_NAMES)
    best_epoch = curve.agg(F.max(F.struct("is_best", "epoch"))["epoch"]).first()[0]
    epoch_metrics = F.array_sort(F.collect_list(F.struct("epoch", "loss", "accuracy")))
    curves = (
        curve.filter(F.col("samples") > 0)
        .groupBy("split")
        .agg(epoch_metrics.alias("points"))
    )
    counts = scored.groupBy("split").agg(
        confusion_counts_agg(num_classes).alias("confusion")
    )
    confusion = F.coalesce(
        "confusion", F.array_repeat(F.lit([0] * num_classes), num_classes)
    )
    return (
        small_table(scored.sparkSession, zip(_SPLITS), "split string")
        .join(compute_loss_and_accuracy(scored, ["split"]), "split", "left")
        .join(counts, "split", "left")
        .join(curves, "split", "left")
        .select(
            "split",
            F.coalesce("samples", F.lit(0)).alias("segments"),
            F.transform(confusion, array_total)
            .cast("array<bigint>")
            .alias("label_segments"),
            F.coalesce("points.loss", F.array()).alias("epoch_losses"),
            F.coalesce("points.accuracy", F.array()).alias("epoch_accuracies"),
            F.lit(best_epoch).alias("best_epoch"),
            "loss",
            "accuracy",
            confusion.alias("confusion"),
        )
    )
