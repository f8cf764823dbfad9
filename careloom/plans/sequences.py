"""Build visit sequences from admissions and train a recurrent mortality model on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.models.networks.architectures import VisitGRU
from careloom.models.networks.scoring import score_network
from careloom.models.networks.training import (
    TrainingSchedule,
    TrainedNetwork,
    train_network,
)
from careloom.models.weights import load_weights, save_weights
from careloom.operators.visits import BATCH_SIZE, build_sequence_dataset
from careloom.session import checkpoint_rows
from careloom.sources.admissions import (
    load_sequence_dataset,
    read_admission_files,
    save_sequence_dataset,
)
from careloom.sources.tables import save_table
from careloom.sources.text import write_extract


def visit_sequence_etl(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Convert each split's admission files to labelled sequences using the training vocabulary."""
    dataset = build_sequence_dataset(read_admission_files(spark, source))
    return save_sequence_dataset(dataset, output).sequences


def score_sequences(sequences: DataFrame, model_path: str) -> DataFrame:
    """Return each subject's ``visit_count`` and mortality ``probability`` using a saved model."""
    weights = load_weights(sequences.sparkSession, model_path)
    scored = score_network(
        sequences, VisitGRU(weights["embed.weight"].shape[1]), weights
    )
    return scored.select(
        "subject_id",
        "split",
        "label",
        F.size("visits").alias("visit_count"),
        F.col("probabilities")[1].alias("probability"),
    )


def _fit_visit_network(
    sequences: DataFrame,
    vocabulary: DataFrame,
    output: str,
    epochs: int,
    batch_size: int,
) -> TrainedNetwork:
    labelled = sequences.filter(F.col("label").isin(0, 1))
    network = VisitGRU(vocabulary.count())
    schedule = TrainingSchedule(epochs, batch_size, running_train_metrics=True)
    trained = train_network(
        network, labelled, "subject_id", schedule, f"{output}/epochs"
    )
    save_table(trained.curve, f"{output}/learning_curve")
    save_weights(sequences.sparkSession, trained.weights, f"{output}/model")
    return trained


def visit_training_report(
    spark: SparkSession,
    dataset: str,
    output: str,
    epochs: int = 12,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Train a recurrent network on saved visit sequences and report per-epoch metrics.

    The ``training_report`` contains confusion counts, loss and accuracy. Training metrics are
    accumulated during each epoch, and validation metrics are computed after it. The best epoch's
    ``model`` is saved. An empty split has zero counts and null loss and accuracy.
    """
    trained = _fit_visit_network(
        *load_sequence_dataset(spark, dataset), output, epochs, batch_size
    )
    confusion_counts = {
        name: F.coalesce(F.col("confusion")[label][prediction], F.lit(0))
        for name, label, prediction in (
            ("tp", 1, 1),
            ("fp", 0, 1),
            ("tn", 0, 0),
            ("fn", 1, 0),
        )
    }
    report = trained.curve.join(trained.confusion, ["epoch", "split"], "left").select(
        "epoch",
        "split",
        F.col("samples").alias("subjects"),
        (confusion_counts["tp"] + confusion_counts["fn"]).alias("positives"),
        *(count.alias(name) for name, count in confusion_counts.items()),
        "loss",
        "accuracy",
        "is_best",
    )
    return save_table(report, f"{output}/training_report")


def visit_mortality(
    spark: SparkSession,
    dataset: str,
    output: str,
    epochs: int = 12,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Train a recurrent network on saved visit sequences and score the held-out subjects.

    Writes the ``learning_curve``, the best epoch's ``model`` and the test split's
    ``predictions.csv``. An interrupted run resumes from the last completed epoch.
    """
    sequences, vocabulary = load_sequence_dataset(spark, dataset)
    _fit_visit_network(sequences, vocabulary, output, epochs, batch_size)

    held_out = sequences.filter(F.col("split").isin("validation", "test"))
    scored = checkpoint_rows(score_sequences(held_out, f"{output}/model"))
    headers = {"subject_id": "SUBJECT_ID", "probability": "MORTALITY"}
    write_extract(
        scored.filter(F.col("split") == "test"), f"{output}/predictions.csv", headers
    )
    return scored
