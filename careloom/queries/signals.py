"""Model training queries for EEG segments."""

from pyspark.sql import DataFrame, SparkSession

from careloom.models.networks.training import TrainingSchedule
from careloom.operators.signals import select_labelled_signals
from careloom.plans.seizures import fit_signal_network
from careloom.session import resolve_output_location
from careloom.sources.tables import read_table


def seizure_learning_curve(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Train the MLP for 12 epochs and return per-epoch loss and accuracy on both splits.

    Rerunning with the same ``output`` resumes from the last completed epoch.
    """
    signals = select_labelled_signals(read_table(spark, warehouse, "eeg_segments"))
    output = resolve_output_location(spark, output)
    curve = fit_signal_network(
        signals, "mlp", TrainingSchedule(epochs=12, batch_size=45), output
    )
    return curve.withColumnRenamed("samples", "segments")
