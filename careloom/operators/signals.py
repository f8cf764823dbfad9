"""Data quality checks for EEG segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions.numbers import is_finite
from careloom.sources.signals import SIGNAL_LENGTH

# Recording conditions for classes 1 to 5 in the source files.
CLASS_NAMES = ("Seizure", "TumorArea", "HealthyArea", "EyesClosed", "EyesOpen")


def has_full_signal(length: int = SIGNAL_LENGTH) -> Column:
    """Check whether ``readings`` has exactly ``length`` values, all finite. Never returns null."""
    return (
        (F.size("readings") == length) & F.forall("readings", is_finite)
    ).eqNullSafe(True)


def segment_status(
    length: int = SIGNAL_LENGTH, n_classes: int = len(CLASS_NAMES)
) -> Column:
    """Return 'ok' or the segment's first validation failure: 'bad_readings' or 'bad_class'."""
    return (
        F.when(~has_full_signal(length), "bad_readings")
        .when(F.col("y").between(1, n_classes), "ok")
        .otherwise("bad_class")
    )


def _signal_column() -> Column:
    return F.col("readings").cast("array<float>").alias("signal")


def select_complete_signals(
    segments: DataFrame, length: int = SIGNAL_LENGTH
) -> DataFrame:
    """Return the ``signal`` of each complete segment for scoring, regardless of its class."""
    return segments.filter(has_full_signal(length)).select(
        "segment_id", _signal_column()
    )


def select_labelled_signals(
    segments: DataFrame, length: int = SIGNAL_LENGTH, n_classes: int = len(CLASS_NAMES)
) -> DataFrame:
    """Return valid segments with their ``split``, zero-based ``label`` and ``signal``."""
    valid_df = segments.filter(segment_status(length, n_classes) == "ok")
    return valid_df.select(
        "segment_id", "split", (F.col("y") - 1).alias("label"), _signal_column()
    )
