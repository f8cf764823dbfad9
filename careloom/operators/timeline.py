"""Patient index dates and their observation and prediction windows.

``events`` has the columns ``patient_id``, ``event_id``, ``event_date`` and ``event_value``.
``deaths`` has ``patient_id``, ``death_date`` and ``label``, and may have multiple rows per patient.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions.dates import parse_day
from careloom.operators.joins import join_salted
from careloom.session import checkpoint_rows

PREDICTION_DAYS = 30
OBSERVATION_DAYS = 2000


def conform_events(raw_events: DataFrame) -> DataFrame:
    """Drop the description and parse the date. Rows with invalid dates are kept with a null date."""
    event_date = parse_day(F.col("event_date")).alias("event_date")
    return raw_events.select("patient_id", "event_id", event_date, "event_value")


def index_dates(
    events: DataFrame, deaths: DataFrame, prediction_days: int = PREDICTION_DAYS
) -> DataFrame:
    """Compute each patient's ``cohort`` and ``index_date`` for mortality prediction.

    For deceased patients, the index date is ``prediction_days`` before the earliest death date,
    even if they have no events. For living patients, it is the last event date; those without a
    dated event are excluded.
    """
    return _aggregate_index_dates(events, deaths, prediction_days).drop("event_rows")


def materialize_index_dates(
    events: DataFrame, deaths: DataFrame, prediction_days: int = PREDICTION_DAYS
) -> DataFrame:
    """Checkpoint the `index_dates` result with a per-patient ``event_rows`` count.

    The count lets the window filters skip an extra scan of the events.
    """
    return checkpoint_rows(_aggregate_index_dates(events, deaths, prediction_days))


def _aggregate_index_dates(
    events: DataFrame, deaths: DataFrame, prediction_days: int
) -> DataFrame:
    dates = events.select("patient_id", "event_date").unionByName(
        deaths.select("patient_id", "death_date"), allowMissingColumns=True
    )
    death_date = F.min("death_date")
    return (
        dates.groupBy("patient_id")
        .agg(
            F.when(death_date.isNull(), "alive").otherwise("dead").alias("cohort"),
            F.coalesce(
                F.date_sub(death_date, prediction_days), F.max("event_date")
            ).alias("index_date"),
            F.count("event_date").alias("event_rows"),
        )
        .filter(F.col("index_date").isNotNull())
    )


def _with_index_date(events: DataFrame, index_dates: DataFrame) -> DataFrame:
    count_col = "event_rows" if "event_rows" in index_dates.columns else None
    joined = join_salted(
        events, index_dates.drop("cohort"), ["patient_id"], counted_in=count_col
    )
    return joined.select(*events.columns, "index_date")


def filter_observation_window(
    events: DataFrame, index_dates: DataFrame, days: int = OBSERVATION_DAYS
) -> DataFrame:
    """Keep events 0 to ``days`` days before the index date; add ``index_date``, ``days_before``."""
    return (
        _with_index_date(events, index_dates)
        .withColumn("days_before", F.datediff("index_date", "event_date"))
        .filter(F.col("days_before").between(0, days))
    )


def filter_prediction_window(
    events: DataFrame, index_dates: DataFrame, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Keep events 0 to ``days`` days after the index date; add ``index_date``, ``days_after``."""
    return (
        _with_index_date(events, index_dates)
        .withColumn("days_after", F.datediff("event_date", "index_date"))
        .filter(F.col("days_after").between(0, days))
    )


def get_observed_events(
    events: DataFrame,
    deaths: DataFrame,
    observation_days: int = OBSERVATION_DAYS,
    prediction_days: int = PREDICTION_DAYS,
) -> DataFrame:
    """Compute index dates and apply `filter_observation_window` to the same events."""
    index_dates = materialize_index_dates(events, deaths, prediction_days)
    return filter_observation_window(events, index_dates, observation_days)
