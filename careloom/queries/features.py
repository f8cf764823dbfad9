"""Feature engineering queries that transform the event log into scaled features."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.operators import features, timeline
from careloom.queries import inputs
from careloom.queries.inputs import EVENT_LOG_SQL
from careloom.session import checkpoint_rows, resolve_output_location
from careloom.sources import events as event_files
from careloom.sources.tables import save_table

WINDOW_SQL = f"""{EVENT_LOG_SQL},
anchors AS (
    SELECT patient_id, 'dead' AS cohort, min(death_date) - 30 AS index_date
    FROM mortality_events GROUP BY patient_id
    UNION ALL
    SELECT patient_id, cohort, max(event_date) FROM event_log
    WHERE cohort = 'alive' AND event_date IS NOT NULL GROUP BY ALL
),
anchored AS (
    SELECT *, (index_date - event_date)::INT AS days_before
    FROM event_log JOIN anchors USING (patient_id, cohort)
),
observed AS (SELECT * FROM anchored WHERE days_before BETWEEN 0 AND 2000),
counts AS (
    SELECT patient_id, event_id, index_date, count(*) AS event_count FROM observed GROUP BY ALL
)"""

INDEX_DATES_SQL = f"WITH {WINDOW_SQL} SELECT * FROM anchors"


def index_dates(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Return each patient's index date for mortality prediction and write the result as CSV."""
    index_dates_df = checkpoint_rows(
        timeline.index_dates(*inputs.read_event_log(spark, warehouse))
    )
    event_files.write_index_dates(
        index_dates_df, resolve_output_location(spark, output)
    )
    return index_dates_df


OBSERVATION_WINDOW_EVENTS_SQL = f"""
WITH {WINDOW_SQL}
SELECT patient_id, event_id, event_date, event_value, days_before FROM observed"""


def observation_window_events(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Return events in the 2,000 days up to each patient's index date and write them as CSV."""
    observed = timeline.get_observed_events(
        *inputs.read_event_log(spark, warehouse)
    ).drop("index_date")
    observed = checkpoint_rows(observed)
    event_files.write_window_events(observed, resolve_output_location(spark, output))
    return observed


PREDICTION_WINDOW_EVENTS_SQL = f"""
WITH {WINDOW_SQL}
SELECT patient_id, event_id, event_date, event_value, -days_before AS days_after
FROM anchored WHERE days_before BETWEEN -30 AND 0"""


def prediction_window_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return events in the 30-day prediction window starting on each patient's index date."""
    events, deaths = inputs.read_event_log(spark, warehouse)
    index_dates_df = timeline.materialize_index_dates(events, deaths)
    return timeline.filter_prediction_window(events, index_dates_df).drop("index_date")


SORTED_VOCABULARY_SQL = """
SELECT event_id, (row_number() OVER (ORDER BY event_id) - 1)::INT AS feature_index
FROM (SELECT DISTINCT event_id FROM patient_events)"""


def sorted_vocabulary(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Index all event codes in sorted order and save the vocabulary for reuse."""
    events, _ = inputs.read_event_log(spark, warehouse)
    vocabulary = features.sorted_vocabulary(events)
    return save_table(
        vocabulary.entries, f"{resolve_output_location(spark, output)}/vocabulary"
    )


COUNT_FEATURES_SQL = f"""
WITH {WINDOW_SQL}
SELECT patient_id, event_id, event_count,
       (2000 * event_count + scale) // (2 * scale) / 1000 AS feature_value
FROM (SELECT *, max(event_count) OVER (PARTITION BY event_id) AS scale FROM counts)"""


def count_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count observation window events per patient and code, scaled by each code's maximum count."""
    scaled = features.count_features(
        timeline.get_observed_events(*inputs.read_event_log(spark, warehouse))
    )
    return scaled.select("patient_id", "event_id", "event_count", "feature_value")


# Expects a ``chosen`` CTE of events. Scales in fixed point (six decimals), rounding half to even.
DOMAIN_SCALING_SQL = """
totals AS (
    SELECT patient_id, feature_index,
           sum((CASE WHEN domain = 'LAB' THEN 1 ELSE event_value END * 1e6)::HUGEINT) AS total
    FROM chosen JOIN feature_map USING (event_id)
    WHERE domain IS NOT NULL AND isfinite(event_value) GROUP BY ALL
),
quotients AS (
    SELECT *, abs(total) * 1000000 // abs(scale) AS whole,
           2 * (abs(total) * 1000000 % abs(scale)) - abs(scale) AS past_half
    FROM (SELECT *, coalesce(nullif(max(total) OVER (PARTITION BY feature_index), 0), 1000000)
                        AS scale
          FROM totals)
),
scaled AS (
    SELECT patient_id, feature_index, total / 1e6 AS raw_value,
           sign(total) * sign(scale)
               * (whole + (past_half > 0 OR past_half = 0 AND whole % 2 = 1)::INT) / 1e6
               AS feature_value
    FROM quotients
)"""

DOMAIN_FEATURES_SQL = f"""
WITH {WINDOW_SQL}, chosen AS (SELECT * FROM observed), {DOMAIN_SCALING_SQL}
SELECT * FROM scaled"""


def domain_features(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Build scaled features from observation window events and write them as CSV.

    Diagnosis and drug values are summed, and lab events are counted.
    """
    observed = timeline.get_observed_events(*inputs.read_event_log(spark, warehouse))
    scaled = features.domain_features(observed, inputs.feature_map(spark, warehouse))
    event_files.write_features(scaled, resolve_output_location(spark, output))
    return scaled.select("patient_id", "feature_index", "raw_value", "feature_value")


APPLY_FITTED_SCALE_SQL = f"""
WITH {WINDOW_SQL},
fitted AS (
    SELECT event_id, max(event_count) AS scale,
           (row_number() OVER (ORDER BY event_id) - 1)::INT AS feature_index
    FROM counts WHERE index_date < DATE '2016-01-01' GROUP BY event_id
)
SELECT patient_id, event_id, feature_index, event_count / scale AS feature_value
FROM counts JOIN fitted USING (event_id) WHERE index_date >= DATE '2016-01-01'"""


def apply_fitted_scale(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    cutoff: datetime.date = datetime.date(2016, 1, 1),
) -> DataFrame:
    """Encode later patients' counts with a vocabulary and scale fitted on earlier patients.

    The encoding is fitted on patients with an index date before ``cutoff`` and saved. Later
    patients are excluded from fitting to avoid data leakage, so their scaled values can exceed 1.
    """
    observed = timeline.get_observed_events(*inputs.read_event_log(spark, warehouse))
    counts = checkpoint_rows(features.count_events(observed, keep=["index_date"]))
    before_cutoff = F.col("index_date") < F.lit(cutoff.isoformat()).cast("date")
    encoding = features.fit_count_encoding(counts.filter(before_cutoff))
    saved_encoding = save_table(
        encoding.entries, f"{resolve_output_location(spark, output)}/encoding"
    )
    scaled = features.apply_scale(
        counts.filter(~before_cutoff), saved_encoding, "event_id", "event_count"
    )
    return scaled.select("patient_id", "event_id", "feature_index", "feature_value")
