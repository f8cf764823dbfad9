"""A feature store of observation-window counts, updated incrementally as batches arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.operators.joins import join_salted
from careloom.operators.timeline import (
    OBSERVATION_DAYS,
    PREDICTION_DAYS,
    materialize_index_dates,
)
from careloom.session import checkpoint_rows
from careloom.sources.batches import BUCKETS, KeyedTable, newest

_KEYS = ["patient_id", "event_id"]
_DAILY_KEYS = [*_KEYS, "event_date"]
_HISTORY_SCHEMA = (
    "patient_id bigint, event_id string, event_date date, event_count bigint"
)
_DEATHS_SCHEMA = "patient_id bigint, death_date date"
_FEATURES_SCHEMA = (
    "patient_id bigint, event_id string, index_date date, event_count bigint"
)


class WindowFeatureStore:
    """Observation-window event counts per patient and code, always matching a full rebuild.

    A later event moves a window forward and a reported death can move it back, so counts are not
    additive across batches. The store keeps a history of daily counts, recomputes the patients
    affected by a batch by reading only their buckets, and writes only the changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        observation_days: int = OBSERVATION_DAYS,
        prediction_days: int = PREDICTION_DAYS,
        buckets: int = BUCKETS,
    ):
        self._observation_days = observation_days
        self._prediction_days = prediction_days
        make_table = partial(KeyedTable, spark, buckets=buckets)
        self._history = make_table(
            f"{path}/daily_counts", _HISTORY_SCHEMA, _DAILY_KEYS, combine=F.sum
        )
        self._deaths = make_table(
            f"{path}/deaths", _DEATHS_SCHEMA, ["patient_id"], combine=F.min
        )
        self._features = make_table(f"{path}/features", _FEATURES_SCHEMA, _KEYS)

    def merge(
        self, batch_id: int, events: DataFrame, deaths: DataFrame | None = None
    ) -> None:
        """Merge a batch. Batch IDs must increase; replaying an already merged batch is a no-op.

        The feature table is written last, so an interrupted merge leaves either its old or its new
        version.
        """
        merged_ids = self._features.batches()
        if batch_id in merged_ids:
            return
        if merged_ids and batch_id < merged_ids[-1]:
            raise ValueError(
                f"Delivery {batch_id} is older than delivery {merged_ids[-1]}."
            )

        daily_counts = events.groupBy(_DAILY_KEYS).agg(
            F.count("*").alias("event_count")
        )
        self._history.merge(batch_id, daily_counts.dropna(subset="event_date"))
        if deaths is not None:
            earliest_deaths = deaths.groupBy("patient_id").agg(
                F.min("death_date").alias("death_date")
            )
            self._deaths.merge(batch_id, earliest_deaths)
        affected_patients = (
            checkpoint_rows(self._patients_between(merged_ids[-1], batch_id))
            if merged_ids
            else None
        )
        self._features.merge(batch_id, self._differences(batch_id, affected_patients))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the current feature table, or its snapshot as of ``batch_id``."""
        return self._features.read(batch_id)

    def changes(self, old_batch_id: int, new_batch_id: int) -> DataFrame:
        """Return each row's old count, new count and change type (insert, delete, update, keep)."""
        old = self.read(old_batch_id).select(
            *_KEYS, F.col("event_count").alias("old_count")
        )
        new = self.read(new_batch_id).select(
            *_KEYS, F.col("event_count").alias("new_count")
        )
        change_type = (
            F.when(F.col("old_count").isNull(), "insert")
            .when(F.col("new_count").isNull(), "delete")
            .when(F.col("old_count") != F.col("new_count"), "update")
            .otherwise("keep")
        )
        return old.join(new, _KEYS, "full").withColumn("change_type", change_type)

    def _patients_between(self, last_merged_id: int, batch_id: int) -> DataFrame:
        """Return patients with rows written after ``last_merged_id``, even by aborted batches."""
        events = self._history.changes_between(last_merged_id, batch_id)
        deaths = self._deaths.changes_between(last_merged_id, batch_id)
        return events.select("patient_id").union(deaths.select("patient_id")).distinct()

    def _differences(self, batch_id: int, patients: DataFrame | None) -> DataFrame:
        """Compute the feature table upserts and deletes for the given patients.

        Daily counts and stored counts are joined to their index date and compared in one shuffle.
        """
        history = self._history.versions(batch_id, patients).drop("batch", "deleted")
        deaths = self._deaths.versions(batch_id, patients)
        index_dates = materialize_index_dates(
            history, deaths, self._prediction_days
        ).drop("cohort")
        stored_features = self._features.versions(among=patients).selectExpr(
            *_KEYS, "batch", "index_date AS old_date", "event_count AS old_count"
        )
        combined = history.unionByName(stored_features, allowMissingColumns=True)
        days_before_index = F.datediff("index_date", "event_date")
        count_in_window = F.when(
            days_before_index.between(0, self._observation_days), F.col("event_count")
        )
        # Tombstones store null values, so a deleted row compares the same as a missing one.
        old_values = (newest(name).alias(name) for name in ("old_date", "old_count"))
        has_events = F.col("event_count").isNotNull()
        return (
            join_salted(
                combined,
                index_dates,
                ["patient_id"],
                counted_in="event_rows",
                salt_by="event_id",
            )
            .groupBy(*_KEYS, "_salt", "index_date")
            .agg(F.sum(count_in_window).alias("event_count"), *old_values)
            .withColumns(
                {
                    "index_date": F.when(has_events, F.col("index_date")),
                    "deleted": ~has_events,
                }
            )
            .filter("NOT (index_date <=> old_date AND event_count <=> old_count)")
        )
