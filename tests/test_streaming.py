"""Test that streaming and incremental results match batch results, even after an interruption."""

import re
from datetime import date
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from careloom.models import sgd
from careloom.operators.incremental import WindowFeatureStore
from careloom.operators.joins import join_salted
from careloom.queries import inputs
from careloom.queries.cohorts import PATIENT_RECORD_SUMMARY_SQL
from careloom.queries.features import WINDOW_SQL
from careloom.queries.phenotypes import PHENOTYPE_LABELS_SQL
from careloom.sources.batches import KeyedTable
from careloom.sources.tables import read_table
from careloom.streaming import events, phenotypes, samples
from careloom.streaming.feeds import Feed
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def run_interrupted(odd_warehouse, tmp_path):
    """Return a runner that streams tables in two batches, replaying the first on restart."""

    def run(start_stream, *table_names):
        output = tmp_path / "output"
        for batch_id in (0, 1):
            for name in table_names:
                rows = pq.read_table(f"{odd_warehouse}/{name}.parquet")
                feed_dir = tmp_path / "feed" / name
                feed_dir.mkdir(parents=True, exist_ok=True)
                batch_rows = rows.take(np.arange(batch_id, len(rows), 2))
                pq.write_table(batch_rows, feed_dir / f"{batch_id}.parquet")
            start_stream(Feed(str(tmp_path / "feed")), str(output)).awaitTermination()
            if batch_id == 0:
                for commit in (output / "checkpoint/commits").iterdir():
                    commit.unlink()
        return str(output)

    return run


def test_patient_summary(spark, odd_warehouse, run_interrupted):
    output = run_interrupted(
        lambda feed, output: events.stream_patient_summary(spark, feed, output),
        "patient_events",
    )
    sql = f"SELECT * EXCLUDE (cohort) FROM ({PATIENT_RECORD_SUMMARY_SQL})"
    assert_matches_sql(
        events.patient_summary_table(spark, output).read(), odd_warehouse, sql
    )


def test_window_features(spark, odd_warehouse, run_interrupted):
    deaths = read_table(spark, odd_warehouse, "mortality_events")
    output = run_interrupted(
        lambda feed, output: events.stream_window_features(spark, feed, deaths, output),
        "patient_events",
    )
    sql = f"WITH {WINDOW_SQL} SELECT * FROM counts"
    assert_matches_sql(
        events.window_feature_store(spark, output).read(), odd_warehouse, sql
    )


def test_phenotype_labels(spark, odd_warehouse, run_interrupted):
    encounters = read_table(spark, odd_warehouse, "encounters")
    rules = inputs.load_phenotype_rules(spark, odd_warehouse)
    output = run_interrupted(
        lambda feed, out: phenotypes.stream_phenotype_labels(
            spark, feed, encounters, rules, out
        ),
        "encounter_diagnoses",
        "lab_results",
        "medication_orders",
    )
    labels = (
        phenotypes.phenotype_table(spark, output).read().select("member_id", "label")
    )
    assert_matches_sql(labels, odd_warehouse, PHENOTYPE_LABELS_SQL)


def test_sample_scoring(spark, table, odd_warehouse, run_interrupted, tmp_path):
    model_path = str(tmp_path / "model")
    weights = table([(n, 0, n % 7 - 3.0) for n in range(3190)], sgd.MODEL_SCHEMA)
    model = sgd.save_linear_model(weights, model_path)
    output = run_interrupted(
        lambda feed, out: samples.stream_sample_scoring(spark, feed, model_path, out),
        "sample_lines",
    )
    predictions = samples.prediction_table(spark, output).read()
    expected = sgd.score_linear(inputs.samples(spark, odd_warehouse), model)
    assert_rows_equal(
        predictions, collect_sorted_rows(expected.select(*predictions.columns))
    )
    unscored = read_table(spark, odd_warehouse, "sample_lines").join(
        predictions, "sample_id", "anti"
    )
    assert_rows_equal(
        samples.quarantine_table(spark, output).read(), collect_sorted_rows(unscored)
    )


def test_online_training_uses_every_sample_once(spark, odd_warehouse, run_interrupted):
    # A tiny learning rate makes the effect of sample order negligible.
    settings = sgd.SgdSettings(eta=1e-7, shards=1)
    output = run_interrupted(
        lambda feed, output: samples.stream_sgd_training(
            spark, feed, output, settings=settings
        ),
        "sample_lines",
    )
    offline = sgd.train_sgd(
        inputs.samples(spark, odd_warehouse, "train"), 3190, settings
    )
    online = samples.load_online_model(spark, output)
    np.testing.assert_allclose(
        collect_sorted_rows(online), collect_sorted_rows(offline), atol=1e-10
    )


def test_merge_shifts_windows_and_recovers_from_failure(
    spark, table, tmp_path, monkeypatch
):
    def make_events(*rows):
        return table(rows, "patient_id bigint, event_id string, event_date date")

    store = WindowFeatureStore(
        spark, str(tmp_path), observation_days=10, prediction_days=0
    )
    store.merge(
        0, make_events((1, "old", date(2020, 1, 1)), (1, "new", date(2020, 3, 1)))
    )
    initial_rows = [(1, "new", date(2020, 3, 1), 1)]
    assert_rows_equal(store.read(), initial_rows)

    new_events = make_events((2, "new", date(2020, 1, 1)))
    deaths = table([(1, date(2020, 1, 5))], "patient_id bigint, death_date date")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "merge", lambda *_: 1 / 0)
        store.merge(2, new_events, deaths)
    assert_rows_equal(store.read(), initial_rows)

    for _ in range(2):
        store.merge(2, new_events, deaths)
    assert_rows_equal(
        store.changes(0, 2),
        [
            (1, "new", 1, None, "delete"),
            (1, "old", None, 1, "insert"),
            (2, "new", None, 1, "insert"),
        ],
    )
    with pytest.raises(ValueError, match="older"):
        store.merge(1, new_events)


def test_merge_reads_only_affected_patient_buckets(spark, table, tmp_path):
    schema = "patient_id bigint, event_id string, event_date date"
    store = WindowFeatureStore(spark, str(tmp_path))
    store.merge(0, table([(n, "A", date(2020, 1, 1)) for n in range(200)], schema))
    unaffected_files = {
        file: file.read_bytes()
        for file in tmp_path.rglob("*.parquet")
        if 7 not in pq.read_table(file)["patient_id"].to_pylist()
    }
    assert len(unaffected_files) == 2 * 15
    for file in unaffected_files:
        file.write_bytes(b"unreadable")
    store.merge(1, table([(7, "A", date(2020, 1, 1))], schema))
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert_rows_equal(
        store.read(), [(n, "A", date(2020, 1, 1), 1 + (n == 7)) for n in range(200)]
    )


def test_large_batch_merge_shuffles_history_once(
    spark, table, tmp_path, as_if_large, monkeypatch
):
    plans, original_merge = [], KeyedTable.merge

    def merge_spy(self, batch, changes):
        plans.append(physical_plan(changes))
        original_merge(self, batch, changes)

    monkeypatch.setattr(KeyedTable, "merge", merge_spy)
    monkeypatch.setattr(
        "careloom.sources.batches.measures_small", lambda _: False, raising=False
    )
    forced_salted_join = partial(join_salted, hot_key_rows=2)
    monkeypatch.setattr(
        "careloom.operators.incremental.join_salted", forced_salted_join, raising=False
    )
    schema = "patient_id bigint, event_id string, event_date date"
    early = date(2020, 1, 1)
    middle = date(2020, 1, 9)
    late = date(2020, 1, 15)
    store = WindowFeatureStore(spark, str(tmp_path), observation_days=10, buckets=1)
    initial_events = [
        (1, "A", early),
        (1, "B", early),
        (1, "B", middle),
        (2, "A", early),
    ]
    store.merge(0, table(initial_events, schema))
    store.merge(1, table([(1, "B", middle), (1, "B", late), (1, "C", late)], schema))
    assert_rows_equal(
        store.read(), [(1, "B", late, 3), (1, "C", late, 1), (2, "A", early, 1)]
    )
    # Expect one shuffle for the stored rows and one for the index dates.
    assert len(re.findall(r"\(\d+\) Exchange", plans[-1])) == 2
