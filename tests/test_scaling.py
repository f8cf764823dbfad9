"""Test that code paths for large or skewed tables return the same rows as the default paths."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from careloom.models.components import principal_components
from careloom.models.shards import Shards
from careloom.operators import timeline
from careloom.operators.cohorts import events_with_cohort
from careloom.operators.features import SparseTable
from careloom.operators.joins import join_size_aware, join_salted
from careloom.operators.ordering import (
    add_row_index,
    add_row_number,
    add_running_totals,
)
from careloom.operators.visits import number_visits
from careloom.queries import cohorts, features, inputs, phenotypes
from careloom.session import get_shared_dir, repartition_scan
from careloom.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    physical_plan,
    collect_sorted_rows,
    make_sparse_samples,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows are identical and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(
        F.nullif(F.col("id") % 101, F.lit(1))
    )
    return spark.range(8000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(60).selectExpr("int(id % 50) AS key", "id AS detail")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, as_if_large, how):
    salted = join_salted(skewed, lookup, ["key"], how, hot_key_rows=250)
    assert "_salt" in physical_plan(salted)
    assert_rows_equal(salted, collect_sorted_rows(skewed.join(lookup, "key", how)))


def test_salted_join_distributes_duplicate_rows_across_partitions(
    skewed, lookup, as_if_large
):
    joined = join_salted(skewed, lookup, ["key"], "left_semi", hot_key_rows=100)
    partition_sizes = (
        joined.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 2000


def test_lookup_is_broadcast_only_below_size_threshold(skewed, lookup, as_if_large):
    broadcast_join = join_size_aware(skewed, lookup, ["key"])
    shuffle_join = join_size_aware(skewed, lookup, ["key"], broadcast_bytes=100)
    assert "Broadcast" in physical_plan(
        broadcast_join
    ) and "Broadcast" not in physical_plan(shuffle_join)
    assert_rows_equal(shuffle_join, collect_sorted_rows(broadcast_join))


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_and_row_numbers_match_window_functions(spark, as_if_large, by):
    key = F.when(F.col("id") % 3 > 0, 5).otherwise(F.nullif(F.col("id") % 11, F.lit(0)))
    df = spark.range(3000).withColumns({"key": key, "amount": F.col("id") % 7})
    window = Window.partitionBy(*by).orderBy(F.desc("id"))
    running_totals = add_running_totals(
        df, by, [F.desc("id")], {"total": F.col("amount")}
    )
    assert_rows_equal(
        running_totals,
        collect_sorted_rows(df.withColumn("total", F.sum("amount").over(window))),
    )
    numbered = add_row_number(df, by, [F.desc("id")], "place")
    assert_rows_equal(
        numbered,
        collect_sorted_rows(df.withColumn("place", F.row_number().over(window))),
    )


@pytest.mark.parametrize("size", [0, 3, 2000])
def test_row_index_is_contiguous(spark, as_if_large, size):
    indexed, count = add_row_index(
        spark.range(size).selectExpr("string(id) AS code"), ["code"], "n"
    )
    assert count == size
    assert_rows_equal(
        indexed, [(code, n) for n, code in enumerate(sorted(map(str, range(size))))]
    )


def test_number_visits_uses_range_partitioning_for_hot_key(
    spark, warehouse, as_if_large
):
    skewed_subject_id = F.when(F.col("hadm_id") % 3 == 0, 0).otherwise(
        F.col("subject_id")
    )
    admissions = read_table(spark, warehouse, "admissions").withColumn(
        "subject_id", skewed_subject_id
    )
    range_partitioned = number_visits(admissions, admissions, hot_key_rows=100)
    assert "_range" in physical_plan(range_partitioned)
    assert_rows_equal(
        range_partitioned, collect_sorted_rows(number_visits(admissions, admissions))
    )


def test_tree_aggregation_sums_large_arrays(spark):
    def compute_partial_sum(batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return {"seen": np.bincount(ids, minlength=6)} if ids else {}

    total = Shards.deal(spark.range(6), "id", 9).total(compute_partial_sum, size=2**30)
    assert total["seen"].tolist() == [1] * 6


def test_sparse_aggregation_preserves_shape_and_zeros(spark):
    def compute_partial_sum(batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return (
            {"seen": -0.5 * np.bincount(ids, minlength=10).reshape(2, 5)} if ids else {}
        )

    total = Shards.deal(spark.range(0, 10, 3), "id", 5).total(
        compute_partial_sum, size=2**30, sparse=True
    )
    assert total["seen"].tolist() == [[-0.5, 0, 0, -0.5, 0], [0, -0.5, 0, 0, -0.5]]


def test_scans_prune_unused_columns(spark, warehouse):
    plan = physical_plan(features.prediction_window_events(spark, warehouse))
    assert "event_description" not in plan
    plan = physical_plan(cohorts.top_codes(spark, warehouse))
    assert (
        "struct<patient_id:bigint,event_id:string>" in plan
        and "WindowGroupLimit" in plan
    )


def test_salted_join_detects_hot_keys_from_precomputed_counts(skewed, as_if_large):
    key_counts = skewed.groupBy("key").count()
    salted = join_salted(
        skewed, key_counts, ["key"], hot_key_rows=250, counted_in="count"
    )
    assert "_salt" in physical_plan(salted)
    assert_rows_equal(salted, collect_sorted_rows(skewed.join(key_counts, "key")))


def test_get_observed_events_scans_events_twice(spark, warehouse):
    events, deaths = inputs.read_event_log(spark, warehouse)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    timeline.get_observed_events(
        events.mapInArrow(count_rows, events.schema), deaths
    ).count()
    assert rows_read.value == 2 * events.count()


@pytest.mark.parametrize(
    "query", [phenotypes.phenotype_cases, phenotypes.phenotype_controls]
)
def test_diagnosis_code_filter_is_pushed_down(spark, warehouse, query):
    plan_lines = physical_plan(query(spark, warehouse)).splitlines()
    assert any(
        line.startswith("PushedFilters") and "In(code_id" in line for line in plan_lines
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_pca_on_small_table_uses_multiple_partitions(spark):
    matrix = np.random.default_rng(0).normal(size=(60, 3))
    samples = make_sparse_samples(spark, matrix, np.zeros(60)).drop("label")
    pca_result = principal_components(SparseTable(samples, 3), "sample_id")
    num_nonempty_partitions = (
        pca_result.shards.rows.select(F.spark_partition_id()).distinct().count()
    )
    assert num_nonempty_partitions == pca_result.shards.count > 1
    np.testing.assert_allclose(
        pca_result.variances, np.linalg.eigvalsh(np.corrcoef(matrix.T))[::-1]
    )


def test_repartition_scan_scales_partition_count_with_input_size(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.openCostInBytes", "128m")
    monkeypatch.setattr("careloom.session._SPREAD_BYTES", 10_000, raising=False)
    max_partition_sizes = []
    for size in (2000, 8000):
        df = spark.range(size * spark.sparkContext.defaultParallelism, numPartitions=1)
        df.select(F.xxhash64("id").alias("id")).write.parquet(f"{tmp_path}/{size} rows")
        repartitioned = repartition_scan(spark.read.parquet(f"{tmp_path}/{size} rows"))
        partition_sizes = [
            count
            for _, count in repartitioned.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == df.count()
        max_partition_sizes.append(max(partition_sizes))
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]


def test_cohort_assignment_avoids_shuffle_when_deaths_table_is_small(
    table, as_if_large
):
    events = table([(1,), (1,), (2,), (None,)], "patient_id bigint").repartition(3)
    labelled = events_with_cohort(
        events, table([(1,), (1,), (None,)], "patient_id bigint")
    )
    assert dict(labelled.groupBy("cohort").count().collect()) == {"dead": 2, "alive": 2}
    assert labelled.rdd.getNumPartitions() == 3
