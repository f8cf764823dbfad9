from collections import Counter

import pytest
from pyspark.sql import functions as F

from careloom.llm.sharding import (
    find_moved_records,
    rendezvous_shard,
    shard_records,
    write_shards,
)
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import assert_proportion_close, collect_sorted_rows


def assert_contiguous_slots(sharded_df):
    shard_slots = collect_sorted_rows(sharded_df.select("shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_keys_are_distributed_in_proportion_to_shard_weights(spark):
    shard_col = rendezvous_shard(F.col("id"), [1, 3, 0, 4])
    counts = dict(
        spark.range(40_000).groupBy(shard_col.alias("shard")).count().collect()
    )
    assert 2 not in counts
    for shard_id, expected_proportion in ((0, 1 / 8), (1, 3 / 8), (3, 4 / 8)):
        assert_proportion_close(counts[shard_id], 40_000, expected_proportion)


def test_resharding_moves_records_only_to_or_from_changed_shard(spark):
    records_df = spark.range(20_000)
    moved_pdf = find_moved_records(records_df, [1] * 24, [1] * 25, "id").toPandas()
    assert set(moved_pdf.new_shard) == {24}
    assert_proportion_close(len(moved_pdf), 20_000, 1 / 25)
    assert set(
        find_moved_records(records_df, [1, 2, 1], [1, 0, 1], "id").toPandas().old_shard
    ) == {1}
    assert set(
        find_moved_records(records_df, [1, 2, 1], [3, 2, 1], "id").toPandas().new_shard
    ) == {0}


def test_slots_are_independent_of_partitioning(spark, as_if_large):
    single_partition_df, multi_partition_df = (
        shard_records(spark.range(0, 3000, 1, n), [1, 2], "id") for n in (1, 7)
    )
    assert_contiguous_slots(single_partition_df)
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_slot_assignment_splits_skewed_key_across_tasks(spark, as_if_large):
    sharded_df = shard_records(
        spark.range(0, 4000, 1, 8).select(F.lit(5).alias("doc_id")), [1, 1]
    )
    assert_contiguous_slots(sharded_df)
    assert len(sharded_df.inputFiles()) > 3


def test_write_shards_round_trips_edge_case_rows(corpus, tmp_path):
    docs_df = corpus(EDGE_CASE_ROWS)
    sharded_df = shard_records(docs_df.withColumn("slot", F.lit("old")), [1] * 3)
    written_df = write_shards(sharded_df, str(tmp_path / "out"))
    assert_contiguous_slots(written_df)
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df
    )
    assert written_df.select("doc_id", "shard").distinct().count() == len(
        {r[0] for r in EDGE_CASE_ROWS}
    )
    assert list((tmp_path / "out").glob("shard=*"))


def test_empty_input_returns_no_rows(corpus):
    assert shard_records(corpus([]), [1]).count() == 0


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("inf")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), weights)
