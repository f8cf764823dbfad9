from collections import Counter

import pytest

import corpus_pipeline
from careloom import session
from careloom.llm import queries
from tests.llm.support import EDGE_CASE_ROWS, random_words, random_sentences
from tests.support import physical_plan, collect_sorted_rows


def write_warehouse(warehouse_dir, table, docs, label_rows, benchmark_rows):
    docs.write.parquet(f"{warehouse_dir}/documents.parquet")
    table(label_rows, "doc_id bigint, quality int").write.parquet(
        f"{warehouse_dir}/labels.parquet"
    )
    table(benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{warehouse_dir}/benchmark.parquet"
    )
    return str(warehouse_dir)


def test_pipeline_applies_every_stage(spark, corpus, table, tmp_path):
    clean_rows = [(n, random_sentences(n, 150), "web") for n in range(100, 160)]
    # Deliberately corrupted synthetic text.
    low_quality_rows = [
        (n, "### ".join(random_words(n, 150)), "web") for n in range(200, 260)
    ]
    duplicate_rows = [
        (300, clean_rows[0][1], "web"),
        (301, clean_rows[1][1] + " More.", "web"),
        clean_rows[2],
    ]
    label_rows = [(n, 1) for n, _, _ in clean_rows[:40]] + [
        (n, 0) for n, _, _ in low_quality_rows[:40]
    ]
    docs = corpus(clean_rows + low_quality_rows + duplicate_rows)
    warehouse_dir = write_warehouse(
        tmp_path, table, docs, label_rows, [(0, random_sentences(159, 20))]
    )

    result_df = corpus_pipeline.run(spark, warehouse_dir)
    assert result_df.columns == [*docs.columns, "shard", "slot"]
    row_counts = Counter(collect_sorted_rows(result_df.drop("shard", "slot")))
    assert sorted(row_counts) == collect_sorted_rows(corpus(clean_rows[:-1]))
    assert set(row_counts.values()) == {1, 2} and row_counts.total() == pytest.approx(
        1.5 * 59, abs=1
    )
    assert result_df.select("shard", "slot").distinct().count() == row_counts.total()


@pytest.mark.parametrize(("rows", "texts"), [(EDGE_CASE_ROWS, 9), ([], 0)])
def test_pipeline_handles_edge_case_and_empty_corpora(
    spark, corpus, table, tmp_path, rows, texts
):
    warehouse_dir = write_warehouse(tmp_path, table, corpus(rows), [], [])
    assert (
        corpus_pipeline.run(spark, warehouse_dir).select("text").distinct().count()
        == texts
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_shards,
        queries.personal_data_report,
        queries.source_mix,
        queries.quality_verdicts,
        queries.benchmark_contamination,
        queries.secret_report,
    ],
)
def test_relational_operators_avoid_python_udfs_and_cross_joins(
    spark, warehouse, monkeypatch, query
):
    plans = []
    df_class = type(session.small_table(spark, [], "id int"))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or original_write(df)),
    )
    plans.append(physical_plan(query(spark, warehouse)))
    assert len(plans) > 1
    for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop"):
        assert not any(node in plan for plan in plans)
