"""Test operators on small synthetic datasets against hand-computed or brute-force results."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from careloom.operators import (
    clinical,
    cohorts,
    metrics,
    phenotype,
    populations,
    profiling,
    purity,
)
from careloom.operators.diabetes import TYPE2_DIABETES
from tests.support import assert_rows_equal, pairwise_auc, collect_sorted_rows

RECORD_SCHEMA = "member_id string, source string, event_time timestamp_ntz, item_name string, lab_value double"

# Member ID -> (diagnosis codes, order day by drug, lab values by name, expected label).
HISTORIES = {
    "untreated": (["250.00"], {}, {}, 1),
    "insulin only": (["250.4"], {"Lantus": 1}, {}, 1),
    "tablets first": (["250.00"], {"metformin": 1, "lantus": 2}, {}, 1),
    "both at once": (["250.00"], {"metformin": 1, "lantus": 1}, {}, 3),
    "both types": (["250.00", "250.01"], {}, {}, 1),
    "unlisted spelling": (["250.40"], {}, {"Glucose": 90.0}, 3),
    "just normal": ([], {}, {"Glucose": 109.9}, 2),
    "just abnormal": ([], {}, {"Glucose": 110.0}, 3),
    "unlisted test": ([], {}, {"GLUCOSE": 200.0}, 2),
    "high a1c": ([], {}, {"Glucose": 90.0, "HbA1c": 6.0}, 3),
    "screened": (["V77.1"], {}, {"Glucose": 90.0}, 3),
    "never tested": ([], {"aspirin": 1}, {}, 3),
}


def test_standard_diabetes_rules(table):
    rows = []
    for member, (diagnoses, drugs, labs, _) in HISTORIES.items():
        rows += [(member, "diagnosis", None, code, None) for code in diagnoses]
        rows += [
            (member, "medication", datetime(2020, 1, day), name, None)
            for name, day in drugs.items()
        ]
        rows += [(member, "lab", None, name, value) for name, value in labs.items()]
    evidence = phenotype.build_member_evidence(
        table(rows, RECORD_SCHEMA), TYPE2_DIABETES
    )
    expected = {member: history[-1] for member, history in HISTORIES.items()}
    assert dict(phenotype.labels(evidence, TYPE2_DIABETES).collect()) == expected
    strict_rules = replace(TYPE2_DIABETES, exclude_type1_patients=True)
    assert dict(phenotype.labels(evidence, strict_rules).collect()) == expected | {
        "both types": 3
    }


def test_code_lists_match_with_and_without_case_sensitivity(table):
    records = table(
        [("m", "lab", None, name, 1.0) for name in ("A1c", "a1c", "a1c ")],
        RECORD_SCHEMA,
    )
    code_lists = table(
        [("lab_filter", "A1C"), ("dx_filter", "a1c ")], "list_name string, code string"
    )
    assert_rows_equal(
        clinical.listed_records(records, code_lists).select("item_name"),
        [("A1c",), ("a1c",)],
    )
    assert_rows_equal(
        clinical.listed_records(records, code_lists, False).select("item_name"),
        [("a1c",)],
    )


def test_cohort_set_operations(table):
    left, right = (table([(n,) for n in ids], "id int") for ids in ([1, 1, 2], [2, 3]))
    assert_rows_equal(
        populations.cohort_union(left, right, key="id"), [(1,), (2,), (3,)]
    )
    assert_rows_equal(populations.cohort_intersect(left, right, key="id"), [(2,)])
    assert_rows_equal(populations.cohort_except(left, right, key="id"), [(1,)])


@pytest.mark.parametrize("rank_error", [0.0, 1e-4])
def test_cohort_statistics_uses_lower_median(table, rank_error):
    summary = table(
        [("dead", n) for n in (4, 1, None, 3, 2)], "cohort string, days int"
    )
    actual = cohorts.cohort_statistics(summary, ["days"], rank_error)
    assert_rows_equal(actual, [("dead", "days", 4, 1, 4, 2.5, 2)])


def test_approximate_median_is_within_rank_error(spark):
    summary = spark.range(1, 400_001, numPartitions=7).selectExpr(
        "'dead' AS cohort", "id"
    )
    median = cohorts.cohort_statistics(summary, ["id"], 1e-4).first().median_value
    assert abs(median - 200_000) <= 41


def test_patients_per_code_estimate_is_accurate_and_ignores_duplicates_and_partitioning(
    spark,
):
    patients = spark.range(1, 2**17).toDF("patient_id")
    events = patients.withColumn(
        "event_id", F.floor(F.log2("patient_id")).cast("string")
    )
    estimates = profiling.estimate_patients_per_code(events.coalesce(1))
    for _, patients, estimate in estimates.collect():
        assert abs(estimate - patients) <= 0.05 * patients
    with_duplicates = profiling.estimate_patients_per_code(
        events.union(events).repartition(5)
    )
    assert_rows_equal(
        with_duplicates.drop("event_count"),
        collect_sorted_rows(estimates.drop("event_count")),
    )


def test_binary_metrics(table):
    rows = [
        ("a", 1, 1),
        ("a", 1, 1),
        ("a", 1, 0),
        ("a", 0, 1),
        ("a", 0, 0),
        ("b", 0, 0),
    ]
    assert_rows_equal(
        metrics.binary_metrics(
            table(rows, "part string, label int, prediction int"), ["part"]
        ),
        [
            ("a", 2, 1, 1, 1, 0.6, 7 / 12, 2 / 3, 2 / 3, 2 / 3),
            ("b", 0, 0, 1, 0, 1.0, None, 0.0, 0.0, 0.0),
        ],
    )


def test_tied_scores_share_roc_point_and_get_half_credit_in_auc(table, as_if_large):
    scores = table([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, score double")
    expected_points = [
        (0.8, 1, 0, 0.5, 0.0),
        (0.4, 2, 1, 1.0, 0.5),
        (0.1, 2, 2, 1.0, 1.0),
    ]
    assert_rows_equal(metrics.roc_curve(scores), expected_points)
    assert metrics.overall_auc(scores, "score") == 0.875
    assert metrics.overall_auc(scores.filter("label = 1"), "score") is None
    assert metrics.overall_auc(scores.limit(0), "score") is None


def test_exact_and_approximate_auc_on_skewed_scores(table, as_if_large):
    rng = np.random.default_rng(0)
    labels = (rng.random(9000) < 0.2).astype(int)
    scores = np.exp(8 * rng.normal(labels)) * (rng.random(9000) < 0.6)
    df = table(zip(labels.tolist(), scores.tolist()), "label int, score double")
    expected_auc = pairwise_auc(labels, scores)
    class_counts = (labels.sum(), 9000 - labels.sum())
    assert_rows_equal(metrics.roc_auc(df), [(*class_counts, expected_auc)])
    assert tuple(metrics.approx_roc_auc(df).first()) == (
        *class_counts,
        pytest.approx(expected_auc, abs=0.002),
    )


def test_purity_and_class_distribution(table):
    members = [(0, 1)] * 3 + [(0, 2)] + [(1, 1)] * 2 + [(1, 2)] * 4
    counts = purity.contingency(table(members, "cluster int, label int"), [1, 2])
    counts = purity.with_empty_clusters(
        counts, table([(0,), (1,), (2,)], "cluster int"), [1, 2]
    )
    assert_rows_equal(purity.purity(counts), [(10, 0.7)])
    assert_rows_equal(
        purity.class_distribution(counts, [1, 2]).filter("label = 1"),
        [(1, 0, 3, 5, 4, 0.6), (1, 1, 2, 5, 6, 0.4), (1, 2, 0, 5, 0, 0.0)],
    )
