"""Helpers for building small inputs and comparing results."""

import contextlib
import io
import math
import os
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from careloom.session import small_table
from careloom.sources.tables import SCHEMAS


def warehouse_path(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(warehouse: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{warehouse}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.6g}"))
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _type_name(data_type: pa.DataType) -> str:
    is_list = pa.types.is_list(data_type)
    return f"list<{_type_name(data_type.value_type)}>" if is_list else str(data_type)


def assert_matches_sql(actual: DataFrame | pa.Table, warehouse: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(warehouse, sql)
    actual_schema, expected_schema = (
        [(f.name, _type_name(f.type)) for f in t.schema] for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return ((score_diffs > 0) + 0.5 * (score_diffs == 0)).mean()


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_part_files(output_dir: Path) -> str:
    """Concatenate a Spark output directory's part files in order, preserving line endings."""
    return "".join(
        part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))
    )


def to_dense_matrix(samples_pdf: pd.DataFrame, num_features: int) -> np.ndarray:
    matrix = np.zeros((len(samples_pdf), num_features))
    for row, indices, values in zip(
        matrix, samples_pdf.feature_indices, samples_pdf.feature_values
    ):
        row[indices] = values
    return matrix


def make_sparse_samples(spark: SparkSession, matrix: np.ndarray, labels) -> DataFrame:
    rows = (
        (sample_id, int(label), np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for sample_id, (row, label) in enumerate(zip(matrix, labels))
    )
    schema = "sample_id bigint, label int, feature_indices array<int>, feature_values array<double>"
    return small_table(spark, rows, schema)


def fit_newton_logistic(matrix: np.ndarray, labels, c: float = 1.0) -> Callable:
    """Fit L2-regularised logistic regression with an unpenalised intercept by Newton's method.

    Return a function that predicts positive-class probabilities.
    """
    active_features = matrix.any(axis=0)

    def build_design_matrix(features: np.ndarray) -> np.ndarray:
        return np.column_stack([features[:, active_features], np.ones(len(features))])

    x, weights = build_design_matrix(matrix), np.zeros(active_features.sum() + 1)
    penalty = np.append(np.full(active_features.sum(), 1 / c), 0)
    for _ in range(12):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (p * (1 - p)) @ x + np.diag(penalty)
        weights -= np.linalg.solve(
            hessian, x.T @ (p - np.asarray(labels)) + penalty * weights
        )
    return lambda features: 1 / (1 + np.exp(-build_design_matrix(features) @ weights))


def assert_proportion_close(count: int, total: int, expected_proportion: float) -> None:
    """Assert that the count is within about four binomial standard deviations of its expected value."""
    assert abs(count - expected_proportion * total) <= 1 + 1.6 * math.sqrt(total)
