"""Test classifiers against brute-force reference implementations on small synthetic datasets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from careloom.models import sgd
from careloom.models.sgd import SgdSettings
from tests.support import (
    assert_rows_equal,
    pairwise_auc,
    collect_sorted_rows,
    make_sparse_samples,
)

WIDTH = 8

# Sparse signed features (one all-zero, one of tiny magnitude), with empty and duplicate rows.
_rng = np.random.default_rng(3)
X = _rng.integers(-4, 5, (300, WIDTH)) / 4 * (_rng.random((300, WIDTH)) < 0.6)
X[:, 6], X[:, 7], X[:5], X[5:10] = 0, X[:, 7] / 1000, 0, X[10]
Y = (X[:, 0] - X[:, 1] + X[:, 2] * X[:, 3] + _rng.normal(0, 0.4, 300) > 0.1).astype(int)


pytestmark = pytest.mark.usefixtures("several_shards")


@pytest.fixture(scope="module")
def samples(spark):
    return make_sparse_samples(spark, X, Y)


def column(df, col_name):
    return np.array(
        [value for _, value in collect_sorted_rows(df.select("sample_id", col_name))]
    )


@pytest.mark.parametrize(
    "update, weight", [("gradient", 0.025), ("unscaled_label", 0.075)]
)
def test_single_sgd_update(spark, update, weight):
    samples_df = make_sparse_samples(spark, np.array([[0.5, 0]]), [1])
    model = sgd.train_sgd(samples_df, 2, SgdSettings(eta=0.1, mu=0.5, update=update))
    assert_rows_equal(model, [(0, 1, weight * 0.9), (1, 0, 0.0)])


def test_single_shard_sgd_matches_sequential_reference(samples):
    weights = np.zeros(WIDTH)
    for (sample_id,) in (
        samples.select("sample_id").orderBy(F.xxhash64("sample_id")).collect()
    ):
        weights += (
            0.3
            * X[sample_id]
            * (Y[sample_id] - 1 / (1 + np.exp(-X[sample_id] @ weights)))
        )
        weights *= 1 - 2 * 0.3 * 0.2
    model = sgd.train_sgd(
        samples, WIDTH, SgdSettings(eta=0.3, mu=0.2, shards=1, block_rows=1)
    )
    assert_rows_equal(
        model, list(zip(range(WIDTH), np.count_nonzero(X, axis=0), weights))
    )


def fit_sgd_weights(samples_df, **settings):
    return np.array(
        collect_sorted_rows(sgd.train_sgd(samples_df, WIDTH, SgdSettings(**settings)))
    )[:, 2]


@pytest.mark.parametrize("shards", [1, 6, 12])
def test_minibatch_sgd_approximates_sequential_sgd_for_any_shard_count(samples, shards):
    sequential_weights = fit_sgd_weights(samples, eta=0.01, shards=1, block_rows=1)
    minibatch_weights = fit_sgd_weights(samples, eta=0.01, shards=shards)
    assert np.linalg.norm(
        minibatch_weights - sequential_weights
    ) < 0.05 * np.linalg.norm(sequential_weights)


def test_sharded_sgd_is_independent_of_partitioning(samples):
    model = sgd.train_sgd(samples, WIDTH)
    assert collect_sorted_rows(
        sgd.train_sgd(samples.repartition(5), WIDTH)
    ) == collect_sorted_rows(model)
    assert (
        pairwise_auc(Y, column(sgd.score_linear(samples, model), "probability")) > 0.85
    )


@pytest.mark.parametrize("last_feature", [1, 100_000])
def test_duplicate_ids_are_scored_independently_for_any_feature_count(
    spark, table, last_feature
):
    samples_df = make_sparse_samples(
        spark, np.array([[1.0, 0, 9], [2.0, 0, 0]]), [0, 0]
    )
    model = table([(0, 1, 1.0), (last_feature, 1, 1.0)], sgd.MODEL_SCHEMA)
    scored_df = sgd.score_linear(samples_df.withColumn("sample_id", F.lit(7)), model)
    assert_rows_equal(scored_df.select("margin"), [(1.0,), (2.0,)])


def test_extreme_feature_values_produce_valid_probabilities(spark, table):
    samples_df = make_sparse_samples(
        spark, np.array([[1e308, 1e308], [1e308, 9e307], [0, 1e308]]), [0] * 3
    )
    model = table([(0, 1, 5.0), (1, 1, -5.0)], sgd.MODEL_SCHEMA)
    assert column(sgd.score_linear(samples_df, model), "probability").tolist() == [
        0.5,
        1.0,
        0.0,
    ]


def kernel_matrix(kernel):
    gamma = 1 / (WIDTH * X.var())
    squared_distances = ((X[:, None] - X) ** 2).sum(axis=2)
    if kernel == "rbf":
        return np.exp(-gamma * squared_distances)
    return X @ X.T if kernel == "linear" else (gamma * X @ X.T) ** 3


def min_svm_objective(gram_matrix, c):
    """Return the minimum SVM objective by solving the dual with SMO (Platt, 1998)."""
    signs = 2.0 * Y - 1
    lower_bounds = np.minimum(c * signs, 0)
    upper_bounds = np.maximum(c * signs, 0)
    dual_coefs = np.zeros(len(Y))
    while True:
        gradient = signs - gram_matrix @ dual_coefs
        i = np.where(dual_coefs < upper_bounds - 1e-12, gradient, -np.inf).argmax()
        j = np.where(dual_coefs > lower_bounds + 1e-12, gradient, np.inf).argmin()
        if (kkt_violation := gradient[i] - gradient[j]) < 1e-4:
            return dual_coefs @ signs - dual_coefs @ gram_matrix @ dual_coefs / 2
        curvature = (
            gram_matrix[i, i] + gram_matrix[j, j] - 2 * gram_matrix[i, j] + 1e-12
        )
        step = min(
            kkt_violation / curvature,
            upper_bounds[i] - dual_coefs[i],
            dual_coefs[j] - lower_bounds[j],
        )
        dual_coefs[[i, j]] += step, -step


def find_best_split(node_mask, min_leaf):
    """Search all splits and return the (left, right) masks of the first with minimum impurity."""
    best_impurity = Y[node_mask].var() * node_mask.sum() - 1e-9
    best_masks = None
    for signed_feature in (sign * values for values in X.T for sign in (1, -1)):
        for threshold in np.unique(signed_feature[node_mask & (signed_feature > 0)]):
            right_mask = signed_feature >= threshold
            child_masks = (node_mask & ~right_mask, node_mask & right_mask)
            if min(mask.sum() for mask in child_masks) >= min_leaf:
                impurity = sum(Y[mask].var() * mask.sum() for mask in child_masks)
                if impurity < best_impurity:
                    best_impurity = impurity - 1e-9
                    best_masks = (~right_mask, right_mask)
    return best_masks


def reference_tree_predictions(node_mask, max_depth, min_leaf, min_split):
    split_masks = (
        max_depth != 0
        and node_mask.sum() >= min_split
        and find_best_split(node_mask, min_leaf)
    )
    if not split_masks:
        return np.full(len(X), Y[node_mask].mean())
    child_limits = (max_depth and max_depth - 1, min_leaf, min_split)
    return sum(
        mask * reference_tree_predictions(node_mask & mask, *child_limits)
        for mask in split_masks
    )
