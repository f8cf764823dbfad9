"""Test PCA and clustering against NumPy on synthetic member data."""

import numpy as np
import pytest

from careloom.models import clustering
from careloom.models.components import principal_components
from careloom.operators.features import SparseTable
from tests.support import collect_sorted_rows, make_sparse_samples

pytestmark = pytest.mark.usefixtures("several_shards")


def make_pca_points(spark, matrix, **options):
    features_df = make_sparse_samples(spark, matrix, np.zeros(len(matrix))).drop(
        "label"
    )
    return principal_components(
        SparseTable(features_df, matrix.shape[1]), "sample_id", **options
    )


def collect_coordinates(points):
    return np.array([point for _, point in collect_sorted_rows(points.shards.rows)])


@pytest.mark.parametrize("covariance_width", [1000, 0])
def test_pca_matches_numpy_svd(spark, covariance_width):
    rng = np.random.default_rng(0)
    matrix = np.maximum(rng.normal(size=(200, 4)) @ rng.normal(size=(4, 50)), 0)
    matrix[:, 0] += 1e6
    _, singular_values, principal_axes = np.linalg.svd(
        z := (matrix - matrix.mean(0)) / matrix.std(0, ddof=1)
    )
    with_constants = np.column_stack([matrix, np.full(200, 0.1), np.zeros(200)])
    points = make_pca_points(
        spark, with_constants, components=3, covariance_width=covariance_width
    )
    np.testing.assert_allclose(points.variances, singular_values[:3] ** 2 / 199)
    np.testing.assert_allclose(
        np.abs(collect_coordinates(points)), np.abs(z @ principal_axes[:3].T), atol=1e-5
    )


def test_pca_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("careloom.models.components._MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not settle"):
        make_pca_points(
            spark, np.random.default_rng(0).normal(size=(90, 80)), covariance_width=0
        )


def test_recovers_true_clusters_when_one_has_zero_variance(spark):
    rng = np.random.default_rng(1)
    true_labels = np.repeat([0, 1, 2], 60)
    matrix = (
        10 * np.eye(3, 4)[true_labels]
        + rng.normal(size=(180, 4)) * (true_labels > 0)[:, None]
    )
    matrix[:, 3] = 0
    assignments = np.array(
        collect_sorted_rows(
            clustering.cluster_kmeans_and_gmm(make_pca_points(spark, matrix), [3])
        )
    )
    for predicted_labels in assignments[:, 1:].T:
        assert (
            len(set(predicted_labels))
            == len(set(zip(predicted_labels, true_labels)))
            == 3
        )


def test_gmm_separates_clusters_that_differ_only_in_variance(spark):
    true_labels = np.repeat([0, 1], 150)
    matrix = (
        np.random.default_rng(2).normal(size=(300, 3))
        * np.where(true_labels, 10, 0.1)[:, None]
    )
    points = make_pca_points(spark, matrix)
    assert points.shards.count > 1
    assignments = np.array(
        collect_sorted_rows(
            clustering.cluster_kmeans_and_gmm(points, [2], random_starts=9)
        )
    )
    assert abs((assignments[:, 2] == true_labels).mean() - 0.5) > 0.48


@pytest.mark.parametrize("members", [0, 1, 2])
def test_fewer_members_than_clusters(spark, members):
    points = make_pca_points(spark, np.eye(members, 3))
    assert np.count_nonzero(points.variances) == max(members - 1, 0)
    assignments = collect_sorted_rows(clustering.cluster_kmeans_and_gmm(points, [3]))
    assert len(assignments) == members and all(
        {*row[1:]} <= {0, 1, 2} for row in assignments
    )
