"""Test analyses with no SQL equivalent using held-out accuracy, brute-force references and invariants."""

import numpy as np
import pandas as pd
import pytest

from careloom.queries import admissions, clusters, cohorts, signals
from careloom.queries.inputs import SAMPLES_SQL
from careloom.queries.phenotypes import PHENOTYPE_LABELS_SQL
from tests.support import assert_proportion_close, pairwise_auc, run_sql


@pytest.fixture(scope="module")
def samples(warehouse):
    samples_pdf = run_sql(
        warehouse, f"WITH {SAMPLES_SQL} SELECT * FROM samples"
    ).to_pandas()
    return samples_pdf.set_index("sample_id")


@pytest.fixture(scope="module")
def points(warehouse):
    """Return each member's scores on the top ten principal components."""
    members_pdf = run_sql(warehouse, clusters.STANDARDIZE_FEATURES_SQL).to_pandas()
    left_singular_vectors, singular_values, _ = np.linalg.svd(
        np.vstack(members_pdf.scaled), full_matrices=False
    )
    return pd.DataFrame(
        (left_singular_vectors * singular_values)[:, :10], members_pdf.member_id
    )


@pytest.fixture(scope="module")
def label_counts(warehouse, points):
    labels = (
        run_sql(warehouse, PHENOTYPE_LABELS_SQL)
        .to_pandas()
        .set_index("member_id")
        .label
    )
    return labels[points.index].value_counts().sort_index().tolist()


def validation_auc(scored_pdf, score_col="probability"):
    validation_pdf = scored_pdf[scored_pdf.split == "validation"]
    return pairwise_auc(validation_pdf.label, validation_pdf[score_col])


def test_train_test_split(spark, warehouse):
    patients_pdf = (
        cohorts.train_test_split(spark, warehouse).toPandas().sort_values("patient_id")
    )
    for half in np.array_split((patients_pdf.split == "test").to_numpy(), 2):
        assert_proportion_close(half.sum(), len(half), 0.2)


def test_approx_cohort_medians(spark, warehouse):
    patients_pdf = run_sql(warehouse, cohorts.PATIENT_RECORD_SUMMARY_SQL).to_pandas()
    medians = cohorts.approx_cohort_medians(spark, warehouse).collect()
    assert len({row[:2] for row in medians}) == len(medians) >= 4
    for cohort, metric, count, median in medians:
        values = sorted(patients_pdf[patients_pdf.cohort == cohort][metric].dropna())
        assert (
            count == len(values)
            and median in values[(count - 3) // 2 : (count + 3) // 2]
        )


def test_approx_code_reach(spark, warehouse):
    sql = "SELECT event_id, count(DISTINCT patient_id) AS patients FROM patient_events GROUP BY ALL"
    patient_counts_pdf = cohorts.approx_code_reach(spark, warehouse).toPandas()
    patient_counts_pdf = patient_counts_pdf.merge(
        run_sql(warehouse, sql).to_pandas(), how="outer"
    )
    abs_error = (patient_counts_pdf.approx_patients - patient_counts_pdf.patients).abs()
    assert (abs_error <= np.maximum(0.05 * patient_counts_pdf.patients, 2)).all()


def test_principal_components(spark, warehouse, points):
    pca_pdf = clusters.principal_components(spark, warehouse).toPandas()
    scores_pdf = pca_pdf.pivot(
        index="member_id", columns="component", values="score"
    ).loc[points.index]
    np.testing.assert_allclose(scores_pdf.abs(), points.abs(), atol=1e-8)
    np.testing.assert_allclose(
        pca_pdf.groupby("component").component_variance.max(), points.var()
    )


def test_kmeans_members(spark, warehouse, points):
    members_pdf = (
        clusters.kmeans_members(spark, warehouse).toPandas().set_index("member_id")
    )
    members_pdf = members_pdf.loc[points.index]
    centroids = points.groupby(members_pdf.cluster).mean().loc[[0, 1, 2]].to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == members_pdf.cluster).mean() >= 0.95
    assert members_pdf.squared_distance.sum() == pytest.approx(
        squared_distances.min(axis=1).sum(), rel=0.01
    )


def test_gaussian_mixture_members(spark, warehouse, points):
    def weighted_log_density(weights):
        covariance = np.cov(points.T, aweights=weights, bias=True) + 1e-6 * np.eye(10)
        deviations = points.to_numpy() - np.average(points, axis=0, weights=weights)
        squared_mahalanobis = (deviations @ np.linalg.inv(covariance) * deviations).sum(
            axis=1
        )
        return (
            np.log(weights.mean())
            - (np.linalg.slogdet(covariance).logabsdet + squared_mahalanobis) / 2
        )

    members_pdf = (
        clusters.gaussian_mixture_members(spark, warehouse)
        .toPandas()
        .set_index("member_id")
    )
    responsibilities = np.vstack(members_pdf.probabilities[points.index])
    np.testing.assert_allclose(responsibilities.sum(axis=1), 1)
    assert (responsibilities.argmax(axis=1) == members_pdf.cluster[points.index]).all()
    assert members_pdf.cluster.nunique() > 1
    mixture_log_density = np.logaddexp.reduce(
        [weighted_log_density(column) for column in responsibilities.T]
    )
    assert mixture_log_density.sum() > weighted_log_density(np.ones(len(points))).sum()


def test_cluster_class_distribution(spark, warehouse, label_counts):
    distribution_pdf = clusters.cluster_class_distribution(spark, warehouse).toPandas()
    assert len(distribution_pdf) == 18
    assert (
        distribution_pdf.groupby(["algorithm", "label"]).members.sum().tolist()
        == label_counts * 2
    )


def test_cluster_sweep(spark, warehouse, label_counts):
    runs = clusters.cluster_sweep(spark, warehouse).collect()
    assert len({run[:3] for run in runs}) == 20
    for run in runs:
        counts = np.array(run.contingency)
        assert counts.shape == (run.k, 3) and counts.sum() == run.members
        assert run.purity == pytest.approx(counts.max(axis=1).sum() / run.members)
        if run.feature_set == "filtered":
            assert counts.sum(axis=0).tolist() == label_counts
            assert run.purity >= 0.5 or (run.algorithm, run.k) != ("kmeans", 15)


def test_seizure_learning_curve(spark, warehouse):
    curve_pdf = signals.seizure_learning_curve(spark, warehouse).toPandas()
    train_pdf = curve_pdf[curve_pdf.split == "train"].set_index("epoch")
    assert len(curve_pdf) == 24 and curve_pdf.is_best.sum() == 2
    assert train_pdf.loss[12] < train_pdf.loss[1] and train_pdf.accuracy[12] >= 0.55


def test_visit_gru_mortality(spark, warehouse, tmp_path):
    scored_pdf = admissions.visit_gru_mortality(
        spark, warehouse, str(tmp_path)
    ).toPandas()
    assert validation_auc(scored_pdf) >= 0.75
    written_df = spark.read.csv(str(tmp_path / "predictions.csv"), header=True)
    assert written_df.columns == ["SUBJECT_ID", "MORTALITY"]
    assert written_df.count() == (scored_pdf.split == "test").sum()


def test_visit_gru_report(spark, warehouse, tmp_path):
    report_pdf = admissions.visit_gru_report(spark, warehouse, str(tmp_path)).toPandas()
    sql = f"WITH {admissions.VISITS_SQL} SELECT split, label FROM sequences WHERE label IN (0, 1)"
    labels_by_split = run_sql(warehouse, sql).to_pandas().groupby("split").label
    assert len(report_pdf) == 24 and (tmp_path / "model").is_dir()
    assert (report_pdf.subjects == report_pdf.split.map(labels_by_split.size())).all()
    assert (report_pdf.positives == report_pdf.split.map(labels_by_split.sum())).all()
    assert (
        report_pdf.tp + report_pdf.fp + report_pdf.tn + report_pdf.fn
        == report_pdf.subjects
    ).all()
    np.testing.assert_allclose(
        report_pdf.accuracy, (report_pdf.tp + report_pdf.tn) / report_pdf.subjects
    )
    by_epoch_pdf = report_pdf.set_index("epoch").sort_index()
    train_pdf, validation_pdf = (
        by_epoch_pdf[by_epoch_pdf.split == split] for split in ("train", "validation")
    )
    assert (
        report_pdf.epoch[report_pdf.is_best].tolist()
        == [validation_pdf.accuracy.idxmax()] * 2
    )
    assert (
        train_pdf.loss[12] < train_pdf.loss[1] and validation_pdf.accuracy.max() >= 0.65
    )


def test_visit_gru_learning_curve(spark, warehouse):
    curve_pdf = admissions.visit_gru_learning_curve(spark, warehouse).toPandas()
    losses = curve_pdf[curve_pdf.split == "train"].sort_values("epoch").loss.tolist()
    assert len(losses) == 12 and losses[-1] < losses[0] and curve_pdf.is_best.sum() == 2
