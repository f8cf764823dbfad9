"""Test gradients, batch independence and resumable training on synthetic signals and visits."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careloom.models.arrays import log_softmax, to_list_array
from careloom.models.networks.architectures import SIGNAL_NETWORKS, SignalMLP, VisitGRU
from careloom.models.networks.layers import batch_norm
from careloom.models.networks.scoring import batch_logits, score_network
from careloom.models.networks.training import (
    TrainingSchedule,
    backpropagate,
    train_network,
)
from careloom.operators.metrics import compute_loss_and_accuracy
from careloom.session import small_table
from tests.support import collect_sorted_rows

SIGNALS = to_list_array(np.random.default_rng(0).normal(size=(4, 23)))
VISITS = pa.array([[[0, 2], [], [1]], [[]], [[3]] * 6, [[0, 1, 2, 3], [2]]])
NETWORK_CASES = [
    (VisitGRU(4), VISITS),
    *((network_cls(23, 2), SIGNALS) for network_cls in SIGNAL_NETWORKS.values()),
]


@pytest.fixture(params=NETWORK_CASES, ids=lambda case: type(case[0]).__name__)
def case(request, spark):
    network, inputs = request.param
    weights = network.initial_weights(
        spark.createDataFrame(pa.table({"inputs": inputs})), seed=0
    )
    return network, weights, inputs


def test_gradients_match_finite_differences(case):
    network, weights, inputs = case
    labels = [0, 1, 1, 0]

    def compute_loss(weight_overrides):
        logits, _ = network.forward(
            weights | weight_overrides, inputs, np.random.default_rng(5)
        )
        return -log_softmax(logits)[range(4), labels].mean()

    batch = pa.record_batch({"inputs": inputs, "label": labels})
    _, gradients = backpropagate(network, weights, batch, np.random.default_rng(5))
    assert set(gradients) == {name for name in weights if not name.startswith("input.")}
    for name, gradient in gradients.items():
        step = 1e-7 * np.random.default_rng(1).normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-15
        ), name


def test_batched_logits_match_per_sample_logits(case):
    network, weights, inputs = case
    per_sample_logits = [
        batch_logits(network, weights, inputs.slice(i, 1))[0] for i in range(4)
    ]
    np.testing.assert_allclose(
        batch_logits(network, weights, inputs), per_sample_logits, atol=1e-12
    )


def test_batch_norm_uses_batch_stats_for_training_and_running_stats_for_inference():
    x = np.random.default_rng(0).normal(5, 3, (40, 2))
    weights = {
        "input.mean": 0.0,
        "input.deviation": np.ones(2),
        "norm.weight": 2,
        "norm.bias": 1,
    }
    train_output, backward = batch_norm("norm")(weights, x, np.random.default_rng(0))
    np.testing.assert_allclose(
        [train_output.mean(0), train_output.std(0)], [[1, 1], [2, 2]], atol=1e-4
    )
    backward(np.ones_like(x), {})
    expected = (x - 0.1 * x.mean(0)) / np.sqrt(0.9 + 0.1 * x.var(0, ddof=1))
    np.testing.assert_allclose(
        batch_norm("norm")(weights, x, None)[0], 2 * expected + 1, atol=1e-4
    )


@pytest.fixture(scope="module")
def signals(spark):
    rng = np.random.default_rng(0)
    rows = [
        (n, "train" if n % 5 else "validation", n % 2, rng.normal(n % 2, 1, 6).tolist())
        for n in range(500)
    ]
    return small_table(
        spark, rows, "id bigint, split string, label int, signal array<float>"
    )


def fit(signals, checkpoint_dir, epochs=3, learning_rate=0.01):
    schedule = TrainingSchedule(epochs, 20, learning_rate)
    return train_network(SignalMLP(6, 2), signals, "id", schedule, checkpoint_dir)


def test_earliest_best_epoch_is_selected_with_correct_metrics(signals, tmp_path):
    trained = fit(signals, str(tmp_path))
    curve = trained.curve.toPandas()
    losses = curve[curve.split == "train"].loss
    assert losses.is_monotonic_decreasing and len(losses) == 3
    best_metrics = curve[curve.is_best]
    assert set(best_metrics.epoch) == {
        curve.epoch[curve[curve.split == "validation"].accuracy.idxmax()]
    }
    scored = score_network(signals, SignalMLP(6, 2), trained.weights)
    expected = [
        row[1:]
        for row in collect_sorted_rows(compute_loss_and_accuracy(scored, ["split"]))
    ]
    np.testing.assert_allclose(
        best_metrics[["samples", "loss", "accuracy"]], expected, rtol=1e-5
    )


def test_running_metrics_affect_only_train_curve_and_are_restored_on_resume(
    signals, tmp_path
):
    def fit_with_running_metrics(epochs, subdir):
        schedule = TrainingSchedule(epochs, 20, 0.01, running_train_metrics=True)
        return train_network(
            SignalMLP(6, 2), signals, "id", schedule, str(tmp_path / subdir)
        )

    baseline = fit(signals, str(tmp_path / "final"), epochs=2)
    running = fit_with_running_metrics(2, "whole")
    for split, expect_equal in (("train", False), ("validation", True)):
        baseline_rows, running_rows = (
            collect_sorted_rows(run.curve.where(F.col("split") == split))
            for run in (baseline, running)
        )
        assert (baseline_rows == running_rows) == expect_equal
    fit_with_running_metrics(1, "stopped")
    resumed = fit_with_running_metrics(2, "stopped")
    assert collect_sorted_rows(resumed.curve) == collect_sorted_rows(running.curve)
    assert collect_sorted_rows(resumed.confusion) == collect_sorted_rows(
        running.confusion
    )


def test_full_batch_running_loss_matches_previous_epoch_loss(signals, tmp_path):
    def compute_train_losses(use_running_metrics):
        schedule = TrainingSchedule(
            3, signals.count(), 0.01, running_train_metrics=use_running_metrics
        )
        curve = train_network(
            SignalMLP(6, 2), signals, "id", schedule, str(tmp_path)
        ).curve
        return [
            loss
            for _, loss in collect_sorted_rows(
                curve.where("split = 'train'")["epoch", "loss"]
            )
        ]

    np.testing.assert_allclose(
        compute_train_losses(True)[1:], compute_train_losses(False)[:-1], rtol=1e-5
    )


def test_training_resumes_from_last_checkpoint(signals, tmp_path):
    expected_curve = collect_sorted_rows(fit(signals, str(tmp_path)).curve)
    (run_dir,) = tmp_path.iterdir()
    committed_files = sorted((run_dir / "batch=1").iterdir())
    for epoch in (2, 3):
        (run_dir / f"batch={epoch}/_SUCCESS").unlink()
    assert (
        collect_sorted_rows(fit(signals.repartition(3), str(tmp_path)).curve)
        == expected_curve
    )
    assert sorted((run_dir / "batch=1").iterdir()) == committed_files

    train_only_run = fit(signals.where("split = 'train'"), str(tmp_path), epochs=1)
    assert collect_sorted_rows(train_only_run.curve)[1] == (
        1,
        "validation",
        0,
        None,
        None,
        False,
    )


def test_empty_input_warns_and_reports_null_metrics(signals, tmp_path):
    with pytest.warns(UserWarning, match="untrained"):
        curve = fit(signals.where("id < 0"), str(tmp_path), epochs=1).curve
    assert collect_sorted_rows(curve) == [
        (1, split, 0, None, None, False) for split in ("train", "validation")
    ]


def test_training_raises_on_nan_loss(signals, tmp_path):
    nan_signals = signals.withColumn(
        "signal", F.array_repeat(F.lit(float("nan")).cast("float"), 6)
    )
    with pytest.raises(FloatingPointError):
        fit(nan_signals, str(tmp_path))
