"""Model-agnostic evaluation metrics.

Inputs must have a ``label`` column. ``by`` lists the grouping columns; if it is empty, metrics are
computed over the whole DataFrame.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careloom.functions.numbers import array_literal, array_total, ratio_or_zero
from careloom.functions.scores import cross_entropy, first_argmax
from careloom.operators.joins import join_salted
from careloom.operators.ordering import add_running_totals
from careloom.session import checkpoint_rows


def binary_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and classification metrics for a 0/1 ``prediction`` column.

    Undefined ratios are 0. ``auc`` is computed from hard labels as the mean of the true positive
    and true negative rates, and is null if only one class is present.
    """
    actual = F.col("label") == 1
    predicted = F.col("prediction") == 1
    counts = predictions.groupBy(*by).agg(
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(~actual & ~predicted).alias("tn"),
        F.count_if(actual & ~predicted).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(name) for name in ("tp", "fp", "tn", "fn"))
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + tn + fn),
            "auc": (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2,
            "precision_score": ratio_or_zero(tp, tp + fp),
            "recall_score": ratio_or_zero(tp, tp + fn),
            "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def _score_counts(scores: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    is_positive = F.col("label") == 1
    return scores.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )


def _cumulative_score_counts(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    value_exprs = {"tp": F.col("positives"), "fp": F.col("negatives")}
    return add_running_totals(score_counts, by, [F.desc("threshold")], value_exprs)


def roc_curve(
    scores: DataFrame, by: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Return one ROC point per distinct score, with counts and rates for rows at or above it."""
    group_key = F.struct(*by) if by else F.lit(0)
    counts = checkpoint_rows(
        _score_counts(scores, by, score).withColumn("group", group_key)
    )
    totals = counts.groupBy("group").agg(
        F.sum("positives").alias("all_positives"),
        F.sum("negatives").alias("all_negatives"),
    )
    return _cumulative_score_counts(join_salted(counts, totals, ["group"]), by).select(
        *by,
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "all_positives").alias("tpr"),
        F.try_divide("fp", "all_negatives").alias("fpr"),
    )


def roc_auc(
    scores: DataFrame, by: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute exact ROC AUC: the fraction of (positive, negative) pairs ranked correctly.

    Ties count as half. Aggregating over distinct scores avoids materializing the pairs. The AUC is
    null if only one class is present.
    """
    return _compute_auc(
        _cumulative_score_counts(_score_counts(scores, by, score), by), by
    )


def _compute_auc(points: DataFrame, by: Sequence[str]) -> DataFrame:
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("tp") - F.col("positives") / 2)
    )
    positives, negatives = (
        F.coalesce(F.sum(c), F.lit(0)) for c in ("positives", "negatives")
    )
    return points.groupBy(*by).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "auc"
        ),
    )


def overall_auc(scores: DataFrame, score: str = "probability") -> float | None:
    """Return the `roc_auc` of the whole DataFrame as a scalar."""
    return roc_auc(scores, score=score).first().auc


def approx_roc_auc(
    scores: DataFrame,
    by: Sequence[str] = (),
    score: str = "score",
    max_error: float = 0.002,
) -> DataFrame:
    """Estimate ROC AUC within ``max_error`` in one scan that shuffles only fixed-size sketches.

    Each class is approximated by evenly spaced quantiles of its scores. Regardless of skew, the
    error in its CDF is at most half the spacing plus the sketch's rank error. The AUC error is
    bounded by the sum of both classes' CDF errors.
    """
    n_points = round(1.5 / max_error)
    ranks = array_literal((np.arange(n_points) + 0.5) / n_points)
    class_quantiles = scores.groupBy(*by, "label").agg(
        F.count("*").alias("rows"),
        F.percentile_approx(score, ranks, round(10 / max_error)).alias("quantiles"),
    )
    is_positive = F.col("label") == 1
    weighted = (
        class_quantiles.withColumn("threshold", F.explode("quantiles"))
        .groupBy(*by, "threshold")
        .agg(
            F.sum(F.when(is_positive, F.col("rows")).otherwise(0)).alias("positives"),
            F.sum(F.when(~is_positive, F.col("rows")).otherwise(0)).alias("negatives"),
        )
    )
    threshold_window = Window.partitionBy(*by).orderBy(F.desc("threshold"))
    auc = _compute_auc(
        weighted.withColumn("tp", F.sum("positives").over(threshold_window)), by
    )
    # Each quantile was weighted by its full class size, so rescale to recover the row counts.
    return auc.withColumns(
        {c: F.expr(f"{c} div {n_points}") for c in ("positives", "negatives")}
    )


def confusion_counts_agg(n_classes: int) -> Column:
    """Return an aggregate that builds a confusion matrix indexed as ``[label][prediction]``."""
    cell = F.col("label") * n_classes + F.col("prediction")
    indices = range(n_classes)
    rows = (
        F.array(*(F.count_if(cell == t * n_classes + p) for p in indices))
        for t in indices
    )
    return F.array(*rows)


def confusion_matrix(
    predictions: DataFrame, class_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per confusion matrix cell, with its ``share`` of the true class."""
    names = F.lit(list(class_names))
    return (
        predictions.groupBy(*by)
        .agg(confusion_counts_agg(len(class_names)).alias("matrix"))
        .select(*by, F.posexplode("matrix").alias("label", "counts"))
        .select("*", F.posexplode("counts").alias("prediction", "samples"))
        .select(
            *by,
            "label",
            "prediction",
            F.get(names, "label").alias("label_name"),
            F.get(names, "prediction").alias("prediction_name"),
            "samples",
            ratio_or_zero(F.col("samples"), array_total("counts")).alias("share"),
        )
    )


def compute_loss_and_accuracy(outputs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean cross-entropy loss and accuracy from the ``logits`` array column."""
    logits, label = F.col("logits"), F.col("label")
    return outputs.groupBy(*by).agg(
        F.count("*").alias("samples"),
        F.avg(cross_entropy(logits, label)).alias("loss"),
        F.avg((first_argmax(logits) == label).cast("int")).alias("accuracy"),
    )
