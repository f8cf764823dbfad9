"""Overflow-safe conversion of margins and logits to probabilities, classes and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function, which saturates at 0 and 1 and never turns a number into NaN."""
    return 1.0 / (1.0 + F.exp(-margin))


def binarize_score(score: Column, threshold: float) -> Column:
    """Return class 1 if the score is strictly above the threshold, otherwise class 0."""
    return (score > threshold).cast("int")


def first_argmax(scores: Column) -> Column:
    """Return the zero-based index of the first maximum in an array."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def log_sum_exp(logits: Column) -> Column:
    """Compute the numerically stable log-sum-exp of an array."""
    max_logit = F.array_max(logits)
    sum_exp = F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    return max_logit + F.log(sum_exp)


def softmax(logits: Column) -> Column:
    """Convert an array of logits to class probabilities."""
    normalizers = F.array_repeat(log_sum_exp(logits), F.size(logits))
    return F.zip_with(
        logits, normalizers, lambda logit, normalizer: F.exp(logit - normalizer)
    )


def cross_entropy(logits: Column, label: Column) -> Column:
    """Compute the negative natural log of the softmax probability of a zero-based label."""
    return log_sum_exp(logits) - F.get(logits, label)
