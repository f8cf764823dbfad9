"""Weak supervision label model that estimates noisy labellers' accuracies without ground truth.

Each labeller votes 1 or -1, or abstains with 0. Votes are assumed conditionally independent given
the latent class, and expectation-maximisation (EM) finds the accuracies that best explain their
agreement (Dawid and Skene, 1979). Fitting needs only the count of each vote pattern. Spark
aggregates these over all rows, giving at most ``3 ** num_labellers`` patterns for any corpus size.
"""

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.models.arrays import log_softmax

MAX_LABELLERS = 11

# Prior accuracy of each labeller, and the strength of that prior as a pseudo-count of votes.
_BELIEVED_ACCURACY, _BELIEF_VOTES = 0.85, 4.0
# Labellers are never fully independent, so cap their estimated accuracy regardless of corpus size.
_MAX_ACCURACY = 0.999
_TOLERANCE, _MAX_ITERATIONS = 1e-6, 100_000


def vote(is_positive: Column, is_negative: Column) -> Column:
    """Return -1 if ``is_negative``, else 1 if ``is_positive``, else 0. Null counts as false."""
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


@dataclass(frozen=True)
class LabelModel:
    """Latent class priors (``shares``) and each labeller's positive vote rate per class.

    The rates exclude abstentions. The first class is positive, and all others are negative.
    """

    shares: np.ndarray
    yes_rates: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each labeller, excluding abstentions."""
        return self.shares[0] * self.yes_rates[0] + self.shares[1:] @ (
            1 - self.yes_rates[1:]
        )

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability of the positive class, given one vote per labeller."""
        joint = []
        for prior, rates in zip(self.shares.tolist(), self.yes_rates.tolist()):
            joint.append(F.lit(prior))
            for vote_col, rate in zip(votes, rates, strict=True):
                joint[-1] *= (
                    F.when(vote_col > 0, rate)
                    .when(vote_col < 0, 1 - rate)
                    .otherwise(1.0)
                )
        return joint[0] / sum(joint)

    def posteriors(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of a vote matrix."""
        pos_log_likelihood = (patterns > 0) @ np.log(self.yes_rates.T)
        neg_log_likelihood = (patterns < 0) @ np.log1p(-self.yes_rates.T)
        return np.exp(
            log_softmax(np.log(self.shares) + pos_log_likelihood + neg_log_likelihood)
        )


def count_patterns(
    df: DataFrame, columns: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the distinct combinations of a few small-integer columns, with their counts."""
    group_columns = [column.alias(f"_{index}") for index, column in enumerate(columns)]
    table = np.array(sorted(df.groupBy(*group_columns).count().collect()), np.int64)
    table = table.reshape(-1, len(columns) + 1)
    return table[:, :-1], table[:, -1].astype(float)


def fit_balanced(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit two classes with equal priors and a single accuracy (at least 0.5) per labeller.

    The model stays identifiable when most labellers only ever vote one way.
    """

    def m_step(_: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> LabelModel:
        correct = pos[0] + neg[1] + _BELIEF_VOTES * _BELIEVED_ACCURACY
        accuracy = (correct / ((pos + neg).sum(axis=0) + _BELIEF_VOTES)).clip(
            0.5, _MAX_ACCURACY
        )
        return LabelModel(np.full(2, 0.5), np.array([accuracy, 1 - accuracy]))

    return _run_em(patterns, counts, 2, m_step)


def fit_failure_modes(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a positive class plus one negative class per labeller to model distinct failure modes.

    A single negative class would converge on the most common failure mode and miss the others.
    Each negative class is initialised from one labeller's negative votes. It requires a minimum
    negative vote rate from every labeller, so it persists only where negative votes co-occur; a
    labeller whose negative votes are uncorroborated is estimated to be inaccurate.
    """
    num_labellers = patterns.shape[1]
    is_own_class = np.eye(num_labellers + 1, num_labellers, -1, bool)
    prior_rates = np.where(is_own_class, 1 - _BELIEVED_ACCURACY, _BELIEVED_ACCURACY)
    max_rates = np.append(_MAX_ACCURACY, np.full(num_labellers, _BELIEVED_ACCURACY))[
        :, None
    ]
    min_rates = np.append(0.5, np.full(num_labellers, 1 - _MAX_ACCURACY))[:, None]

    def m_step(
        class_counts: np.ndarray, pos: np.ndarray, neg: np.ndarray
    ) -> LabelModel:
        smoothed_counts = class_counts + np.append(
            1, np.full(num_labellers, 1 / num_labellers)
        )
        rates = (pos + _BELIEF_VOTES * prior_rates) / (pos + neg + _BELIEF_VOTES)
        rates = rates.clip(min_rates, np.where(is_own_class, 0.5, max_rates))
        return LabelModel(smoothed_counts / smoothed_counts.sum(), rates)

    return _run_em(patterns, counts, num_labellers + 1, m_step)


def _run_em(
    patterns: np.ndarray,
    counts: np.ndarray,
    num_classes: int,
    m_step: Callable[..., LabelModel],
) -> LabelModel:
    """Run EM, alternately computing expected class and vote counts and refitting the model."""
    posteriors = np.zeros((len(patterns), num_classes))
    for _ in range(_MAX_ITERATIONS):
        weights = posteriors.T * counts
        model = m_step(
            weights.sum(axis=1), weights @ (patterns > 0), weights @ (patterns < 0)
        )
        previous_posteriors = posteriors
        posteriors = model.posteriors(patterns)
        if np.abs(posteriors - previous_posteriors)[:, 0].max(initial=0) < _TOLERANCE:
            break
    else:
        warnings.warn(
            "The label model ended at its iteration limit.",
            RuntimeWarning,
            stacklevel=3,
        )
    return model
