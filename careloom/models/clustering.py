"""K-means and Gaussian mixtures over an array column named ``point``."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions.numbers import array_literal
from careloom.functions.scores import first_argmax
from careloom.models.arrays import log_softmax, iter_slices, to_list_array, to_matrix
from careloom.models.components import Points
from careloom.models.convergence import warn_if_not_converged
from careloom.models.shards import sum_arrays_by_name
from careloom.models.weights import Weights
from careloom.session import run_concurrently

CLUSTERS = 3
SEED = 6250
ALGORITHMS = ("kmeans", "gmm")

_COVARIANCE_FLOOR = 1e-6
_TRIAL_ITERATIONS = 8
# A mixture has converged when its mean log-likelihood changes by less than this.
_TOLERANCE = 1e-3
_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class Centres:
    """K-means centres, one per row. Contains duplicates if there are too few distinct points."""

    positions: np.ndarray

    def squared_distances(self) -> Column:
        """Return the squared Euclidean distance from ``point`` to each centre."""

        def squared_distance_to(centre: Column) -> Column:
            squared_diffs = F.zip_with("point", centre, lambda a, b: (a - b) * (a - b))
            return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

        return F.transform(array_literal(self.positions), squared_distance_to)

    def nearest(self) -> Column:
        """Return the nearest centre as a struct of ``squared_distance`` and ``cluster``.

        Ties resolve to the lowest cluster index.
        """
        indexed_distances = F.transform(
            self.squared_distances(),
            lambda d, index: F.struct(
                d.alias("squared_distance"), index.alias("cluster")
            ),
        )
        return F.array_min(indexed_distances)


def fit_kmeans(
    points: Points, k: int = CLUSTERS, seed: int = SEED, max_iterations: int = 300
) -> Centres:
    """Fit k-means with Euclidean distance."""
    if not points.size:
        return Centres(np.zeros((k, 0)))
    features_df = points.shards.rows.select(
        array_to_vector(F.col("point")).alias("features")
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=seed, maxIter=max_iterations, solver="row").fit(
        features_df
    )
    warn_if_not_converged("K-means", model.summary.numIter, max_iterations)
    return Centres(np.resize(model.clusterCenters(), (k, len(points.variances))))


@dataclass(frozen=True)
class Mixture:
    """A mixture of full-covariance Gaussians."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def around(cls, centres: Centres) -> "Mixture":
        """Initialise low-variance Gaussians that hard-assign each point to its nearest centre."""
        k, dimensions = centres.positions.shape
        covariances = np.tile(_COVARIANCE_FLOOR * np.eye(dimensions), (k, 1, 1))
        return cls(np.full(k, 1 / k), centres.positions, covariances)

    def log_densities(self, points: np.ndarray) -> np.ndarray:
        """Return the log of each component's weighted density at each point, up to a constant."""
        eigvals, eigvecs = np.linalg.eigh(self.covariances)
        eigvals = np.maximum(eigvals, _COVARIANCE_FLOOR)
        whitened = (points - self.means[:, None]) @ (
            eigvecs / np.sqrt(eigvals)[:, None]
        )
        log_coefficients = np.log(self.weights) - 0.5 * np.log(eigvals).sum(axis=1)
        return log_coefficients - 0.5 * (whitened**2).sum(axis=2).T

    def moments(self, points: np.ndarray) -> Weights:
        """Return the log-likelihood and weighted moments about each current mean (E-step)."""
        log_densities = self.log_densities(points)
        log_posteriors = log_softmax(log_densities)
        posteriors = np.exp(log_posteriors).T
        centred = points - self.means[:, None]
        weighted = centred * posteriors[..., None]
        return {
            "likelihood": (
                log_densities.max(axis=1) - log_posteriors.max(axis=1)
            ).sum(),
            "mass": posteriors.sum(axis=1),
            "first": weighted.sum(axis=1),
            "second": weighted.transpose(0, 2, 1) @ centred,
        }

    def refitted(
        self, mass: np.ndarray, first: np.ndarray, second: np.ndarray
    ) -> "Mixture":
        """Return the maximum-likelihood mixture for the aggregated `moments` (M-step)."""
        mass = np.maximum(mass, np.finfo(float).eps)
        shift = first / mass[:, None]
        covariances = (
            second / mass[:, None, None] - shift[:, :, None] * shift[:, None, :]
        )
        regularizer = _COVARIANCE_FLOOR * np.eye(shift.shape[1])
        return Mixture(mass / mass.sum(), self.means + shift, covariances + regularizer)

    def probabilities(self) -> Column:
        """Return the posterior probability of each component for ``point``."""

        @F.arrow_udf("array<double>")
        def compute_posteriors(points: pa.Array) -> pa.Array:
            return to_list_array(
                np.exp(log_softmax(self.log_densities(to_matrix(points))))
            )

        return compute_posteriors("point")


def fit_mixtures(
    points: Points,
    initial_centres: Sequence[Centres],
    seed: int = SEED,
    max_iterations: int = 300,
    random_starts: int = 0,
) -> list[Mixture]:
    """Fit one maximum-likelihood mixture per set of centres, with one component per centre.

    If ``random_starts`` is set, each set of centres is first compared with that many random
    initialisations, and fitting continues from the one with the highest likelihood
    (Biernacki et al., 2003). All mixtures are fitted in the same passes over the data.

    Many members have identical features, so singular covariances are common. MLlib's
    GaussianMixture supports neither a covariance floor nor custom initialisation.
    """
    mixtures = [Mixture.around(centres) for centres in initial_centres]
    if not points.size:
        return mixtures
    with points.shards.cached():
        if random_starts:
            mixtures = _select_best_starts(points, initial_centres, random_starts, seed)
        mixtures, _, iterations = _run_em(points, mixtures, max_iterations)
    warn_if_not_converged("A Gaussian mixture", iterations, max_iterations)
    return mixtures


def _select_best_starts(
    points: Points, starts: Sequence[Centres], num_random: int, seed: int
) -> list[Mixture]:
    df = points.shards.rows
    shuffled_df = df.orderBy(F.xxhash64(F.lit(seed), df.columns[0])).select("point")
    sample = shuffled_df.take(
        num_random * max(len(centres.positions) for centres in starts)
    )

    def build_candidates(centres: Centres) -> list[Centres]:
        return [
            centres,
            *map(Centres, np.resize(sample, (num_random, *centres.positions.shape))),
        ]

    trials = [
        Mixture.around(start)
        for centres in starts
        for start in build_candidates(centres)
    ]
    trials, log_likelihoods, _ = _run_em(points, trials, _TRIAL_ITERATIONS)
    best_indices = log_likelihoods.reshape(len(starts), -1).round(6).argmax(axis=1)
    return [
        trials[i * (num_random + 1) + best_index]
        for i, best_index in enumerate(best_indices)
    ]


def _run_em(
    points: Points, initial_mixtures: Sequence[Mixture], max_iterations: int
) -> tuple[list[Mixture], np.ndarray, int]:
    """Run EM and return the fitted mixtures, their mean log-likelihoods and the iteration count."""
    mixtures = list(initial_mixtures)
    log_likelihoods = np.full(len(initial_mixtures), -np.inf)
    unconverged = set(range(len(initial_mixtures)))
    iterations = 0
    while unconverged and iterations < max_iterations:
        totals = _aggregate_moments(points, {i: mixtures[i] for i in unconverged})
        for i in list(unconverged):
            moments = (totals[i, name] for name in ("mass", "first", "second"))
            mixtures[i] = mixtures[i].refitted(*moments)
            previous, log_likelihoods[i] = (
                log_likelihoods[i],
                totals[i, "likelihood"] / points.size,
            )
            if abs(log_likelihoods[i] - previous) < _TOLERANCE:
                unconverged.remove(i)
        iterations += 1
    return mixtures, log_likelihoods, iterations


def _aggregate_moments(points: Points, mixtures: dict[int, Mixture]) -> dict:
    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> dict:
        return sum_arrays_by_name(
            {(index, name): array for name, array in mixture.moments(chunk).items()}
            for batch in batches
            for chunk in map(to_matrix, iter_slices(batch["point"], _CHUNK_ROWS))
            for index, mixture in mixtures.items()
        )

    return points.shards.total(
        aggregate_shard, sum(m.covariances.size for m in mixtures.values())
    )


def cluster_kmeans_and_gmm(
    points: Points, k_values: Sequence[int], seed: int = SEED, random_starts: int = 0
) -> DataFrame:
    """Assign clusters for each algorithm and k, in columns such as ``kmeans_3`` and ``gmm_3``."""
    df = points.shards.rows
    kmeans_jobs = (partial(fit_kmeans, points, k, seed) for k in k_values)
    kmeans_centres = run_concurrently(df.sparkSession, kmeans_jobs)
    mixtures = fit_mixtures(points, kmeans_centres, seed, random_starts=random_starts)
    clusters = {}
    for k, centres, mixture in zip(k_values, kmeans_centres, mixtures, strict=True):
        clusters[f"kmeans_{k}"] = centres.nearest()["cluster"]
        clusters[f"gmm_{k}"] = first_argmax(mixture.probabilities())
    return df.withColumns(clusters).drop("point")
