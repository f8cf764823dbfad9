"""Standardisation and PCA of sparse feature vectors. Missing features are treated as 0."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions.sparse import INDICES, VALUES, sparse_vector
from careloom.models.arrays import Ragged, iter_slices, to_list_array
from careloom.models.shards import MAX_WIDTH, Shards, check_width, exact_shard_count
from careloom.models.weights import Weights
from careloom.operators.features import SparseTable
from careloom.session import checkpoint_rows

COMPONENTS = 10
# Up to this width the covariance matrix is computed in one pass; above it, it is not materialised.
MAX_COVARIANCE_WIDTH = 2048

_NEGLIGIBLE_VARIANCE = 1e-9
_OVERSAMPLING_DIMS = 30
_MAX_PASSES = 300
_TOLERANCE = 1e-7
_CHUNK_ROWS = 1024
# Minimum aggregation parallelism, even for small tables. Also applies to downstream mixture fits.
_MIN_SHARDS = 4


def standardize(table: SparseTable, key: str = "member_id") -> DataFrame:
    """Scale features to zero mean and unit sample standard deviation.

    Returns ``key`` and a dense ``scaled`` array. Constant features are set to 0.
    """
    if not table.width:
        return table.rows.select(key, F.col(VALUES).alias("scaled"))
    check_width(table.width)
    vectors_df = checkpoint_rows(
        table.rows.select(key, sparse_vector(table.width).alias("vector"))
    )
    scaler = StandardScaler(
        withMean=True, withStd=True, inputCol="vector", outputCol="scaled"
    )
    scaled_df = scaler.fit(vectors_df).transform(vectors_df)
    return scaled_df.select(key, vector_to_array(F.col("scaled")).alias("scaled"))


@dataclass(frozen=True)
class Points:
    """Sharded (key, ``point``) rows, with the row count and the variance of each coordinate."""

    shards: Shards
    size: int
    variances: np.ndarray


@dataclass(frozen=True)
class _Scaling:
    """Standardisation parameters, applied inside tasks to keep rows sparse as long as possible."""

    mean: np.ndarray
    factor: np.ndarray
    # Indices of features present in more than half of the rows. Only these can have a mean much
    # larger than their standard deviation.
    common: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, width: int, num_rows: int) -> "_Scaling":
        # Merging partial variances introduces rounding error even when all values are equal.
        exact_variance = F.when(
            F.min("value") < F.max("value"), F.var_pop("value")
        ).otherwise(0.0)
        stats = (
            df.select(F.inline(F.arrays_zip(INDICES, VALUES)).alias("feature", "value"))
            .groupBy("feature")
            .agg(F.count("*") / num_rows, F.avg("value"), exact_variance)
            .toArrow()
        )
        density, avg, var_pop = moments = np.zeros((3, width))
        moments[:, stats["feature"].to_numpy()] = [
            c.to_numpy() for c in stats.columns[1:]
        ]
        variance = (
            density
            * (var_pop + (1 - density) * avg**2)
            * num_rows
            / max(num_rows - 1, 1)
        )
        factor = np.divide(
            1, np.sqrt(variance), out=np.zeros(width), where=variance > 0
        )
        return cls(density * avg, factor, np.flatnonzero(density > 0.5))

    def project(self, indices: Ragged, values: Ragged, axes: np.ndarray) -> np.ndarray:
        terms = (
            axes[indices.items] * (values.items * self.factor[indices.items])[:, None]
        )
        return indices.sum_rows(terms) - (self.mean * self.factor) @ axes


def principal_components(
    table: SparseTable,
    key: str = "member_id",
    components: int = COMPONENTS,
    covariance_width: int = MAX_COVARIANCE_WIDTH,
) -> Points:
    """Project the standardised rows onto their top principal components, at most ``components``.

    MLlib's PCA would need every centred row in dense form and a full decomposition at any width.
    Wide tables use subspace iteration, which raises `ArithmeticError` if it does not converge.
    """
    check_width(table.width, MAX_WIDTH // 8)
    num_rows = table.rows.count()
    shards = Shards.deal(table.rows, key, max(exact_shard_count(num_rows), _MIN_SHARDS))
    if not num_rows:
        empty_df = shards.rows.select(key, F.col(VALUES).alias("point"))
        return Points(Shards(empty_df, shards.count), num_rows, np.zeros(0))

    scaling = _Scaling.of(shards.rows, table.width, num_rows)
    if table.width <= covariance_width:
        eigvals, axes = _top_eigenpairs(
            _scatter_matrix(shards, scaling, num_rows), components
        )
    else:
        with shards.cached():
            multiply = _scatter_product(shards, scaling)
            eigvals, axes = _iterate_subspace(multiply, table.width, components)
    variances = eigvals / max(num_rows - 1, 1)
    variances[variances < _NEGLIGIBLE_VARIANCE] = 0
    # Flip each axis so its largest-magnitude loading is positive, and zero out zero-variance axes.
    max_loadings = axes[np.abs(axes).round(9).argmax(axis=0), np.arange(len(variances))]
    axes = axes * np.sign(max_loadings) * (variances > 0)

    @F.arrow_udf("array<double>")
    def project(indices: pa.Array, values: pa.Array) -> pa.Array:
        return to_list_array(
            scaling.project(Ragged.of(indices), Ragged.of(values), axes)
        )

    points_df = checkpoint_rows(
        shards.rows.select(key, project(INDICES, VALUES).alias("point"))
    )
    return Points(Shards(points_df, shards.count), num_rows, variances)


def _top_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's top ``k`` eigenvalues, descending, and their eigenvectors."""
    eigvals, eigvecs = np.linalg.eigh(matrix)
    return eigvals[::-1][:k], eigvecs[:, ::-1][:, :k]


def _scatter_matrix(shards: Shards, scaling: _Scaling, num_rows: int) -> np.ndarray:
    """Sum the outer products of the standardised rows using a sparse Gram matrix.

    Features in ``scaling.common`` are centred per row; the rest are centred after aggregation.
    """
    width, common = len(scaling.mean), scaling.common

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Weights:
        half_gram = np.zeros((width, width))
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch, _CHUNK_ROWS)
        ):
            indices = Ragged.of(chunk[INDICES])
            entries = (indices.owners, indices.items, Ragged.of(chunk[VALUES]).items)
            is_common = np.isin(indices.items, common)
            row, feature, value = (column[is_common] for column in entries)
            centred = np.tile(-scaling.mean[common], (len(chunk), 1))
            centred[row, np.searchsorted(common, feature)] += value
            half_gram[np.ix_(common, common)] += centred.T @ centred / 2

            row, feature, value = (column[~is_common] for column in entries)
            np.add.at(
                half_gram, (feature[:, None], common), value[:, None] * centred[row]
            )
            np.add.at(half_gram, (feature, feature), value * value / 2)
            for lag in range(1, indices.lengths.max()):
                i = np.flatnonzero(row[lag:] == row[:-lag])
                np.add.at(
                    half_gram, (feature[i], feature[i + lag]), value[i] * value[i + lag]
                )
        return {"half": half_gram}

    half = shards.total(aggregate_shard, width**2)["half"]
    mean = scaling.mean.copy()
    mean[common] = 0
    return (half + half.T - num_rows * np.outer(mean, mean)) * np.outer(
        scaling.factor, scaling.factor
    )


def _scatter_product(
    shards: Shards, scaling: _Scaling
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies by the scatter matrix in one pass over the sparse rows."""

    def multiply(basis: np.ndarray) -> np.ndarray:
        def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Weights:
            product = np.zeros_like(basis)
            score_sums = np.zeros(basis.shape[1])
            for batch in batches:
                indices = Ragged.of(batch[INDICES])
                values = Ragged.of(batch[VALUES])
                scores = scaling.project(indices, values, basis)
                np.add.at(
                    product,
                    indices.items,
                    scores[indices.owners] * values.items[:, None],
                )
                score_sums += scores.sum(axis=0)
            return {"product": product - np.outer(scaling.mean, score_sums)}

        return (
            shards.total(aggregate_shard, basis.size)["product"]
            * scaling.factor[:, None]
        )

    return multiply


def _iterate_subspace(
    multiply: Callable[[np.ndarray], np.ndarray], width: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `_top_eigenpairs` by matrix-free subspace iteration (Halko et al., 2011)."""
    sketch = np.random.default_rng(0).normal(
        size=(width, min(k + _OVERSAMPLING_DIMS, width))
    )
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(sketch).Q
        sketch = multiply(basis)
        eigvals, rotation = _top_eigenpairs(basis.T @ sketch, k)
        residuals = np.linalg.norm(
            sketch @ rotation - basis @ rotation * eigvals, axis=0
        )
        if residuals.max() <= _TOLERANCE * eigvals[0]:
            return eigvals, basis @ rotation
    raise ArithmeticError(
        f"The principal components did not settle in {_MAX_PASSES} passes."
    )
