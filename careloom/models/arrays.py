"""NumPy views of the Arrow list columns that tasks receive."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """Lists of different lengths: row ``i`` is ``items[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    items: "np.ndarray | Ragged"

    @classmethod
    def of(cls, column: pa.ListArray) -> "Ragged":
        """The view of a list column, which may be nested."""
        offsets = column.offsets.to_numpy()
        items = column.flatten()
        nested = pa.types.is_list(items.type)
        return cls(offsets - offsets[0], cls.of(items) if nested else items.to_numpy())

    @property
    def lengths(self) -> np.ndarray:
        """The number of items in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row that each item belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sum_rows(self, terms: np.ndarray) -> np.ndarray:
        """Add up one term, or one row of terms, per item within each row. Empty rows give 0."""
        filled = self.lengths > 0
        sums = np.zeros((len(filled), *terms.shape[1:]), terms.dtype)
        sums[filled] = np.add.reduceat(terms, self.offsets[:-1][filled], axis=0)
        return sums


def iter_slices(rows: pa.RecordBatch | pa.Array, size: int) -> Iterator:
    """Consecutive slices of at most ``size`` rows, which bound the size of intermediate arrays."""
    return (rows.slice(first, size) for first in range(0, len(rows), size))


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column of lists."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def logistic(margins: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """The logarithms of the softmax of each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def sparse_dot(
    indices: pa.ListArray, values: pa.ListArray, weights: np.ndarray
) -> np.ndarray:
    """Each sparse row's dot product with the weights. Features beyond their end weigh nothing."""
    rows = Ragged.of(indices)
    known = weights.take(rows.items, mode="clip") * (rows.items < len(weights))
    return rows.sum_rows(known * Ragged.of(values).items)
