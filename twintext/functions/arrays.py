"""Conversions between Arrow list columns and numpy, plus numeric helpers shared by tasks."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Dense matrix rows gathered per batch in a sparse product; small enough to fit in the CPU cache.
_GATHER_BATCH_ROWS = 1024


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a large array literal, sent in one JVM call rather than one per value like ``lit``."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric Arrow column to a numpy array, which may be read-only."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, using ``width`` if it has no rows."""
    return to_numpy(pc.list_flatten(column)).reshape(
        len(column), -1 if len(column) else width
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one array per row."""
    return RaggedArray(matrix.ravel(), np.full(len(matrix), matrix.shape[1])).to_arrow()


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length arrays stored in one flat buffer."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        return cls(
            to_numpy(pc.list_flatten(column)), to_numpy(pc.list_value_length(column))
        )

    def to_arrow(self) -> pa.ListArray:
        offsets = pa.array(np.concatenate([[0], np.cumsum(self.lengths)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(self.values))

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent array."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def starts(self) -> np.ndarray:
        """Return the start offset of each array."""
        return np.cumsum(self.lengths) - self.lengths

    def positions(self) -> np.ndarray:
        """Return each value's position within its parent array."""
        return np.arange(len(self.values)) - np.repeat(self.starts(), self.lengths)


def sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Multiply the sparse COO matrix ``(rows, columns, weights)`` by the matrix ``dense``.

    Rows with the same number of entries are processed together in dense batches.
    """
    product = np.zeros((n_rows, dense.shape[1]), dense.dtype)
    order = np.argsort(rows, kind="stable")
    columns = columns[order]
    weights = weights[order].astype(dense.dtype)
    lengths = np.bincount(rows, minlength=n_rows)
    offsets = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        row_indices = np.flatnonzero(lengths == length)
        batch_size = max(1, _GATHER_BATCH_ROWS // length)
        for start in range(0, len(row_indices), batch_size):
            batch = row_indices[start : start + batch_size]
            entries = offsets[batch, None] + np.arange(length)
            product[batch] = np.einsum(
                "re,rew->rw", weights[entries], dense[columns[entries]]
            )
    return product


def hash_to_random_vectors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Map each hash deterministically to ``width`` pseudorandom values between -1 and 1."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    mixed = (hashes[:, None] + np.arange(width)).astype(np.uint64) * multiplier
    return ((mixed ^ (mixed >> 32)) * multiplier).astype(np.int64) / 2.0**63


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-values))`` without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """Return ``1 / values`` for positive values and 0 elsewhere."""
    return np.divide(1.0, values, out=np.zeros_like(values), where=values > 0)


def leading_eigenpairs(
    matrix: np.ndarray, cutoff: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's leading eigenvalues, descending, and their eigenvectors.

    Only eigenvalues above ``cutoff`` times the largest are included.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    top_indices = np.flatnonzero(eigenvalues > cutoff * eigenvalues.max(initial=0.0))[
        ::-1
    ]
    return eigenvalues[top_indices], eigenvectors[:, top_indices]
