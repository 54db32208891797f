"""Sparse variants of the ``operators.logistic`` models, for a large but fixed feature dimension.

Examples have the columns ``indices``, ``weights``, ``label`` and ``fold``. The full Hessian would
not fit in memory, so the models are fitted with L-BFGS (Liu and Nocedal, 1989). As in
``operators.logistic``, all models share each pass over the data.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.functions.arrays import RaggedArray, logistic, safe_reciprocal, to_numpy
from twintext.operators.logistic import FitSpec, select_fold_scores
from twintext.operators.shards import coalesce_for_aggregation, sum_over_batches
from twintext.runtime import materialize
from twintext.settings import TfidfSettings

# The weights of all models are broadcast on every pass, so cap them at 64 MiB.
MAX_WEIGHTS = 2**24
STEP_TOLERANCE = 1e-3
_LBFGS_HISTORY_SIZE = 10
_HEAVY_FEATURES = 1024
_BLOCK_TYPES = {
    "indices": np.int32,
    "lengths": np.int32,
    "weights": np.float64,
    "labels": np.float64,
    "folds": np.float64,
}

LinearMap = Callable[[np.ndarray], np.ndarray]
# Takes a block's rows, labels and folds.
BlockSummand = Callable[["_SparseRows", np.ndarray, np.ndarray], np.ndarray]


def fit_sparse(
    examples: DataFrame,
    n_features: int,
    fit_specs: Sequence[FitSpec],
    max_passes: int = TfidfSettings.max_regression_passes,
) -> np.ndarray:
    """Fit the models and return one row per spec: its coefficients followed by its intercept.

    ``examples`` should already be materialized.
    """
    if len(fit_specs) * (n_features + 1) > MAX_WEIGHTS:
        raise ValueError(
            f"more than {MAX_WEIGHTS} weights; hash the features into fewer slots"
        )
    labelled = examples.filter(F.col("label").isNotNull())
    labelled = _pack_blocks(
        labelled.select("indices", "weights", "label", "fold"), n_features
    )
    penalty_mask = np.r_[np.ones(n_features), 0].astype(np.float32)
    penalties = np.array([penalty_mask / spec.c for spec in fit_specs])

    def compute_gradients(weights: np.ndarray) -> np.ndarray:
        return _loss_gradients(labelled, fit_specs, weights) + penalties * weights

    preconditioner = _HessianPreconditioner(labelled, n_features)
    inverses = {
        c: preconditioner.inverse(penalty_mask / c)
        for c in {spec.c for spec in fit_specs}
    }
    gradients = compute_gradients(np.zeros_like(penalties))
    optimizers = list(
        map(_LbfgsOptimizer, gradients, (inverses[spec.c] for spec in fit_specs))
    )
    for _ in range(max_passes):
        if (
            max(np.abs(optimizer.step).max() for optimizer in optimizers)
            < STEP_TOLERANCE
        ):
            return np.array([optimizer.trial() for optimizer in optimizers])
        gradients = compute_gradients(
            np.array([optimizer.trial() for optimizer in optimizers])
        )
        for optimizer, gradient in zip(optimizers, gradients, strict=True):
            optimizer.advance(gradient)
    raise ArithmeticError(
        f"logistic regression did not converge in {max_passes} passes"
    )


def sparse_fold_scores(spark: SparkSession, weights: np.ndarray) -> Column:
    """Compute ``fold_scores`` for sparse examples using weights from ``fit_sparse``."""
    weights_bc = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(indices: pa.Array, values: pa.Array, folds: pa.Array) -> pa.Array:
        rows = _SparseRows.of(indices, values, weights_bc.value.shape[1] - 1)
        return select_fold_scores(
            np.column_stack([rows.times(coefs) for coefs in weights_bc.value]), folds
        )

    return score("indices", "weights", "fold")


@dataclass(frozen=True)
class _SparseRows:
    """Sparse feature matrix for a batch, with a trailing column of ones for the intercept."""

    columns: RaggedArray
    values: np.ndarray

    @classmethod
    def of(cls, indices: pa.Array, values: pa.Array, n_features: int) -> Self:
        col_indices = RaggedArray.from_arrow(indices)
        row_ends = np.cumsum(col_indices.lengths)
        columns = RaggedArray(
            np.insert(col_indices.values, row_ends, n_features), col_indices.lengths + 1
        )
        return cls(
            columns, np.insert(RaggedArray.from_arrow(values).values, row_ends, 1)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = self.values * weights.take(self.columns.values)
        return np.add.reduceat(products, self.columns.starts())

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the dense submatrix for ``columns``, which must be in ascending order."""
        matrix = np.zeros((len(self.columns.lengths), len(columns)))
        mask = np.isin(self.columns.values, columns)
        coords = self.columns.owners()[mask], columns.searchsorted(
            self.columns.values[mask]
        )
        np.add.at(matrix, coords, self.values[mask])
        return matrix


def _pack_blocks(labelled: DataFrame, n_features: int) -> DataFrame:
    """Serialize each batch into one row of binary columns to avoid conversion on every pass."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _SparseRows.of(batch["indices"], batch["weights"], n_features)
            labels = to_numpy(batch["label"])
            folds = to_numpy(batch["fold"])
            arrays = (
                rows.columns.values,
                rows.columns.lengths,
                rows.values,
                labels,
                folds,
            )
            fields = zip(_BLOCK_TYPES.items(), arrays, strict=True)
            block = {
                name: [array.astype(dtype).tobytes()] for (name, dtype), array in fields
            }
            yield pa.record_batch({"n_rows": [len(batch)], **block})

    schema = ", ".join(["n_rows bigint", *(f"{name} binary" for name in _BLOCK_TYPES)])
    blocks = materialize(labelled.mapInArrow(pack, schema))
    return coalesce_for_aggregation(blocks, blocks.agg(F.sum("n_rows")).first()[0] or 0)


def _sum_over_blocks(
    blocks: DataFrame,
    summand: BlockSummand,
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(shape, dtype)
        for i in range(len(batch)):
            columns, lengths, values, labels, folds = (
                np.frombuffer(batch[name][i].as_py(), field_dtype)
                for name, field_dtype in _BLOCK_TYPES.items()
            )
            rows = _SparseRows(RaggedArray(columns.astype(np.intp), lengths), values)
            total += summand(rows, labels, folds)
        return total

    return sum_over_batches(blocks, sum_batch, shape, dtype)


def _loss_gradients(
    labelled: DataFrame, fit_specs: Sequence[FitSpec], weights: np.ndarray
) -> np.ndarray:
    weights_bc = labelled.sparkSession.sparkContext.broadcast(weights)
    shape = weights.shape

    def compute_gradients(
        rows: _SparseRows, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        gradients = np.empty(shape, np.float32)
        for i, spec in enumerate(fit_specs):
            residuals = (logistic(rows.times(weights_bc.value[i])) - labels) * (
                folds != spec.held_out
            )
            contributions = np.repeat(residuals, rows.columns.lengths)
            contributions *= rows.values
            gradients[i] = np.bincount(rows.columns.values, contributions)
        return gradients

    try:
        return _sum_over_blocks(labelled, compute_gradients, shape, np.float32)
    finally:
        weights_bc.destroy()


class _HessianPreconditioner:
    """Preconditioner that approximates the Hessian of the loss at zero.

    Uses a dense block for the features with the largest diagonal entries, and only the diagonal
    for the rest. Frequent terms and terms from heavily duplicated texts are so strongly correlated
    that, without preconditioning, the optimizer would need more passes as the corpus grows.
    """

    def __init__(self, labelled: DataFrame, n_features: int):
        def compute_diagonal(rows: _SparseRows, *_: np.ndarray) -> np.ndarray:
            return np.bincount(rows.columns.values, rows.values**2) / 4

        def compute_dense_block(rows: _SparseRows, *_: np.ndarray) -> np.ndarray:
            dense = rows.dense(top_features)
            return dense.T @ dense / 4

        self._diagonal = _sum_over_blocks(labelled, compute_diagonal, (n_features + 1,))
        self._heavy = top_features = np.sort(
            np.argsort(self._diagonal)[-_HEAVY_FEATURES:]
        )
        self._block = _sum_over_blocks(
            labelled, compute_dense_block, (len(top_features), len(top_features))
        )

    def inverse(self, penalty: np.ndarray) -> LinearMap:
        """Return a function that multiplies a vector by the inverse of the regularized Hessian."""
        inverse_diagonal = safe_reciprocal(self._diagonal + penalty).astype(np.float32)
        inverse_block = np.linalg.inv(self._block + np.diag(penalty[self._heavy]))

        def solve(vector: np.ndarray) -> np.ndarray:
            solution = vector * inverse_diagonal
            solution[self._heavy] = inverse_block @ vector[self._heavy]
            return solution

        return solve


class _LbfgsOptimizer:
    """L-BFGS optimizer starting from zero. The caller supplies each ``trial`` point's gradient."""

    def __init__(self, gradient: np.ndarray, inverse_hessian: LinearMap):
        self._point = np.zeros_like(gradient)
        self._gradient = gradient
        self._inverse_curvature = inverse_hessian
        self._history = deque(maxlen=_LBFGS_HISTORY_SIZE)
        self.step = self._next_step()

    def trial(self) -> np.ndarray:
        return self._point + self.step

    def advance(self, gradient: np.ndarray) -> None:
        """Accept the trial point, or backtrack if the step substantially overshot the minimum."""
        slope_before = self.step @ self._gradient
        slope_after = self.step @ gradient
        if slope_after > -0.9 * slope_before:
            self.step = self.step * (slope_before / (slope_before - slope_after))
            return
        if slope_after > slope_before:
            self._history.append(
                (self.step, gradient - self._gradient, slope_after - slope_before)
            )
        self._point, self._gradient = self.trial(), gradient
        self.step = self._next_step()

    def _next_step(self) -> np.ndarray:
        direction, alphas = -self._gradient, []
        for step, grad_delta, curvature in reversed(self._history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_delta
        direction = self._inverse_curvature(direction)
        if self._history:
            _, grad_delta, curvature = self._history[-1]
            direction *= curvature / (grad_delta @ self._inverse_curvature(grad_delta))
        for step, grad_delta, curvature in self._history:
            direction += (alphas.pop() - grad_delta @ direction / curvature) * step
        return direction
