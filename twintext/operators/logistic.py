"""L2-regularised logistic regression, one model per held-out fold.

Each model minimises the summed logistic loss plus ``||coefficients||^2 / (2c)``; the intercept is
not penalised and features are not scaled. Examples have ``features``, ``label`` and ``fold``.

Newton's method converges in about five passes, and each pass is shared by all folds and all
values of ``c``. Spark ML would take dozens of passes for each of those models.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.functions.arrays import logistic, to_matrix, to_numpy
from twintext.operators.shards import sum_over_batches
from twintext.settings import TfidfSettings

MAX_DENSE_FEATURES = 2048
# Newton's method converges quadratically, so the final error is about the square of this step size.
STEP_TOLERANCE = 1e-4
_LOSS_TOLERANCE = 1e-9


@dataclass(frozen=True)
class FitSpec:
    """Parameters of one model, trained on all labelled examples outside the ``held_out`` fold."""

    held_out: int | None = None
    c: float = 1.0


def fit_dense(
    examples: DataFrame,
    n_features: int,
    fits: Sequence[FitSpec],
    max_passes: int = TfidfSettings.max_regression_passes,
) -> np.ndarray:
    """Return one row per fit: its coefficients, then its intercept. Pass materialized examples."""
    if n_features > MAX_DENSE_FEATURES:
        raise ValueError(f"more than {MAX_DENSE_FEATURES} features need fit_sparse")
    labelled = examples.filter(F.col("label").isNotNull()).select(
        "features", "label", "fold"
    )
    dim = n_features + 1
    penalties = np.outer([1 / fit.c for fit in fits], np.r_[np.ones(n_features), 0])
    weights, steps = np.zeros((2, len(fits), dim))
    best_losses = np.full(len(fits), np.inf)

    for _ in range(max_passes):
        trial_weights = weights + steps
        batch_fn = partial(_loss_derivatives, fits, trial_weights)
        sums = sum_over_batches(labelled, batch_fn, (len(fits), dim + 1, dim + 1))
        losses = sums[:, dim, dim] + (penalties * trial_weights**2).sum(axis=1) / 2
        for i, loss in enumerate(losses):
            if loss > best_losses[i]:
                steps[i] /= 2
                continue
            weights[i], best_losses[i] = trial_weights[i], loss
            gradient = sums[i, dim, :dim] + penalties[i] * trial_weights[i]
            hessian = sums[i, :dim, :dim] + np.diag(penalties[i])
            steps[i] = -np.linalg.solve(hessian + 1e-12 * np.eye(dim), gradient)
        # With only one class the intercept diverges, but the loss approaches zero.
        if (
            (np.abs(steps).max(axis=1) < STEP_TOLERANCE)
            | (best_losses < _LOSS_TOLERANCE)
        ).all():
            return weights + steps
    raise ArithmeticError(
        f"logistic regression did not converge in {max_passes} passes"
    )


def _with_intercept(features: pa.Array, n_features: int) -> np.ndarray:
    return np.column_stack([to_matrix(features, n_features), np.ones(len(features))])


def _loss_derivatives(
    fits: Sequence[FitSpec], weights: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the batch's Hessian per fit, with the gradient and then the loss as an extra row."""
    dim = weights.shape[1]
    features = _with_intercept(batch["features"], dim - 1)
    labels = to_numpy(batch["label"])
    folds = to_numpy(batch["fold"])
    sums = np.zeros((len(fits), dim + 1, dim + 1))
    for i, fit in enumerate(fits):
        train_mask = folds != fit.held_out
        margins = features @ weights[i]
        scores = logistic(margins)
        scaled = features * np.sqrt(train_mask * scores * (1 - scores))[:, None]
        sums[i, :dim, :dim] = scaled.T @ scaled
        sums[i, dim, :dim] = (train_mask * (scores - labels)) @ features
        sums[i, dim, dim] = train_mask @ (np.logaddexp(0, margins) - labels * margins)
    return sums


def fold_scores(weights: np.ndarray, fold: str | Column = "fold") -> Column:
    """Predict the match probability of ``features``; ``weights`` has rows for folds 1, 2, ...

    Rows with a ``fold`` get their out-of-fold prediction; other rows get the mean over all models.
    """

    @F.arrow_udf("double")
    def score(features: pa.Array, folds: pa.Array) -> pa.Array:
        return select_fold_scores(
            _with_intercept(features, weights.shape[1] - 1) @ weights.T, folds
        )

    return score("features", fold)


def select_fold_scores(margins: np.ndarray, folds: pa.Array) -> pa.Array:
    """Convert per-fold margin columns to out-of-fold probabilities, or the mean for null folds."""
    scores = logistic(margins)
    choices = np.column_stack([scores.mean(axis=1), scores])
    return pa.array(choices[np.arange(len(scores)), to_numpy(folds.fill_null(0))])


def linear_margin(weights: np.ndarray) -> Column:
    """Return the margin (logit) of ``features`` for one model."""
    *coefficients, intercept = weights.tolist()
    products = F.zip_with(
        "features", F.lit(coefficients), lambda value, weight: value * weight
    )
    return F.aggregate(
        products, F.lit(intercept), lambda total, product: total + product
    )
