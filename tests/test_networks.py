"""Test the numerical routines used in training tasks without Spark."""

import numpy as np
import pyarrow as pa
import pytest

from twintext.functions.arrays import logistic, sparse_product
from twintext.neural.replica import _adam_step, _DeferredAdamSteps
from twintext.settings import TrainingSettings


def random_tensors(network, rng):
    return {name: rng.normal(0, 0.5, shape) for name, shape in network.shapes().items()}


def test_deferred_adam_steps_match_dense_updates():
    settings = TrainingSettings(learning_rate=0.01, weight_decay=0.5)
    rng = np.random.default_rng(0)
    dense_state = rng.uniform(0.1, 1, (3, 4, 2)).astype(np.float32)
    sparse_state = dense_state.copy()
    deferred = _DeferredAdamSteps(sparse_state, 3, 30, settings)
    for step in range(30):
        rows = np.flatnonzero(rng.random(4) < [0, 0.1, 0.5, 1])
        gradient = np.zeros((4, 2))
        gradient[rows] = rng.normal(size=(len(rows), 2))
        _adam_step(dense_state, gradient, 4 + step, settings)
        sparse_state[:, rows] = _adam_step(
            deferred.caught_up(rows, step), gradient[rows], 4 + step, settings
        )
    np.testing.assert_allclose(
        deferred.caught_up(np.arange(4), 30), dense_state, atol=1e-5
    )


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    rows = rng.zipf(1.5, 5000) % 300
    columns = rng.integers(0, 40, 5000)
    weights = rng.normal(size=5000)
    matrix = rng.normal(size=(40, 3))
    dense = np.zeros((310, 40))
    np.add.at(dense, (rows, columns), weights)
    np.testing.assert_allclose(
        sparse_product(rows, columns, weights, matrix, 310), dense @ matrix
    )
