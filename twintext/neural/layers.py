"""NumPy neural network layers that process one mini-batch inside a task.

Each layer returns its output and a backward function. That function takes the output gradient,
accumulates the layer's weight gradients, and returns the input gradient.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from typing import Self

import numpy as np

from twintext.functions.arrays import RaggedArray, sparse_product

Backward = Callable[[np.ndarray], np.ndarray]
Output = tuple[np.ndarray, Backward]
Shapes = dict[str, tuple[int, ...]]

_NORM_EPSILON = 1e-12
# NumPy has no error function, so the normal CDF is precomputed as a lookup table. A Taylor
# expansion around the nearest grid point is accurate to within 1e-12.
_GRID_LIMIT, _GRID_DENSITY = 9, 256
_GRID = (
    np.arange(-_GRID_LIMIT * _GRID_DENSITY, _GRID_LIMIT * _GRID_DENSITY + 1)
    / _GRID_DENSITY
)
_NORMAL_CDF = np.array([math.erfc(-point / math.sqrt(2)) / 2 for point in _GRID])
_NORMAL_PDF = np.exp(-(_GRID**2) / 2) / math.sqrt(2 * math.pi)
# For float32, the CDF is approximated as (1 + tanh(x * p(x^2))) / 2. These are the minimax
# coefficients of p, highest degree first. The error is below float32 precision.
_NORMAL_FIT = (
    1.502043223e-09,
    -1.225881191e-07,
    3.833741168e-06,
    -5.452058318e-05,
    -3.470892095e-05,
    3.633535276e-02,
    7.978842713e-01,
)
# Up to this many elements, NumPy call overhead outweighs the cost of the arithmetic.
_SMALL_ARRAY_THRESHOLD = 131_072
_CACHE_LINE, _VALUES_WORTH_ALIGNING = 64, 16_384


@dataclass(frozen=True)
class Batch:
    """Examples stored as ``sequences`` of row indices into a matrix of unique input ``vectors``."""

    vectors: np.ndarray
    sequences: RaggedArray

    @classmethod
    def joined(cls, batches: Sequence[Self]) -> Self:
        """Concatenate batches in order, offsetting their row indices."""
        indices, offset = [], 0
        for batch in batches:
            indices.append(batch.sequences.values + offset)
            offset += len(batch.vectors)
        lengths = np.concatenate([batch.sequences.lengths for batch in batches])
        vectors = np.concatenate([batch.vectors for batch in batches])
        return cls(vectors, RaggedArray(np.concatenate(indices), lengths))


@dataclass(frozen=True)
class Layers:
    """Layers over named ``weights``. Training also uses ``gradients`` and a ``random`` generator.

    The weights of several replicas may be stacked along a leading axis. The input rows are then
    split evenly across the replicas, and each replica has its own random generator.
    """

    weights: dict[str, np.ndarray]
    gradients: dict[str, np.ndarray] = field(default_factory=dict)
    random: np.random.Generator | list[np.random.Generator] | None = None

    def linear(self, name: str, x: np.ndarray) -> Output:
        weight_name = f"{name}.weight"
        bias_name = f"{name}.bias"
        weight = self.weights[weight_name]
        rows = x.reshape(*weight.shape[:-2], -1, x.shape[1])
        y = matmul(rows, weight.T if weight.ndim == 2 else aligned_copy(weight.mT))
        y += self.weights[bias_name][..., None, :]
        stacked_shape = y.shape

        def backward(dy: np.ndarray) -> np.ndarray:
            dy = dy.reshape(stacked_shape)
            self.gradients[weight_name] += matmul(dy.mT, rows)
            self.gradients[bias_name] += column_sums(dy)
            return matmul(dy, weight).reshape(x.shape)

        return y.reshape(len(x), -1), backward

    def norm(self, name: str, x: np.ndarray) -> Output:
        weight = self.weights[f"{name}.weight"][..., None, :]
        width = x.shape[1]
        rows = x.reshape(*weight.shape[:-2], -1, width)
        inv_width = _constant_vector(width, 1 / width, x.dtype)
        alloc = partial(empty, x.dtype, *rows.shape)
        x_hat = np.subtract(rows, (rows @ inv_width)[..., None], out=alloc())
        inv_std = 1 / np.sqrt(
            np.vecdot(x_hat, x_hat)[..., None] / width + _NORM_EPSILON
        )
        x_hat *= inv_std

        def backward(dy: np.ndarray) -> np.ndarray:
            dy = dy.reshape(x_hat.shape)
            dy_x_hat = np.multiply(dy, x_hat, out=alloc())
            scaled_weight = (weight * inv_width).mT
            self.gradients[f"{name}.weight"] += column_sums(dy_x_hat)
            self.gradients[f"{name}.bias"] += column_sums(dy)
            dx = np.multiply(dy, weight, out=alloc())
            dx -= dy @ scaled_weight
            dx -= np.multiply(x_hat, dy_x_hat @ scaled_weight, out=dy_x_hat)
            dx *= inv_std
            return dx.reshape(-1, width)

        y = np.multiply(x_hat, weight, out=alloc())
        y += self.weights[f"{name}.bias"][..., None, :]
        return y.reshape(x.shape), backward

    def dropout(self, rate: float, x: np.ndarray) -> Output:
        if self.random is None or rate == 0:
            return x, lambda dy: dy
        rngs = self.random if isinstance(self.random, list) else [self.random]
        n_per_rng = x.size // len(rngs)
        words = (
            rng.integers(0, 2**32, (n_per_rng + 1) // 2, np.uint32) for rng in rngs
        )
        samples = np.concatenate(
            [w.view(np.uint16)[:n_per_rng] for w in words]
        ).reshape(x.shape)
        mask = (samples >= round(rate * 2**16)).astype(np.float32)
        mask *= 1 / (1 - rate)
        return x * mask, lambda dy: dy * mask


@lru_cache(maxsize=1024)
def _constant_vector(length: int, value: float, dtype: np.dtype) -> np.ndarray:
    return np.full(length, value, dtype)


def aligned_empty(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate an uninitialized array, aligned to a cache line for fast SIMD access."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE)


def aligned_copy(values: np.ndarray) -> np.ndarray:
    copy = aligned_empty(values.dtype, *values.shape)
    copy[:] = values
    return copy


def empty(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate an uninitialized array, aligning it if its size justifies the overhead."""
    is_small = math.prod(shape) < _VALUES_WORTH_ALIGNING
    return np.empty(shape, dtype) if is_small else aligned_empty(dtype, *shape)


def matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix``.

    ``dot`` has less call overhead, but zero-fills its output and cannot batch stacked matrices.
    """
    if rows.size < _VALUES_WORTH_ALIGNING:
        return rows.dot(matrix) if matrix.ndim == 2 else rows @ matrix
    dtype = np.promote_types(rows.dtype, matrix.dtype)
    return np.matmul(rows, matrix, out=empty(dtype, *rows.shape[:-1], matrix.shape[-1]))


def take_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``matrix[indices]``. Uses "wrap" mode because "raise" mode buffers the output."""
    return matrix.take(
        indices, 0, empty(matrix.dtype, *indices.shape, matrix.shape[1]), "wrap"
    )


def column_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum columns with a matrix product, several times faster than ``sum`` for many short rows."""
    return _constant_vector(matrix.shape[-2], 1, matrix.dtype) @ matrix


def gather(rows: np.ndarray, x: np.ndarray) -> Output:
    """Select rows of a matrix by index. Indices may repeat."""
    if len(rows) == len(x) and (rows == np.arange(len(rows))).all():
        return x, lambda dy: dy

    def backward(dy: np.ndarray) -> np.ndarray:
        if max(dy.size, x.size) > _SMALL_ARRAY_THRESHOLD:
            return sparse_product(
                rows, np.arange(len(rows)), np.ones(len(rows)), dy, len(x)
            )
        dx = np.zeros(x.size, dy.dtype)
        np.add.at(
            dx, np.arange(x.size).reshape(x.shape).take(rows, 0).ravel(), dy.ravel()
        )
        return dx.reshape(x.shape)

    return take_rows(x, rows), backward


def relu(x: np.ndarray) -> Output:
    return np.maximum(x, 0), lambda dy: dy * (x > 0)


def gelu(x: np.ndarray) -> Output:
    """Apply the GELU activation: ``x`` times the standard normal CDF at ``x``."""
    x_squared = np.square(x, out=empty(x.dtype, *x.shape))
    if not x_squared.max(initial=0) <= _GRID_LIMIT**2:
        x_squared.clip(0, _GRID_LIMIT**2, out=x_squared)
    cdf = (
        _approximate_normal_cdf(x, x_squared)
        if x.dtype == np.float32
        else _lookup_normal_cdf(x)
    )

    def backward(dy: np.ndarray) -> np.ndarray:
        dx = np.multiply(x_squared, -0.5, out=x_squared)
        np.exp(dx, out=dx)
        dx *= x
        dx *= 1 / math.sqrt(2 * math.pi)
        dx += cdf
        dx *= dy
        return dx

    return np.multiply(x, cdf, out=empty(x.dtype, *x.shape)), backward


def _approximate_normal_cdf(x: np.ndarray, x_squared: np.ndarray) -> np.ndarray:
    cdf = np.multiply(x_squared, _NORMAL_FIT[0], out=empty(x.dtype, *x.shape))
    for coefficient in _NORMAL_FIT[1:-1]:
        cdf += coefficient
        cdf *= x_squared
    cdf += _NORMAL_FIT[-1]
    cdf *= x
    np.tanh(cdf, out=cdf)
    cdf += 1
    cdf *= 0.5
    return cdf


def _lookup_normal_cdf(x: np.ndarray) -> np.ndarray:
    x = x.clip(-_GRID_LIMIT, _GRID_LIMIT)
    grid_steps = np.rint(x * _GRID_DENSITY)
    indices = grid_steps.astype(np.intp) + _GRID_LIMIT * _GRID_DENSITY
    point = grid_steps / _GRID_DENSITY
    offset = x - point
    correction = offset * (1 + offset * (offset * (point * point - 1) / 6 - point / 2))
    return _NORMAL_CDF.take(indices) + _NORMAL_PDF.take(indices) * correction


def chain(x: np.ndarray, *layers: Callable[[np.ndarray], Output]) -> Output:
    """Apply layers sequentially."""
    backward_fns = []
    for layer in layers:
        x, layer_backward = layer(x)
        backward_fns.append(layer_backward)

    def backward(dy: np.ndarray) -> np.ndarray:
        for layer_backward in reversed(backward_fns):
            dy = layer_backward(dy)
        return dy

    return x, backward


def linear_shapes(name: str, n_outputs: int, n_inputs: int) -> Shapes:
    return {f"{name}.weight": (n_outputs, n_inputs), f"{name}.bias": (n_outputs,)}


class Network(ABC):
    """An encoder with ``n_features`` outputs, followed by dropout and a binary classification head.

    Inputs are ids into ``n_embeddings`` learned vectors of size ``width``, or numeric features if
    the network has no embeddings. All other weights are stored in rows of the same width.
    ``can_stack`` indicates whether ``encode`` supports the stacked weights of several replicas.
    """

    width: int
    n_embeddings: int
    n_features: int
    dropout: float
    can_stack = False

    @abstractmethod
    def encoder_shapes(self) -> Shapes:
        """Return the shapes of the encoder's weights by name, excluding the embeddings."""

    @abstractmethod
    def encode(self, layers: Layers, batch: Batch) -> Output:
        """Encode each example as a feature row. Backward returns the ``batch.vectors`` gradient."""

    @abstractmethod
    def initial_range(self, name: str) -> float:
        """Return the limit for initializing the named tensor uniformly in ``[-limit, limit]``."""

    def shapes(self) -> Shapes:
        return self.encoder_shapes() | linear_shapes("head", 2, self.n_features)

    def margins(self, layers: Layers, features: np.ndarray) -> Output:
        """Compute the match logit minus the no-match logit."""
        head_input, dropout_backward = layers.dropout(self.dropout, features)
        logits, head_backward = layers.linear("head", head_input)
        signs = np.array([-1, 1], logits.dtype)
        return logits.dot(signs), lambda dy: dropout_backward(
            head_backward(dy[:, None] * signs)
        )
