"""Weights of several models, stored in one DataFrame with the columns ``model, row_id, vector``.

Embeddings use their token id as the row id, starting at 0. All other weights are split into
*tensor rows* of the same width, with negative ids. A shard needs all tensor rows but only the
embeddings of its own tokens, so no machine has to hold the full vocabulary.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.functions.arrays import from_matrix, to_matrix, to_numpy
from twintext.neural.layers import Network
from twintext.runtime import create_local_dataframe, task_count

WEIGHT_KEY = ["model", "row_id"]
WEIGHT_SCHEMA = "model int, row_id bigint, vector array<float>"
_ROWS_PER_INIT_BLOCK = 8192
_ROWS_PER_TASK = 250_000

# Generates the given number of random weight rows.
Initializer = Callable[[np.random.Generator, int], np.ndarray]


class TensorLayout:
    """Maps each tensor of a network to its range within the ``n_rows`` tensor rows."""

    def __init__(self, network: Network):
        self.shapes = network.shapes()
        row_counts = [
            math.ceil(math.prod(shape) / network.width)
            for shape in self.shapes.values()
        ]
        self.n_rows = sum(row_counts)
        boundaries = pairwise(accumulate(row_counts, initial=-self.n_rows))
        self.row_ids = dict(zip(self.shapes, starmap(range, boundaries), strict=True))

    def tensors(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        """Return named views into a matrix, or stack of matrices, whose tensor rows come first."""
        views, stack_shape = {}, rows.shape[:-2]
        for name, shape in self.shapes.items():
            flat = rows[..., self.n_rows + self.row_ids[name].start :, :].reshape(
                *stack_shape, -1
            )
            views[name] = flat[..., : math.prod(shape)].reshape(*stack_shape, *shape)
        return views


def to_weight_rows(
    model: int, row_ids: Sequence[int], matrix: np.ndarray, **metrics: float
) -> pa.Table:
    """Convert a matrix to weight table rows, adding ``metrics`` as constant columns."""
    columns = {
        "model": np.full(len(matrix), model, np.int32),
        "row_id": np.asarray(row_ids, np.int64),
        "vector": from_matrix(matrix.astype(np.float32, copy=False)),
    }
    metric_cols = {
        name: np.full(len(matrix), float(value)) for name, value in metrics.items()
    }
    return pa.table(columns | metric_cols)


def to_weight_matrix(weight_rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return one model's row ids and a writable matrix of its vectors, in ascending id order."""
    row_ids = to_numpy(weight_rows["row_id"])
    order = np.argsort(row_ids)
    return row_ids[order], to_matrix(weight_rows["vector"])[order]


def init_weight_rows(
    spark: SparkSession,
    models: Iterable[int],
    initializers: dict[range, Initializer],
    seed: int,
) -> DataFrame:
    """Generate initial weight rows for each model, using one initializer per range of row ids.

    Rows are generated in individually seeded blocks, so task retries are deterministic.
    """
    range_initializers = list(initializers.items())

    def init_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model, i, start in zip(*batch.to_pydict().values(), strict=True):
                row_ids, initializer = range_initializers[i]
                block = row_ids[start : start + _ROWS_PER_INIT_BLOCK]
                matrix = initializer(
                    np.random.default_rng([seed, model, i, start]), len(block)
                )
                yield from to_weight_rows(model, block, matrix).to_batches()

    range_sizes = [
        (model, i, len(ids))
        for model in models
        for i, ids in enumerate(initializers)
        if ids
    ]
    start = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(_ROWS_PER_INIT_BLOCK))
    ).alias("first")
    ranges = create_local_dataframe(
        spark, range_sizes, "model int, at int, size bigint"
    )
    blocks = ranges.select("model", "at", start)
    n_tasks = task_count(spark, sum(size for *_, size in range_sizes), _ROWS_PER_TASK)
    return blocks.repartition(n_tasks, *blocks.columns).mapInArrow(
        init_blocks, WEIGHT_SCHEMA
    )


def init_weights(
    spark: SparkSession,
    network: Network,
    models: Iterable[int],
    seed: int,
    head_only: bool = False,
) -> DataFrame:
    """Initialize each model with uniform tensors and standard normal embeddings.

    If ``head_only`` is set, return only the weights of the classification head.
    """

    def make_uniform_initializer(limit: float) -> Initializer:
        return lambda rng, n_rows: rng.uniform(-limit, limit, (n_rows, network.width))

    def sample_normal(rng: np.random.Generator, n_rows: int) -> np.ndarray:
        return rng.standard_normal((n_rows, network.width))

    initializers = {
        row_ids: make_uniform_initializer(network.initial_range(name))
        for name, row_ids in TensorLayout(network).row_ids.items()
        if name.startswith("head") or not head_only
    }
    if not head_only:
        initializers[range(network.n_embeddings)] = sample_normal
    return init_weight_rows(spark, models, initializers, seed)
