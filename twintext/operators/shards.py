"""Numeric operations on sharded rows, with large matrices stored as tables of vectors.

Word embeddings and SVD components grow with the vocabulary, so they are never broadcast or
collected. Each shard receives only the vectors its rows reference, and its results are reduced by
key. Both distribution and reduction use a tree, so a hot key used by every shard is never
concentrated in a single task.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from twintext.functions.arrays import from_matrix, to_matrix, to_numpy
from twintext.runtime import shuffle_partitions

SHARD = "shard"
# Beyond this many tasks, shuffle overhead outweighs the benefit of smaller tasks.
MAX_TASKS = 200_000
# Maximum number of copies of one vector that a task distributes or sums.
SHARDS_PER_BRANCH = 4096
_TREE_FAN_IN = 16
_MIN_ROWS_PER_TASK = 10_000


def hash_shard_id(n_shards: int, *key: str | Column) -> Column:
    """Hash the key to a shard ID in ``[0, n_shards)`` that is deterministic across retries."""
    return F.pmod(F.xxhash64(*key), F.lit(n_shards)).cast("int")


def repartition_by_key(frame: DataFrame, n_shards: int, *key: str) -> DataFrame:
    """Repartition by key, scaling the partition count with ``n_shards`` to avoid spills."""
    if n_shards <= shuffle_partitions(frame.sparkSession):
        return frame.repartition(*key)
    return frame.repartition(min(n_shards, MAX_TASKS), *key)


def with_shard(result: pa.Table, shard: pa.Table) -> pa.Table:
    """Append the source ``SHARD`` column to a task's result, as ``reduce_vectors`` expects."""
    return result.append_column(SHARD, pa.repeat(shard[SHARD][0], len(result)))


def map_shards(
    frame: DataFrame, n_shards: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``SHARD``."""

    # PySpark needs type hints here, which a partial function lacks.
    def map_shard(shard: pa.Table) -> pa.Table:
        return func(shard)

    return _group_by_shard(frame, n_shards).applyInArrow(map_shard, schema)


def map_shard_pairs(
    left: DataFrame,
    right: DataFrame,
    n_shards: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``SHARD`` and apply ``func`` to each pair of groups."""
    cogrouped = _group_by_shard(left, n_shards).cogroup(
        _group_by_shard(right, n_shards)
    )
    return cogrouped.applyInArrow(func, schema)


def map_shards_with_vectors(
    frame: DataFrame,
    shard_keys: DataFrame,
    vectors: DataFrame,
    n_shards: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    extra_rows: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to the rows of each ``SHARD`` and the vectors that the shard requires.

    ``shard_keys`` holds distinct combinations of ``SHARD`` and a join key of ``vectors``. Each
    vector is sent once per shard, however often its key is used. ``extra_rows`` already have a
    ``SHARD`` column and are unioned with that shard's vectors.
    """
    shard_vectors = _distribute_vectors(shard_keys, vectors, n_shards)
    if extra_rows is not None:
        shard_vectors = shard_vectors.unionByName(extra_rows, allowMissingColumns=True)
    return map_shard_pairs(frame, shard_vectors, n_shards, func, schema)


def _branch_id() -> Column:
    return (F.col(SHARD) / SHARDS_PER_BRANCH).cast("int")


def _distribute_vectors(
    shard_keys: DataFrame, vectors: DataFrame, n_shards: int
) -> DataFrame:
    join_key = [name for name in shard_keys.columns if name != SHARD]
    if n_shards <= SHARDS_PER_BRANCH:
        return shard_keys.join(vectors.hint("merge"), join_key)
    branch_keys = shard_keys.withColumn(SHARD, _branch_id()).distinct()
    branch_vectors = _distribute_vectors(
        branch_keys, vectors, math.ceil(n_shards / SHARDS_PER_BRANCH)
    )
    sources = branch_vectors.withColumnRenamed(SHARD, "branch").hint("merge")
    return (
        shard_keys.withColumn("branch", _branch_id())
        .join(sources, [*join_key, "branch"])
        .drop("branch")
    )


def _group_by_shard(frame: DataFrame, n_shards: int) -> GroupedData:
    """Group by shard, partitioning by ID because hashing would spread shards unevenly."""
    # Re-alias the columns to disambiguate cogroup sides derived from the same DataFrame.
    return (
        frame.toDF(*frame.columns)
        .repartitionById(min(n_shards, MAX_TASKS), SHARD)
        .groupBy(SHARD)
    )


def reduce_vectors(
    frame: DataFrame, key: Sequence[str], n_shards: int, mean: bool = False
) -> DataFrame:
    """Sum or average the partial results of each ``SHARD`` by an integer key.

    Aggregates the array column ``vector`` and any double columns.
    """
    frame = frame.select(F.lit(1.0).alias("copies"), "*")
    while n_shards > SHARDS_PER_BRANCH:
        frame = _reduce_by_key(
            frame.withColumn(SHARD, _branch_id()), [*key, SHARD], n_shards, mean=False
        )
        n_shards = math.ceil(n_shards / SHARDS_PER_BRANCH)
    return _reduce_by_key(frame.drop(SHARD), key, n_shards, mean).drop("copies")


def _reduce_by_key(
    frame: DataFrame, key: Sequence[str], n_shards: int, mean: bool
) -> DataFrame:
    """Sum by key, streaming sorted batches. If ``mean``, divide by the first scalar column."""
    scalar_cols = [name for name in frame.columns if name not in (*key, "vector")]
    frame = frame.select(*key, *scalar_cols, "vector")

    def to_batch(
        keys: np.ndarray, sums: np.ndarray, schema: pa.Schema
    ) -> pa.RecordBatch:
        values = sums / sums[:, :1] if mean else sums
        columns = [
            *keys.T,
            *values[:, : len(scalar_cols)].T,
            from_matrix(values[:, len(scalar_cols) :]),
        ]
        return pa.record_batch(columns, names=schema.names).cast(schema)

    def reduce_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = last_sum = schema = None
        for batch in batches:
            schema = batch.schema
            keys = np.column_stack([to_numpy(batch[name]) for name in key])
            scalars = [to_numpy(batch[name]) for name in scalar_cols]
            values = np.column_stack([*scalars, to_matrix(batch["vector"])])
            group_starts = np.flatnonzero(
                np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
            )
            keys = keys[group_starts]
            sums = np.add.reduceat(values, group_starts)
            if last_key is not None and (last_key == keys[:1]).all():
                sums[:1] += last_sum
            elif last_key is not None:
                yield to_batch(last_key, last_sum, schema)
            yield to_batch(keys[:-1], sums[:-1], schema)
            last_key, last_sum = keys[-1:], sums[-1:]
        if last_key is not None:
            yield to_batch(last_key, last_sum, schema)

    sorted_frame = repartition_by_key(frame, n_shards, *key).sortWithinPartitions(*key)
    return sorted_frame.mapInArrow(reduce_sorted, frame.schema)


def sum_over_batches(
    frame: DataFrame,
    summand: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum the fixed-shape result of ``summand`` over all batches of a materialized ``frame``.

    Uses tree aggregation, so at most ``_TREE_FAN_IN`` arrays are collected to the driver.
    """

    def serialize_sum(branch: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"branch": [branch], "total": [total.tobytes()]})

    def merge_sums(table: pa.Table) -> np.ndarray:
        parts = (
            np.frombuffer(part.as_buffer(), dtype).reshape(shape)
            for part in table["total"]
        )
        return sum(parts, np.zeros(shape, dtype))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            total += summand(batch)
        yield serialize_sum(TaskContext.get().partitionId(), total)

    def sum_branch(table: pa.Table) -> pa.Table:
        return pa.table(serialize_sum(table["branch"][0].as_py(), merge_sums(table)))

    schema = "branch bigint, total binary"
    partial_sums = frame.mapInArrow(sum_partition, schema)
    n_branches = frame.rdd.getNumPartitions()
    while n_branches > _TREE_FAN_IN:
        n_branches = math.ceil(n_branches / _TREE_FAN_IN)
        rekeyed = partial_sums.withColumn("branch", F.col("branch") % n_branches)
        partial_sums = rekeyed.groupBy("branch").applyInArrow(sum_branch, schema)
    return merge_sums(partial_sums.toArrow())


def coalesce_for_aggregation(frame: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce before an aggregation in which each partition produces a large array.

    The number of intermediate arrays then scales with cluster size rather than data size.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.coalesce(max(2, min(2 * n_cores, n_rows // _MIN_ROWS_PER_TASK)))
