"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Vector components are partitioned across several *lists*, each of which computes a partial score for
every pair. See Cao and Wang, "Efficient top-K query calculation in distributed networks" (2004).

1. Each list emits its top candidates. The k-th highest of their scores is a safe cutoff.
2. A score that reaches the cutoff has a partial score of at least the cutoff divided by the number
   of lists. Each list emits all partial scores that meet this threshold.
3. Candidates whose upper bound is below the cutoff are pruned, and the rest are scored exactly.

Queries and candidates are split into blocks. All work runs in *tiles* that pair one block of each.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from twintext.functions.arrays import RaggedArray, to_numpy
from twintext.llm.words import run_starts
from twintext.operators.shards import MAX_TASKS, hash_shard_id
from twintext.runtime import materialize, task_count

QUERIES_PER_BLOCK = 1024
CANDIDATES_PER_BLOCK = 4096

# Keeping squared norms below this ensures that no score or bound overflows 64 bits.
_SCORE_BOUND = 2**60
_EXACT_DOUBLE_BOUND = 2**52
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_TILE_KEY_COLUMNS = ["query_block", "candidate_block"]
_TILES_PER_TASK = 64
_PAIRS_PER_BATCH = 8192


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each ``embedding``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm so large
    that scores could overflow. Deduplicates by id, keeping the lexicographically smallest vector.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # A null makes the sum null, and Spark orders NaN above every number.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _SCORE_BOUND / 2)
    )
    vector = F.min(F.transform(scaled, lambda x: F.floor(x))).alias("vector")
    return valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        vector
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_lists: int = 2,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``.

    Both inputs must match the output of ``quantize``. Ties go to the smaller id, and the candidate
    with the query's own id is excluded. Shorter vectors are treated as zero-padded.
    """
    if k < 1 or n_lists < 1:
        raise ValueError("k and n_lists must be positive")
    # Duplicate vectors tie, so only the first k can rank, plus one to allow for a self-match.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible = candidates.select("vec_id", "vector", duplicate_rank.alias("copy_no"))
    eligible = eligible.filter(F.col("copy_no") <= k + 1)
    query_blocks, n_query_blocks = _build_blocks(queries, "query", queries_per_block)
    candidate_blocks, n_candidate_blocks = _build_blocks(
        eligible, "candidate", candidates_per_block
    )
    grid = _TileGrid(candidate_blocks, n_candidate_blocks, n_query_blocks, n_lists, k)

    initial_top_k = grid.best(query_blocks, partial(_select_local_top_k, k=k))
    kth_by_block = initial_top_k.filter(F.col("rank") == k).groupBy("query_block")
    cutoffs = kth_by_block.agg(
        F.collect_list(F.struct("query_id", "score")).alias("cutoffs")
    )
    with_cutoffs = materialize(
        query_blocks.join(cutoffs.hint("merge"), "query_block", "left")
    )
    return grid.best(
        with_cutoffs, partial(_select_above_threshold, n_lists=n_lists)
    ).drop("query_block")


def _build_blocks(
    vectors: DataFrame, prefix: str, block_size: int
) -> tuple[DataFrame, int]:
    """Return blocks of about ``block_size`` sorted ids and their vectors, and the block count."""
    vectors = materialize(vectors.select("vec_id", "vector"))
    max_abs_expr = F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    n_rows, max_abs = vectors.agg(F.count("*"), max_abs_expr).first()
    # Blocks are shuffled many times, so downcast their components to the narrowest type that fits.
    int_type = next(
        name for name, bits in _INTEGER_BITS.items() if (max_abs or 0) < 2 ** (bits - 1)
    )
    row = F.struct("vec_id", F.col("vector").cast(f"array<{int_type}>").alias("vector"))
    n_blocks = max(1, math.ceil(n_rows / block_size))
    blocks = (
        vectors.groupBy(hash_shard_id(n_blocks, "vec_id").alias("block"))
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .select("block", "rows.vec_id", "rows.vector")
    )
    return (
        materialize(
            blocks.toDF(f"{prefix}_block", f"{prefix}_ids", f"{prefix}_vectors")
        ),
        n_blocks,
    )


class _Tile:
    """The rows of one tile: a query block, a candidate block and any partial score entries."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.query_ids = to_numpy(self.values("query_ids"))
        self.candidate_ids = to_numpy(self.values("candidate_ids"))
        columns = map(self.values, ("query_vectors", "candidate_vectors"))
        blocks = list(map(RaggedArray.from_arrow, columns))
        n_dims = max(block.lengths.max() for block in blocks)
        max_abs = [int(np.abs(block.values).max(initial=0)) for block in blocks]
        dtype = (
            np.float64
            if int(n_dims) * math.prod(max_abs) < _EXACT_DOUBLE_BOUND
            else np.int64
        )
        self.queries, self.candidates = (
            np.zeros((len(b.lengths), n_dims), dtype) for b in blocks
        )
        for matrix, block in zip((self.queries, self.candidates), blocks, strict=True):
            matrix[np.arange(n_dims) < block.lengths[:, None]] = block.values

    def values(self, name: str) -> pa.Array:
        """Flatten an array column, skipping null rows."""
        return self.rows[name].combine_chunks().flatten()

    def cutoffs(self) -> np.ndarray:
        """Return a lower bound on each query's top-k scores."""
        cutoffs = np.full(len(self.query_ids), -_SCORE_BOUND)
        if "cutoffs" in self.rows.column_names:
            ids, scores = map(to_numpy, self.values("cutoffs").flatten())
            cutoffs[np.searchsorted(self.query_ids, ids)] = scores
        return cutoffs


# Selects the flat indices to emit from a list's partial score matrix for one tile.
_EntrySelector = Callable[[_Tile, np.ndarray], np.ndarray]


def _select_local_top_k(tile: _Tile, parts: np.ndarray, k: int) -> np.ndarray:
    count = min(k + 1, len(tile.candidate_ids))
    top_indices = np.argpartition(parts, -count, axis=1)[:, -count:]
    return (top_indices + parts.shape[1] * np.arange(len(parts))[:, None]).ravel()


def _select_above_threshold(tile: _Tile, parts: np.ndarray, n_lists: int) -> np.ndarray:
    return np.flatnonzero(
        parts >= _compute_thresholds(tile.cutoffs(), n_lists)[:, None]
    )


def _compute_thresholds(cutoffs: np.ndarray, n_lists: int) -> np.ndarray:
    return -(-cutoffs // n_lists)


@dataclass(frozen=True)
class _TileGrid:
    """Pairs every query block with every candidate block and scores the resulting tiles."""

    candidate_blocks: DataFrame
    n_candidate_blocks: int
    n_query_blocks: int
    n_lists: int
    k: int

    def best(self, query_blocks: DataFrame, selector: _EntrySelector) -> DataFrame:
        """Return each query's top k among the candidates selected by any list."""
        candidate_block_id = _explode_range("candidate_block", self.n_candidate_blocks)
        query_block_id = _explode_range("query_block", self.n_query_blocks)

        def replicate_to_tiles(queries: DataFrame, candidates: DataFrame) -> DataFrame:
            sides = queries.select("*", candidate_block_id), candidates.select(
                "*", query_block_id
            )
            return sides[0].unionByName(sides[1], allowMissingColumns=True)

        list_tiles = replicate_to_tiles(
            self._by_list(query_blocks, "query_vectors"),
            self._by_list(self.candidate_blocks, "candidate_vectors"),
        )
        entries = self._by_tile(list_tiles, "list_no").applyInArrow(
            lambda rows: _select_list_entries(_Tile(rows), selector),
            "query_block int, candidate_block int, pairs array<int>, parts array<bigint>",
        )
        full_tiles = replicate_to_tiles(query_blocks, self.candidate_blocks)
        score_tile = partial(_resolve, n_lists=self.n_lists, k=self.k)
        scored = self._by_tile(
            full_tiles.unionByName(entries, allowMissingColumns=True)
        ).applyInArrow(
            lambda rows: score_tile(_Tile(rows)),
            "query_block int, query_id bigint, vec_id bigint, score bigint",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        ranked = scored.select("query_block", "query_id", rank, "vec_id", "score")
        return ranked.filter(F.col("rank") <= self.k)

    def _by_list(self, blocks: DataFrame, vectors_col: str) -> DataFrame:
        def select_components(vector: Column) -> Column:
            return F.filter(
                vector, lambda _, index: index % self.n_lists == F.col("list_no")
            )

        replicated = blocks.select("*", _explode_range("list_no", self.n_lists))
        return replicated.withColumn(
            vectors_col, F.transform(vectors_col, select_components)
        )

    def _by_tile(self, df: DataFrame, *extra_keys: str) -> GroupedData:
        n_tiles = self.n_query_blocks * self.n_candidate_blocks
        n_tasks = min(MAX_TASKS, task_count(df.sparkSession, n_tiles, _TILES_PER_TASK))
        return df.repartition(n_tasks, *_TILE_KEY_COLUMNS, *extra_keys).groupBy(
            *_TILE_KEY_COLUMNS, *extra_keys
        )


def _explode_range(name: str, count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)


def _select_list_entries(tile: _Tile, selector: _EntrySelector) -> pa.Table:
    partial_scores = tile.queries @ tile.candidates.T
    pairs = selector(tile, partial_scores)
    arrays = {
        "pairs": np.int32(pairs),
        "parts": np.int64(partial_scores.ravel()[pairs]),
    }
    columns = {
        name: RaggedArray(values, [len(values)]).to_arrow()
        for name, values in arrays.items()
    }
    return pa.table({name: tile.rows[name][:1] for name in _TILE_KEY_COLUMNS} | columns)


def _resolve(tile: _Tile, n_lists: int, k: int) -> pa.Table:
    """Sum partial scores, prune by upper bound, and return each query's top k with exact scores."""
    pairs = to_numpy(tile.values("pairs"))
    partial_scores = to_numpy(tile.values("parts"))
    pairs, pair_idx, n_seen = np.unique(pairs, return_inverse=True, return_counts=True)
    scores = np.zeros(len(pairs), np.int64)
    np.add.at(scores, pair_idx, partial_scores)
    query_idx, candidate_idx = np.divmod(pairs, len(tile.candidate_ids))
    cutoffs = tile.cutoffs()[query_idx]
    upper_bounds = scores + (n_lists - n_seen) * (
        _compute_thresholds(cutoffs, n_lists) - 1
    )
    is_eligible = (upper_bounds >= cutoffs) | (cutoffs == -_SCORE_BOUND)
    is_eligible &= tile.query_ids[query_idx] != tile.candidate_ids[candidate_idx]

    incomplete = np.flatnonzero(is_eligible & (n_seen < n_lists))
    for start in range(0, len(incomplete), _PAIRS_PER_BATCH):
        batch = incomplete[start : start + _PAIRS_PER_BATCH]
        scores[batch] = np.vecdot(
            tile.queries[query_idx[batch]], tile.candidates[candidate_idx[batch]]
        )

    selected = np.flatnonzero(is_eligible & (scores >= cutoffs))
    selected = selected[
        np.lexsort((candidate_idx[selected], -scores[selected], query_idx[selected]))
    ]
    counts_per_query = np.diff(run_starts(query_idx[selected]), append=len(selected))
    selected = selected[RaggedArray(selected, counts_per_query).positions() < k]
    return pa.table(
        {
            "query_block": pa.repeat(tile.rows["query_block"][0], len(selected)),
            "query_id": tile.query_ids[query_idx[selected]],
            "vec_id": tile.candidate_ids[candidate_idx[selected]],
            "score": scores[selected],
        }
    )
