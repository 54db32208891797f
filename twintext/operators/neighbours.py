"""Nearest neighbour search over tokens by cosine similarity of their word vectors.

Tokens are compared in tiles of bounded size, each computed as one matrix product in one task. A tile
emits only its top candidates per token, so the full set of pairs is never materialized as rows.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from twintext.functions.arrays import (
    from_matrix,
    safe_reciprocal,
    sparse_product,
    to_matrix,
    to_numpy,
)
from twintext.functions.scores import rounded_sort_key
from twintext.operators.shards import sum_over_batches
from twintext.runtime import materialize

TILE_SIZE = 2048
TIE_DECIMALS = 9
# The cell count is the square root of the token count, reaching this cap at about four billion tokens.
MAX_CELLS = 65_536
TARGET_RECALL = 0.92
RECALL_SAMPLE = 1000
_KMEANS_ITERATIONS = 4
_CANDIDATE_SCHEMA = pa.schema(
    {"token": pa.string(), "neighbour": pa.string(), "cosine": pa.float64()}
)


def nearest_tokens(vectors: DataFrame, k: int, tile_side: int = TILE_SIZE) -> DataFrame:
    """Return the exact ``k`` nearest neighbours per ``token`` as ``place``, ``neighbour`` and ``cosine``.

    Zero vectors are excluded. Similarities tied to ``TIE_DECIMALS`` decimals are ordered by neighbour.
    """
    tokens = _drop_zero_vectors(vectors).withColumn("cell", F.lit(0))
    return _search_cells(tokens, tokens, k, tile_side)


def approximate_nearest_tokens(
    vectors: DataFrame, k: int, recall: float = TARGET_RECALL, seed: int = 0
) -> DataFrame:
    """Approximate ``nearest_tokens`` by probing only each token's nearest k-means cells.

    The probe count is tuned to reach ``recall`` against an exact search for a sample of
    ``RECALL_SAMPLE`` tokens. Poorly clustered vectors require more probes.
    """
    tokens = materialize(_drop_zero_vectors(vectors))
    if tokens.isEmpty():
        return nearest_tokens(tokens, k)
    centroids = _fit_centroids(tokens, min(math.isqrt(tokens.count()), MAX_CELLS), seed)

    def assign_cells(n_probes: int) -> DataFrame:
        @F.arrow_udf("array<bigint>")
        def nearest_cells_udf(vector: pa.Array) -> pa.Array:
            return from_matrix(_nearest_cells(to_matrix(vector), centroids, n_probes))

        return tokens.withColumn("cell", F.explode_outer(nearest_cells_udf("vector")))

    indexed_tokens = materialize(assign_cells(1))
    n_probes = _estimate_probe_count(indexed_tokens, centroids, k, recall, seed + 1)
    return _search_cells(assign_cells(n_probes), indexed_tokens, k, TILE_SIZE)


def _sample(tokens: DataFrame, size: int, seed: int) -> DataFrame:
    return tokens.orderBy(F.xxhash64(F.lit(seed), "token")).limit(size)


def _nearest_cells(
    vectors: np.ndarray, centroids: np.ndarray, n_probes: int
) -> np.ndarray:
    chunks = np.array_split(vectors, 1 + len(vectors) * len(centroids) // TILE_SIZE**2)
    return np.vstack(
        [
            np.argsort(-chunk @ centroids.T, axis=1)[:, :n_probes].copy()
            for chunk in chunks
        ]
    )


def _fit_centroids(tokens: DataFrame, n_cells: int, seed: int) -> np.ndarray:
    """Fit spherical k-means and return the unit-length centroids."""

    def sum_by_cell(centroids: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        vectors = _unit_vectors(batch)
        cells = _nearest_cells(vectors, centroids, 1)[:, 0]
        return sparse_product(
            cells, np.arange(len(cells)), np.ones(len(cells)), vectors, n_cells
        )

    centroids = _unit_vectors(_sample(tokens, n_cells, seed).toArrow())
    for _ in range(_KMEANS_ITERATIONS):
        sums = sum_over_batches(
            tokens, partial(sum_by_cell, centroids), centroids.shape
        )
        centroids = sums * safe_reciprocal(np.linalg.norm(sums, axis=1, keepdims=True))
    return centroids


def _estimate_probe_count(
    residents: DataFrame, centroids: np.ndarray, k: int, recall: float, seed: int
) -> int:
    """Estimate the minimum number of cells to probe to reach ``recall`` on a sample of tokens."""
    single_cell_tokens = residents.withColumn("cell", F.lit(0))
    sample = materialize(_sample(single_cell_tokens, RECALL_SAMPLE, seed))
    ground_truth = _search_cells(sample, single_cell_tokens, k, TILE_SIZE).join(
        sample.drop("cell"), "token"
    )
    cell_assignments = residents.select(F.col("token").alias("neighbour"), "cell")
    neighbours = cell_assignments.join(F.broadcast(ground_truth), "neighbour").toArrow()
    query_vectors = to_matrix(neighbours["vector"], centroids.shape[1])
    cell_ranks = [
        np.count_nonzero((similarities := centroids @ vector) >= similarities[cell])
        for vector, cell in zip(
            query_vectors, to_numpy(neighbours["cell"]), strict=True
        )
    ]
    return int(np.quantile(cell_ranks or [1], recall, method="higher"))


def _drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select("token", "vector").where(
        F.exists("vector", lambda value: value != 0)
    )


def _search_cells(
    seekers: DataFrame, residents: DataFrame, k: int, tile_side: int
) -> DataFrame:
    """Find the ``k`` nearest indexed tokens (``residents``) for each query token (``seekers``).

    Each query searches only its assigned cells. Large cells are split into tiles.
    """

    def count_buckets(tokens: DataFrame, output_col: str) -> DataFrame:
        return tokens.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_side).alias(output_col)
        )

    # One row per cell, so at most MAX_CELLS rows.
    grid = materialize(
        count_buckets(seekers, "n_rows").join(
            count_buckets(residents, "n_columns"), "cell"
        )
    )

    def group_by_tile(
        tokens: DataFrame, hash_axis: str, replicated_axis: str
    ) -> GroupedData:
        return (
            tokens.join(F.broadcast(grid), "cell")
            .withColumn(
                hash_axis, F.pmod(F.xxhash64("token"), F.col(f"n_{hash_axis}s"))
            )
            .withColumn(
                replicated_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"n_{replicated_axis}s") - 1)),
            )
            .select(F.struct("cell", "row", "column"), "token", "vector")
            .toDF("tile", "token", "vector")
            .groupBy("tile")
        )

    tiles = group_by_tile(seekers, "row", "column").cogroup(
        group_by_tile(residents, "column", "row")
    )
    candidates = tiles.applyInArrow(
        partial(_top_k_in_tile, keep=k + 1), from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    rank_window = Window.partitionBy("token").orderBy(
        rounded_sort_key(F.col("cosine"), TIE_DECIMALS).desc(), "neighbour"
    )
    return (
        candidates.where(F.col("token") != F.col("neighbour"))
        .select(
            "token",
            F.row_number().over(rank_window).alias("place"),
            "neighbour",
            "cosine",
        )
        .where(F.col("place") <= k)
    )


def _unit_vectors(tokens: pa.Table) -> np.ndarray:
    vectors = to_matrix(tokens["vector"]).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _top_k_in_tile(seekers: pa.Table, residents: pa.Table, keep: int) -> pa.Table:
    if not (seekers and residents):
        return _CANDIDATE_SCHEMA.empty_table()
    residents = residents.sort_by("token")
    similarities = _unit_vectors(seekers) @ _unit_vectors(residents).T
    # Integer-valued sort keys: descending similarity, with ties broken by ascending neighbour token.
    sort_keys = np.arange(len(residents)) - np.rint(
        similarities * 10**TIE_DECIMALS
    ) * len(residents)
    keep = min(keep, len(residents))
    top_idx = np.argpartition(sort_keys, keep - 1, axis=1)[:, :keep].ravel()
    query_idx = np.repeat(np.arange(len(seekers)), keep)
    columns = [
        seekers["token"].take(query_idx),
        residents["token"].take(top_idx),
        similarities[query_idx, top_idx],
    ]
    return pa.table(columns, schema=_CANDIDATE_SCHEMA)
