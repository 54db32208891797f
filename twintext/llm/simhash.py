"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints are within a Hamming radius if and only if some variant is within half that radius
of both. Each distinct fingerprint emits its Hamming ball of variants, and equal ones are grouped.

The ball is large: 2,081 variants for a search radius of 4. Variants are therefore shuffled by a
linear hash, the routing key (``route``). A fingerprint's variants that share a key can be derived
from the fingerprint and the key, so they are shuffled as one row and expanded afterwards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.functions.arrays import array_literal, to_numpy
from twintext.llm.columns import encode_utf8
from twintext.llm.components import connected_components, build_star_forest
from twintext.llm.rows import ROW_KEY_COLUMNS, join_deduplicated_rows, pack_rows
from twintext.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    text_udf,
)
from twintext.operators.joins import lookup_join
from twintext.operators.shards import MAX_TASKS
from twintext.runtime import materialize, task_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_HASH_SEED = 42
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_MIN_ROUTE_BITS = 12
_VARIANTS_PER_ROUTE = 250_000
_VARIANTS_PER_SWEEP = 2_000_000
_VARIANTS_PER_TASK = 25_000_000
_LINKS_PER_FOREST = 500_000


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the signed 64-bit SimHash of a text's word shingles, including duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles. A text with too few words forms a single shingle; a null
    text or one without words has fingerprint 0.
    """
    return text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )(encode_utf8(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints are linked if at most ``max_distance`` bits differ, and each connected component is
    labeled with its smallest id. Texts without words thus form one group. Duplicate rows each get a
    result. Rows with null ids are linked as usual; a component of only such rows has a null id.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    grouped = _with_group_minimum(
        materialize(fingerprints), F.col("doc_id"), max_distance
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("minimum").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, in each ``find_near_duplicate_groups`` group.

    Null ids sort last, and a hash of the text breaks ties between rows with the same id.
    """
    rows = pack_rows(docs, "text")
    fingerprints = rows.select(
        *ROW_KEY_COLUMNS, fingerprint("row.text", shingle_words).alias("fingerprint")
    )
    row_counts = materialize(
        fingerprints.groupBy(*fingerprints.columns).agg(F.count("*").alias("n_rows"))
    )
    grouped = _with_group_minimum(row_counts, F.col("doc_key"), max_distance)
    representatives = (
        grouped.filter(F.col("doc_key") == F.col("minimum"))
        .groupBy("root", "doc_key")
        .agg(
            F.min("content_key").alias("content_key"),
            F.min_by("n_rows", "content_key").alias("n_rows"),
        )
    )
    return join_deduplicated_rows(
        rows, materialize(representatives.drop("root"))
    ).select("row.*")


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(high, low)`` edges with the same components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and have one row per ``fingerprint``.
    """
    half_radius = math.ceil(max_distance / 2)
    n_variants = max(1, fingerprints.count()) * sum(
        math.comb(_BITS, n_flips) for n_flips in range(half_radius + 1)
    )
    route_bits = max(
        _MIN_ROUTE_BITS, math.ceil(math.log2(n_variants / _VARIANTS_PER_ROUTE))
    )
    ball = _HammingBall.of(max_distance, route_bits)
    base_route = _routing_key(F.col("fingerprint"), route_bits)
    shift = F.explode(array_literal(ball.shifts, "bigint")).alias("shift")
    n_tasks = min(
        MAX_TASKS, task_count(fingerprints.sparkSession, n_variants, _VARIANTS_PER_TASK)
    )
    return (
        fingerprints.select("fingerprint", shift)
        .select("fingerprint", base_route.bitwiseXOR(F.col("shift")).alias("route"))
        .repartition(n_tasks, "route")
        .sortWithinPartitions("route")
        .withColumn("shift", base_route.bitwiseXOR(F.col("route")))
        .mapInArrow(ball.link_routes, "high bigint, low bigint")
    )


def _with_group_minimum(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Add each row's component ``root`` and the ``minimum`` of ``value`` over that component."""
    fingerprint_stats = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(value).alias("own"), F.count("*").alias("n_copies")
        )
    )
    roots = connected_components(
        link_fingerprints(fingerprint_stats, max_distance)
    ).toDF("fingerprint", "root")
    # Single-row components need no entry in the lookup table.
    members = materialize(
        fingerprint_stats.join(roots.hint("merge"), "fingerprint", "left")
        .filter(F.col("root").isNotNull() | (F.col("n_copies") > 1))
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_stats = members.groupBy("root").agg(
        F.min("own").alias("minimum"), F.count("*").alias("size")
    )
    labeled_members = lookup_join(
        members, materialize(component_stats), ["root"], frequency="size"
    )
    labels = materialize(
        labeled_members.select("fingerprint", "root", "minimum", "n_copies")
    )
    return lookup_join(
        fingerprints, labels, ["fingerprint"], "left", frequency="n_copies"
    ).withColumns(
        {
            "root": F.coalesce("root", "fingerprint"),
            "minimum": F.coalesce("minimum", value),
        }
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.of(texts, WHITESPACE_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = words.counts - np.maximum(widths - 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    first_word_indices = concat_ranges(
        lengths_to_offsets(words.counts)[:-1], n_shingles
    )
    starts = words.offsets[first_word_indices]
    ends = words.offsets[first_word_indices + widths[text_indices]] - 1
    shingles = map(words.data.tobytes().__getitem__, map(slice, starts.data, ends.data))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _routing_key(value: Column, route_bits: int) -> Column:
    """XOR-fold a value to ``route_bits``. Any bit flip changes the key, which reduces skew."""
    parts = (
        F.shiftrightunsigned(value, offset) for offset in range(0, _BITS, route_bits)
    )
    return reduce(lambda a, b: a.bitwiseXOR(b), parts).bitwiseAND((1 << route_bits) - 1)


@dataclass(frozen=True)
class _HammingBall:
    """All bit-flip ``masks`` within half the radius, grouped by routing key delta (``shifts``)."""

    max_distance: int
    masks: np.ndarray
    shifts: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, max_distance: int, route_bits: int) -> Self:
        def xor_fold(bits: tuple[int, ...], width: int) -> int:
            return reduce(lambda value, bit: value ^ (1 << (bit % width)), bits, 0)

        flip_counts = range(math.ceil(max_distance / 2) + 1)
        flip_positions = (
            bits
            for n_flips in flip_counts
            for bits in combinations(range(_BITS), n_flips)
        )
        pairs = sorted(
            (xor_fold(bits, route_bits), xor_fold(bits, _BITS))
            for bits in flip_positions
        )
        shifts, masks = np.array(pairs, np.uint64).view(np.int64).T.copy()
        return cls(
            max_distance,
            masks,
            *np.unique(shifts, return_index=True, return_counts=True),
        )

    def link_routes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find edges in rows sorted by routing key, emitting only a spanning forest per buffer."""
        edge_buffer, n_edges = [], 0
        for fingerprints, shifts in _group_batches_by_route(batches):
            for source_fingerprints, masks in self._sweeps(
                fingerprints, np.searchsorted(self.shifts, shifts)
            ):
                edge_buffer.append(self._collisions(source_fingerprints, masks))
                n_edges += edge_buffer[-1].shape[1]
                if n_edges > _LINKS_PER_FOREST:
                    yield _build_forest_batch(edge_buffer)
                    edge_buffer, n_edges = [], 0
        if edge_buffer:
            yield _build_forest_batch(edge_buffer)

    def _sweeps(
        self, fingerprints: np.ndarray, mask_groups: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield a routing key's variants as fingerprints and masks, in several passes if large."""

        def expand_variants(rows: slice) -> tuple[np.ndarray, np.ndarray]:
            sizes = self.sizes[mask_groups[rows]]
            masks = self.masks[concat_ranges(self.firsts[mask_groups[rows]], sizes)]
            return np.repeat(fingerprints[rows], sizes), masks

        n_passes = math.ceil(self.sizes[mask_groups].sum() / _VARIANTS_PER_SWEEP)
        if n_passes == 1:
            yield expand_variants(slice(None))
            return
        for pass_no in range(n_passes):
            parts = []
            for offset in range(n_passes):
                source_fingerprints, masks = expand_variants(
                    slice(offset, None, n_passes)
                )
                in_pass = (
                    ((source_fingerprints ^ masks) * 0x2545F4914F6CDD1D) >> 32
                ) % n_passes == pass_no
                parts.append((source_fingerprints[in_pass], masks[in_pass]))
            yield tuple(np.concatenate(parts, axis=1))

    def _collisions(
        self, source_fingerprints: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """Link fingerprints that share a variant to the one nearest it, and verify the distance.

        If two fingerprints' distances to the variant sum to at most the radius, both are within the
        radius of the nearest one. This star graph therefore connects all such pairs.
        """
        variants = source_fingerprints ^ masks
        order = np.argsort(variants)
        duplicate_positions = np.flatnonzero(np.diff(variants[order]) == 0)
        collisions = order[np.union1d(duplicate_positions, duplicate_positions + 1)]
        collisions = collisions[
            np.lexsort(
                (np.bitwise_count(np.uint64(masks[collisions])), variants[collisions])
            )
        ]
        starts = run_starts(variants[collisions])
        members = source_fingerprints[collisions]
        nearest = np.repeat(members[starts], np.diff(starts, append=len(members)))
        distances = np.bitwise_count(np.uint64(members ^ nearest))
        return np.stack([members, nearest])[
            :, (distances > 0) & (distances <= self.max_distance)
        ]


def _group_batches_by_route(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the fingerprints and shifts for each routing key in the sorted batches."""
    pending = np.zeros((3, 0), np.int64)
    for batch in batches:
        columns = [to_numpy(batch[name]) for name in ("route", "fingerprint", "shift")]
        rows = np.concatenate([pending, columns], axis=1)
        *complete_groups, pending = np.split(rows, run_starts(rows[0])[1:], axis=1)
        yield from (group[1:] for group in complete_groups)
    if pending.size:
        yield pending[1:]


def _build_forest_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
    high, low = build_star_forest(np.concatenate(edges, axis=1))
    return pa.record_batch({"high": high, "low": low})
