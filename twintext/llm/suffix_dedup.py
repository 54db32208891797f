"""Substring deduplication across documents using a distributed suffix array.

Suffixes are range-partitioned into buckets of similar size using sampled splitters. Each bucket is
sorted with multikey quicksort, which makes duplicates adjacent, and suffixes are also compared with
their bucket's boundary splitter. The array is sparse but finds every duplicate; see ``suffixes``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintext.functions.arrays import to_numpy
from twintext.llm.columns import encode_utf8, remove_spans
from twintext.llm.multikey_sort import multikey_ranks
from twintext.llm.rows import ROW_KEY_COLUMNS, attach, pack_rows, unpack_rows
from twintext.llm.suffixes import (
    BLOCK_SCHEMA,
    MAX_LENGTH,
    SPAN_SCHEMA,
    WORD_BYTES,
    Suffixes,
    anchor_size,
)
from twintext.llm.words import buffers, run_starts
from twintext.operators.ordering import preceding_rows_window
from twintext.runtime import materialize, scratch_folder, task_count

MIN_LENGTH = 50
# A task needs about 30 times this much memory.
BUCKET_BYTES = 3 << 20
# Caps the number of splitters, which are sent to every task, and the sample used to choose them.
MAX_BUCKETS = 1 << 16

_SAMPLES_PER_BUCKET = 24
_MIN_SAMPLES = 20_000
_PIECE_BYTES_PER_TEXT_BYTE = 4
_SKEWED_SUFFIXES_PER_BATCH = 4096
_SPANS_PER_ROW = 4096
_SUFFIXES_PER_STORED_BLOCK = 512
_DOC_KEY_BYTES = 8


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_bytes: int = BUCKET_BYTES,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """Remove substrings of ``min_length`` or more UTF-8 bytes that occur under a lower ``doc_id``.

    Adds or replaces ``span_starts`` and ``span_ends`` (the offsets of the merged removed spans) and
    ``kept`` (the remaining bytes). ``kept`` is binary because a span can end mid-character.

    Duplicates are detected on the original input and never cross document boundaries. Null text is
    treated as empty and null ids sort last. Rows that share an id are not deduplicated against each
    other, and each gets its own result.

    A bucket holds the suffixes of about ``bucket_bytes`` of text. A corpus that needs more than
    ``max_buckets`` is sorted in several waves, each covering a subset of the anchors. A single scan
    writes the suffixes partitioned by wave, which avoids rereading the corpus for each wave.
    """
    if not 1 <= min_length <= MAX_LENGTH:
        raise ValueError(f"min_length must be from 1 to {MAX_LENGTH}")
    # Skip the content hash when ids are unique, since it would only add overhead to every suffix.
    has_duplicate_ids = not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    rows = pack_rows(docs, "text") if has_duplicate_ids else pack_rows(docs)
    texts = rows.select(*ROW_KEY_COLUMNS, encode_utf8("row.text").alias("text"))
    texts = texts.filter(F.length("text") >= min_length)
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    n_waves = math.ceil(n_bytes / (bucket_bytes * max_buckets))
    n_buckets = task_count(docs.sparkSession, n_bytes // n_waves, bucket_bytes)
    wave_spans = _DistributedSuffixSort(
        n_waves, n_buckets, min_length, bucket_bytes
    ).repeats(texts, n_bytes)
    spans = [
        materialize(_merge_spans(df.distinct() if has_duplicate_ids else df))
        for df in wave_spans
    ]
    grouped_spans = _merge_spans(reduce(DataFrame.union, spans)).groupBy(
        *ROW_KEY_COLUMNS
    )
    offsets = (
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    )
    joined = attach(rows, materialize(grouped_spans.agg(*offsets)))
    starts, ends = (F.coalesce(name, F.array()) for name in ("starts", "ends"))
    remaining_bytes = remove_spans(encode_utf8("row.text"), starts, ends)
    return unpack_rows(joined, span_starts=starts, span_ends=ends, kept=remaining_bytes)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    preceding = preceding_rows_window(ROW_KEY_COLUMNS, ["start", "end"])
    is_run_start = F.coalesce(
        F.col("start") > F.max("end").over(preceding), F.lit(True)
    ).cast("int")
    return (
        spans.withColumn("opens", is_run_start)
        .withColumn(
            "run", F.col("opens") + F.coalesce(F.sum("opens").over(preceding), F.lit(0))
        )
        .groupBy(*ROW_KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


@dataclass(frozen=True)
class _Splitters:
    """Range partition boundaries between buckets, as the sorted ``keys`` of sampled windows."""

    keys: np.ndarray
    length: int

    def deal(
        self, suffixes: Suffixes
    ) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
        """Partition suffixes, yielding per-bucket blocks and spans already known to be duplicates.

        Identical pieces are deduplicated map-side, so only the earliest document's are shuffled.
        Suffixes that share an anchor go to the same bucket unless there are enough to fill it.
        """
        piece_ids = to_numpy(suffixes.pieces.dictionary_encode().indices)
        is_duplicate = _occurs_in_earlier_doc(piece_ids, suffixes.origins["doc_key"])
        anchors = _as_byte_strings(suffixes.forwards(anchor_size(self.length)))
        buckets = np.searchsorted(self._anchors, anchors)
        is_skewed = buckets + 1 < len(self._anchors)
        is_skewed[is_skewed] = (
            self._anchors[buckets[is_skewed] + 1] == anchors[is_skewed]
        )

        regular_rows = np.flatnonzero(~is_duplicate & ~is_skewed)
        yield suffixes.to_blocks(
            regular_rows, buckets[regular_rows]
        ), suffixes.whole_spans(is_duplicate)
        skewed_rows = np.flatnonzero(~is_duplicate & is_skewed)
        for start in range(0, len(skewed_rows), _SKEWED_SUFFIXES_PER_BATCH):
            rows = skewed_rows[start : start + _SKEWED_SUFFIXES_PER_BATCH]
            yield self._deal_by_window(suffixes.take(rows))

    def _deal_by_window(
        self, suffixes: Suffixes
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Split a skewed anchor across buckets by full window, breaking ties by document.

        A window equal to its bucket's lower splitter comes from a later document than the splitter.
        That one comparison identifies it as a duplicate, regardless of the number of copies.
        """
        rows, window_offsets = suffixes.windows()
        windows = suffixes.narrowed(rows, window_offsets, 1)
        keys = _window_keys(windows)
        buckets = np.searchsorted(_as_byte_strings(self.keys), _as_byte_strings(keys))
        lower_bounds = self.keys[buckets - 1, :-_DOC_KEY_BYTES]
        is_duplicate = (buckets > 0) & (lower_bounds == keys[:, :-_DOC_KEY_BYTES]).all(
            axis=1
        )
        starts = run_starts(
            np.where(is_duplicate, -1, rows * (len(self.keys) + 1) + buckets)
        )
        counts = np.diff(starts, append=len(rows))[~is_duplicate[starts]]
        starts = starts[~is_duplicate[starts]]
        pending = suffixes.narrowed(rows[starts], window_offsets[starts], counts)
        return pending.to_blocks(
            np.arange(len(pending)), buckets[starts]
        ), windows.whole_spans(is_duplicate)

    @cached_property
    def _anchors(self) -> np.ndarray:
        return _as_byte_strings(self.keys[:, : anchor_size(self.length)])


@dataclass(frozen=True)
class _DistributedSuffixSort:
    """A distributed sort in waves of ``n_buckets``, assigning suffixes to waves by anchor hash."""

    n_waves: int
    n_buckets: int
    length: int
    bucket_bytes: int

    def repeats(self, texts: DataFrame, n_bytes: int) -> Iterator[DataFrame]:
        """Yield each wave's spans of windows found in an earlier document. Spans may overlap."""
        samples = self._by_wave(self._sample_windows(texts, n_bytes))
        for source, sample in zip(self._by_wave(texts), samples, strict=True):
            yield self._wave_repeats(source, self._splitters(sample))

    def _by_wave(self, texts: DataFrame) -> list[DataFrame]:
        """Return each wave's input: its stored suffix blocks, or the texts if there is one wave.

        A task's shuffle output depends on its row order, which must be the same on a retry.
        """
        if self.n_waves == 1:
            return [texts.sortWithinPartitions(*ROW_KEY_COLUMNS)]

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in self._suffixes(batches):
                waves = chunk.anchor_hashes() % self.n_waves
                n_slices = math.ceil(
                    len(chunk) / (_SUFFIXES_PER_STORED_BLOCK * self.n_waves)
                )
                for rows in np.array_split(np.arange(len(chunk)), max(1, n_slices)):
                    yield chunk.to_blocks(rows, waves[rows])

        staging_dir = scratch_folder(texts.sparkSession, "suffix-waves")
        blocks = texts.mapInArrow(to_blocks, BLOCK_SCHEMA).hint("rebalance", "bucket")
        blocks.write.partitionBy("bucket").parquet(staging_dir, compression="none")
        staged_blocks = texts.sparkSession.read.schema(BLOCK_SCHEMA).parquet(
            staging_dir
        )
        return [
            staged_blocks.filter(F.col("bucket") == wave)
            for wave in range(self.n_waves)
        ]

    def _wave_repeats(self, source: DataFrame, splitters: _Splitters) -> DataFrame:
        schema = f"{BLOCK_SCHEMA}, settled array<struct<{SPAN_SCHEMA}>>"
        map_output = source.mapInArrow(
            lambda batches: self._deal(batches, splitters), schema
        )
        # Spans resolved map-side are passed through unchanged, so they can go to any bucket.
        bucket = F.coalesce("bucket", F.pmod(F.hash("settled"), F.lit(self.n_buckets)))
        partitioned = map_output.repartitionById(self.n_buckets, bucket)
        return partitioned.mapInArrow(self._sort_bucket, SPAN_SCHEMA)

    def _sample_windows(self, texts: DataFrame, n_bytes: int) -> DataFrame:
        """Sample enough evenly spaced windows for all waves, returning one text row per window."""
        n_samples = (
            max(_MIN_SAMPLES, self.n_buckets * _SAMPLES_PER_BUCKET) * self.n_waves
        )
        stride = F.lit(math.ceil(n_bytes / n_samples)).cast("bigint")
        first = F.pmod(F.xxhash64(*ROW_KEY_COLUMNS), stride)
        last = (F.length("text") - self.length).cast("bigint")
        offsets = F.explode(
            F.when(first <= last, F.sequence(first, last, stride))
        ).alias("place")
        window = F.substring("text", F.col("place").cast("int") + 1, self.length)
        return texts.select("*", offsets).select(*ROW_KEY_COLUMNS, window.alias("text"))

    def _splitters(self, sample: DataFrame) -> _Splitters:
        def to_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for windows in self._suffixes(batches):
                yield pa.record_batch({"keys": [_window_keys(windows).tobytes()]})

        data, _ = buffers(
            sample.mapInArrow(to_keys, "keys binary").toArrow()[0].combine_chunks()
        )
        keys = data.reshape(-1, 2 * self.length + _DOC_KEY_BYTES)
        split_points = (
            np.arange(1, self.n_buckets if len(keys) else 0)
            * len(keys)
            // self.n_buckets
        )
        return _Splitters(
            keys[np.argsort(_as_byte_strings(keys))[split_points]], self.length
        )

    def _unpack(self, batch: pa.RecordBatch) -> Iterator[Suffixes]:
        if "text" in batch.column_names:
            return Suffixes.of_texts(batch, self.length)
        blocks = (batch.slice(row, 1) for row in range(len(batch)))
        return (Suffixes.from_blocks([block], self.length) for block in blocks)

    def _suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
        """Yield the suffixes of a task's texts or stored blocks in roughly bucket-sized chunks."""
        chunks, buffered_bytes = [], 0
        for batch in batches:
            for chunk in self._unpack(batch):
                chunks.append(chunk)
                buffered_bytes += chunk.pieces.nbytes
                if buffered_bytes >= _PIECE_BYTES_PER_TEXT_BYTE * self.bucket_bytes:
                    combined = Suffixes.concat(chunks)
                    chunks = []
                    buffered_bytes = 0
                    yield combined
        if chunks:
            yield Suffixes.concat(chunks)

    def _deal(
        self, batches: Iterator[pa.RecordBatch], splitters: _Splitters
    ) -> Iterator[pa.RecordBatch]:
        for blocks, duplicates in chain.from_iterable(
            map(splitters.deal, self._suffixes(batches))
        ):
            spans = duplicates.to_struct_array()
            offsets = pa.array(
                [*range(0, len(spans), _SPANS_PER_ROW), len(spans)], pa.int32()
            )
            span_table = pa.table({"settled": pa.ListArray.from_arrays(offsets, spans)})
            combined = pa.concat_tables(
                [pa.table(blocks), span_table], promote_options="default"
            )
            yield from combined.to_batches()
        # The worker sorts buckets with NumPy next, which cannot reuse memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

    def _sort_bucket(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(batch["settled"].flatten())
            blocks.append(batch.drop_columns("settled").drop_null())
        suffixes = Suffixes.from_blocks(blocks, self.length)
        if len(suffixes):
            yield from _find_duplicates_in_bucket(suffixes)


def _find_duplicates_in_bucket(suffixes: Suffixes) -> Iterator[pa.RecordBatch]:
    """Sort a bucket and yield spans of duplicate pieces, then of duplicate windows in the rest."""
    length = suffixes.length
    doc_keys = suffixes.origins["doc_key"]
    n_words = math.ceil(length / WORD_BYTES)
    keys = np.empty((len(suffixes), 2 * n_words + 1), np.uint64)
    keys[:, :n_words] = suffixes.forwards(n_words * WORD_BYTES).view(">u8")
    keys[:, n_words:-1] = suffixes.backwards(n_words * WORD_BYTES).view(">u8")
    keys[:, -1] = (np.int64(suffixes.origins["size"]) << 16) | suffixes.origins["lead"]
    ranks = multikey_ranks(keys)
    is_duplicate = _occurs_in_earlier_doc(ranks, doc_keys)
    yield suffixes.whole_spans(is_duplicate)

    # A window extends at least halfway to one side of its anchor, so pieces that share a window
    # sort next to each other with a long common prefix, read either forwards or backwards.
    row_by_rank = np.full(len(suffixes), -1)
    row_by_rank[ranks[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    canonical_rows = row_by_rank[row_by_rank >= 0]
    prefix_words = (length + anchor_size(length)) // 2 // WORD_BYTES
    prefixes = keys[canonical_rows, :prefix_words]
    anchor_matches = canonical_rows[
        _equals_neighbour(prefixes[:, : anchor_size(length) // WORD_BYTES])
    ]
    backward_ranks = multikey_ranks(
        keys[anchor_matches, n_words : n_words + prefix_words]
    )
    backward_matches = anchor_matches[np.bincount(backward_ranks)[backward_ranks] > 1]
    candidates = np.union1d(
        canonical_rows[_equals_neighbour(prefixes)], backward_matches
    )
    extents = np.zeros((2, len(suffixes)), np.int32)
    extents[:, candidates] = _duplicate_window_extents(suffixes.take(candidates))
    yield suffixes.spans(*(extents[:, row_by_rank[ranks]] * ~is_duplicate))


def _duplicate_window_extents(suffixes: Suffixes) -> np.ndarray:
    """Return how far each suffix's duplicate windows extend before and after its anchor start."""
    length = suffixes.length
    anchor_offsets = suffixes.origins["lead"]
    sizes = suffixes.origins["size"]
    width = math.ceil(length / WORD_BYTES) * WORD_BYTES
    before, after = extents = np.zeros((2, len(suffixes)), np.int32)
    for offset in range(anchor_offsets.max(initial=-1) + 1):
        rows = np.flatnonzero(
            (anchor_offsets >= offset) & (sizes - anchor_offsets >= length - offset)
        )
        windows = suffixes.narrowed(rows, anchor_offsets[rows] - offset, 1)
        ranks = multikey_ranks(windows.leading(width).view(">u8").astype(np.uint64))
        duplicate_rows = rows[_occurs_in_earlier_doc(ranks, windows.origins["doc_key"])]
        before[duplicate_rows] = offset
        after[duplicate_rows] = np.maximum(after[duplicate_rows], length - offset)
    return extents


def _occurs_in_earlier_doc(group_ids: np.ndarray, doc_keys: np.ndarray) -> np.ndarray:
    """Flag rows whose group occurs in an earlier document. Ids must be below the row count."""
    min_doc_keys = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_keys, group_ids, doc_keys)
    return doc_keys > min_doc_keys[group_ids]


def _equals_neighbour(rows: np.ndarray) -> np.ndarray:
    equals_next = (rows[1:] == rows[:-1]).all(axis=1)
    return np.append(equals_next, False) | np.append(False, equals_next)


def _window_keys(windows: Suffixes) -> np.ndarray:
    """Build binary sort keys that order single windows by suffix, then content, then document."""
    doc_keys = (windows.origins["doc_key"] ^ np.iinfo(np.int64).min).astype(">i8")
    doc_bytes = doc_keys.view(np.uint8).reshape(-1, _DOC_KEY_BYTES)
    return np.hstack(
        [windows.forwards(windows.length), windows.leading(windows.length), doc_bytes]
    )


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
