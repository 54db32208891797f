"""Detect and remove benchmark contamination in training documents.

The tokenized benchmark is indexed in a generalised suffix automaton. Documents are matched within
their partitions, so the corpus is not shuffled as long as the benchmark fits in one automaton.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.functions.arrays import RaggedArray, to_numpy
from twintext.llm.columns import encode_utf8, remove_spans
from twintext.llm.rows import ROW_KEY_COLUMNS, attach, pack_rows, unpack_rows
from twintext.llm.suffix_automaton import ROOT, UNKNOWN, SuffixAutomaton
from twintext.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    text_udf,
    build_translation_table,
)
from twintext.operators.shards import hash_shard_id
from twintext.runtime import materialize

WINDOW_WORDS = 10
# Building an automaton uses about 70 times as much memory as its input text.
BYTES_PER_PASS = 4 << 20

_ALPHANUMERIC_TABLE = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_ITEM_OVERHEAD_BYTES = 16
_OVERLAP_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match int, item_ids array<string>, "
    "first_words array<int>, end_words array<int>, span_starts array<int>, span_ends array<int>"
)


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is an n-gram of ``window`` words from an item, or the entire item if it is shorter.
    The following columns are added, replacing any existing columns of the same name:

    - ``n_words``, ``n_hit``: the total word count and the number covered by a matching window.
    - ``longest_match``: the longest run of words shared with one item, even if below ``window``.
    - ``item_ids``: the IDs of items with a matching window, as distinct sorted strings.
    - ``span_starts``, ``span_ends``: the UTF-8 offsets of the maximal runs of matched words.

    Null and empty texts have no words. Every row gets a result, including duplicates and rows
    without an ID. Items with a null ID still match but are omitted from ``item_ids``. A benchmark
    larger than ``bytes_per_pass`` is split into shards of about that size, each with its own
    automaton and pass over the documents. Only match results are materialized, never the texts.
    """
    output_columns = (
        "n_words",
        "n_hit",
        "longest_match",
        "item_ids",
        "span_starts",
        "span_ends",
    )
    rows, overlap_col = _scan_overlaps(docs, items, window, bytes_per_pass)
    return rows.withColumns(
        {name: F.col(overlap_col)[name] for name in output_columns}
    ).drop(overlap_col)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = 0.5,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Remove the spans reported by ``find_overlaps`` from each text.

    A document is dropped if its fraction of matched words exceeds ``max_coverage``. Documents
    without a match, including those with null text, are returned unchanged.
    """
    rows, overlap_col = _scan_overlaps(docs, items, window, bytes_per_pass)
    overlap = F.col(overlap_col)
    cleaned_bytes = remove_spans(
        encode_utf8("text"), overlap["span_starts"], overlap["span_ends"]
    )
    text = F.when(overlap["n_hit"] > 0, cleaned_bytes.cast("string")).otherwise(
        F.col("text")
    )
    # Drop rows with explode: a filter would be pushed below the projection and run the UDF twice.
    retained_text = F.when(
        overlap["n_hit"] <= max_coverage * overlap["n_words"], F.array(text)
    )
    return rows.withColumn("text", F.explode(retained_text)).drop(overlap_col)


def _scan_overlaps(
    docs: DataFrame, items: DataFrame, window: int, bytes_per_pass: int
) -> tuple[DataFrame, str]:
    """Add a uniquely named ``_OVERLAP_SCHEMA`` struct; return the DataFrame and the column name."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = items.select(
        F.col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(F.length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    n_passes = math.ceil(n_bytes / bytes_per_pass)
    overlap_col = "overlap".ljust(1 + max(map(len, docs.columns)), "_")
    shard_id = hash_shard_id(n_passes, "item_id", "text")
    *previous_shards, last_shard = (items.where(shard_id == i) for i in range(n_passes))
    if not previous_shards:
        return (
            docs.withColumn(
                overlap_col,
                _compute_overlap("text", last_shard, window, _empty_overlap()),
            ),
            overlap_col,
        )
    rows = pack_rows(docs, "text")
    rows = attach(rows, _materialize_overlaps(rows, previous_shards, window))
    overlap = _compute_overlap("row.text", last_shard, window, F.col("earlier"))
    return unpack_rows(rows, **{overlap_col: overlap}), overlap_col


def _materialize_overlaps(
    rows: DataFrame, parts: Sequence[DataFrame], window: int
) -> DataFrame:
    """Materialize overlaps with the given shards, merged by row key into the ``earlier`` struct."""
    shard_results = (
        rows.select(
            *ROW_KEY_COLUMNS,
            _compute_overlap("row.text", shard, window, _empty_overlap()).alias(
                "found"
            ),
        )
        for shard in parts
    )
    all_results = reduce(DataFrame.union, map(materialize, shard_results))
    overlaps = F.col("found")
    merged_overlap = F.struct(
        F.array_max(overlaps["longest_match"]).alias("longest_match"),
        *(
            F.flatten(overlaps[name]).alias(name)
            for name in ("item_ids", "first_words", "end_words")
        ),
    )
    results_by_key = all_results.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set("found").alias("found")
    )
    return materialize(
        results_by_key.select(*ROW_KEY_COLUMNS, merged_overlap.alias("earlier"))
    )


def _empty_overlap() -> Column:
    return F.struct(
        F.lit(0).alias("longest_match"),
        F.array().cast("array<string>").alias("item_ids"),
        *(
            F.array().cast("array<int>").alias(name)
            for name in ("first_words", "end_words")
        ),
    )


def _compute_overlap(
    text: str, shard: DataFrame, window: int, previous: Column
) -> Column:
    """Compute the ``_OVERLAP_SCHEMA`` struct for one shard, merged with previous results."""
    match_udf = text_udf(
        _BenchmarkIndex.of(shard.toArrow(), window).match, _OVERLAP_SCHEMA
    )
    overlap = match_udf(
        encode_utf8(text), previous["first_words"], previous["end_words"]
    )
    longest_match = F.greatest(previous["longest_match"], overlap["longest_match"])
    item_ids = F.sort_array(F.array_union(previous["item_ids"], overlap["item_ids"]))
    return overlap.withField("longest_match", longest_match).withField(
        "item_ids", item_ids
    )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A suffix automaton over benchmark items, with an inverted index from window states to items.

    ``nearest_window`` maps each state to the first window state on its suffix link chain, or to the
    root if there is none. ``holders`` maps each state to the items that contain its window.
    """

    automaton: SuffixAutomaton
    vocabulary: pa.Array
    item_ids: pa.Array
    window_sizes: np.ndarray
    nearest_window: np.ndarray
    holders: pa.ListArray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Self:
        words = TokenizedTexts.of(items["text"].combine_chunks(), _ALPHANUMERIC_TABLE)
        encoded = words.to_arrow().dictionary_encode()
        tokens = RaggedArray(to_numpy(encoded.indices), words.counts)
        automaton = SuffixAutomaton.of(tokens.to_arrow().to_pylist())
        links = np.maximum(automaton.links, ROOT)

        # A prefix's trailing window is its shortest suffix that is at least one window long.
        item_indices = tokens.owners()
        is_window_end = (
            tokens.positions() + 1 >= np.minimum(window, words.counts)[item_indices]
        )
        suffix_states = _find_nearest_marked_states(
            links, automaton.lengths[links] < window
        )
        window_states = suffix_states[automaton.prefix_states[is_window_end]]
        items_by_state = _distinct_per_group(
            window_states, item_indices[is_window_end], len(links)
        )
        return cls(
            automaton,
            encoded.dictionary,
            items["item_id"].combine_chunks(),
            np.minimum(automaton.lengths, window),
            _find_nearest_marked_states(links, items_by_state.lengths > 0),
            items_by_state.to_arrow(),
        )

    def match(
        self, texts: pa.Array, first_words: pa.Array, end_words: pa.Array
    ) -> pa.Array:
        """Compute each text's overlap, merged with the word spans matched in previous passes."""
        words = TokenizedTexts.of(texts, _ALPHANUMERIC_TABLE)
        tokens = to_numpy(
            pc.index_in(words.to_arrow(), self.vocabulary).fill_null(UNKNOWN)
        )
        # Append an unknown token to each text so matches and spans cannot cross text boundaries.
        stream = np.insert(tokens, np.cumsum(words.counts), UNKNOWN)
        text_starts = lengths_to_offsets(words.counts + 1)[:-1]
        states, lengths = self.automaton.longest_matches(stream)
        too_short = lengths < self.window_sizes[states]
        window_states = self.nearest_window[
            np.where(too_short, self.automaton.links[states], states)
        ]
        match_positions = np.flatnonzero(window_states != ROOT)

        def get_text_indices(positions: np.ndarray) -> np.ndarray:
            return np.searchsorted(text_starts, positions, "right") - 1

        def count_boundaries(
            positions: np.ndarray, previous_positions: pa.Array
        ) -> np.ndarray:
            previous = RaggedArray.from_arrow(previous_positions)
            all_positions = np.concatenate(
                [positions, previous.values + text_starts[previous.owners()]]
            )
            return np.bincount(all_positions, minlength=len(stream))

        start_counts = count_boundaries(
            match_positions + 1 - self.window_sizes[window_states[match_positions]],
            first_words,
        )
        is_matched = (
            np.cumsum(start_counts - count_boundaries(match_positions + 1, end_words))
            > 0
        )
        starts, ends = (
            np.flatnonzero(is_matched != np.roll(is_matched, 1)).reshape(-1, 2).T
        )
        text_indices = get_text_indices(starts)
        last_words = ends - text_indices - 1
        last_word_lengths = (
            words.offsets[last_words + 1] - words.offsets[last_words] - 1
        )

        def group_by_text(values: np.ndarray) -> pa.Array:
            return RaggedArray(
                np.int32(values), np.bincount(text_indices, minlength=len(texts))
            ).to_arrow()

        fields = {
            "n_words": words.counts,
            "n_hit": np.add.reduceat(is_matched, text_starts, dtype=np.int64),
            "longest_match": np.maximum.reduceat(lengths, text_starts),
            "item_ids": self._items(
                get_text_indices(match_positions),
                window_states[match_positions],
                len(texts),
            ),
            "first_words": group_by_text(starts - text_starts[text_indices]),
            "end_words": group_by_text(ends - text_starts[text_indices]),
            "span_starts": group_by_text(words.places[starts - text_indices]),
            "span_ends": group_by_text(words.places[last_words] + last_word_lengths),
        }
        return pa.record_batch(fields).to_struct_array()

    def _items(
        self, text_indices: np.ndarray, window_states: np.ndarray, n_texts: int
    ) -> pa.Array:
        """Return the item IDs for each text's matched windows and any suffix windows of those."""
        pairs = [(text_indices, window_states)]
        while len(window_states):
            suffix_states = self.nearest_window[self.automaton.links[window_states]]
            text_indices = text_indices[suffix_states != ROOT]
            window_states = suffix_states[suffix_states != ROOT]
            pairs.append((text_indices, window_states))
        states_by_text = _distinct_per_group(*np.concatenate(pairs, axis=1), n_texts)
        postings = RaggedArray.from_arrow(self.holders.take(states_by_text.values))
        has_id = to_numpy(self.item_ids.is_valid())[postings.values]
        posting_text_indices = states_by_text.owners()[postings.owners()]
        items_by_text = _distinct_per_group(
            posting_text_indices[has_id], postings.values[has_id], n_texts
        )
        offsets = pa.array(lengths_to_offsets(items_by_text.lengths), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, self.item_ids.take(items_by_text.values)
        )


def _find_nearest_marked_states(links: np.ndarray, is_marked: np.ndarray) -> np.ndarray:
    """Return the first marked state on each state's suffix link chain, or the root if none."""
    targets = np.where(is_marked, np.arange(len(links), dtype=links.dtype), links)
    while not np.array_equal(next_targets := targets[targets], targets):
        targets = next_targets
    return targets


def _distinct_per_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> RaggedArray:
    pairs = np.sort(pd.unique((group_ids.astype(np.int64) << 32) | values))
    return RaggedArray(pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=n_groups))
