"""Language identification by cross-parsing.

Each text is greedily parsed into the longest phrases that occur in a language's sample. Fewer
phrases mean lower cross entropy; see Ziv and Merhav, "A measure of relative entropy between
individual sequences with application to universal classification" (1993).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintext.llm.columns import encode_utf8
from twintext.llm.suffix_automaton import ROOT, SuffixAutomaton
from twintext.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    text_udf,
    build_translation_table,
)
from twintext.runtime import create_local_dataframe

UNDETERMINED = "und"
SAMPLE_BYTES = 64 << 10
TOTAL_SAMPLE_BYTES = 1 << 20
# Texts are split into blocks of this size for vectorized parsing. Each block starts a new phrase.
BLOCK_BYTES = 256

_LETTERS = build_translation_table(rb"[\x00-\x60\x7B-\x7F]")
_PASSAGE_BYTES = 128
_OVERSAMPLING = 1.5
_HASH_RANGE = 1 << 53
_BLOCKS_PER_BATCH = 8192
_PADDING = 0
_COLUMNS_PER_CELL = 32
# Bits to encode a phrase's length or an unseen byte, in addition to its offset in the sample.
_PHRASE_OVERHEAD_BITS = 8
# Adjacent bytes are strongly correlated, so cap the effective text length used in the score.
_EVIDENCE_BYTES = 8


@dataclass(frozen=True)
class _TransitionTable:
    """Bitmap-encoded transitions. Most states have one edge, so a dense table would waste space.

    Each distinct sample byte has a column, and a state is the offset of its first entry in ``cells``.
    A cell's low 32 bits flag the columns that have an edge, and its high 32 bits count the edges in
    all preceding cells. Adding a popcount to that gives an edge's 1-based index into ``targets``.
    """

    cells: np.ndarray
    targets: np.ndarray
    # Lookup tables by byte value: the cell index within a state, the shift that moves the byte's
    # flag to the sign bit, and the state after starting a new phrase with that byte.
    cell_nos: np.ndarray
    shifts: np.ndarray
    restarts: np.ndarray

    @classmethod
    def of(cls, automaton: SuffixAutomaton) -> Self:
        order = np.lexsort((automaton.edges[:, 1], automaton.edges[:, 0]))
        sources, symbols, targets = automaton.edges[order].T.astype(np.int64)
        alphabet = np.unique(symbols)
        # Unseen bytes share an extra column and lead to a dead state. Neither has edges.
        columns = np.full(256, len(alphabet))
        columns[alphabet] = np.arange(len(alphabet))
        cell_indices, bit_indices = np.divmod(columns, _COLUMNS_PER_CELL)
        stride = cell_indices.max() + 1
        dead_state = len(automaton.lengths)

        bitmaps = np.zeros((dead_state + 1) * stride, np.int64)
        np.add.at(
            bitmaps, sources * stride + cell_indices[symbols], 1 << bit_indices[symbols]
        )
        cells = (
            lengths_to_offsets(np.bitwise_count(bitmaps))[:-1] << _COLUMNS_PER_CELL
        ) | bitmaps
        restart_states = np.full(256, dead_state)
        restart_states[symbols[sources == ROOT]] = targets[sources == ROOT]
        return cls(
            cells,
            np.append(dead_state, targets) * stride,
            cell_indices,
            63 - bit_indices,
            restart_states * stride,
        )

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one byte per state; return the next states and a mask of extended phrases."""
        cells = self.cells.take(states + self.cell_nos.take(symbols))
        shifted_bitmaps = cells << self.shifts.take(symbols)
        edge_indices = (cells >> _COLUMNS_PER_CELL) + np.bitwise_count(
            shifted_bitmaps.view(np.uint64)
        )
        has_edge = shifted_bitmaps < 0
        return (
            np.where(
                has_edge, self.targets.take(edge_indices), self.restarts.take(symbols)
            ),
            has_edge,
        )


@dataclass(frozen=True)
class _PhraseParser:
    """A greedy parser that counts phrases in text blocks against one language's sample."""

    automaton: SuffixAutomaton

    @property
    def bits_per_phrase(self) -> float:
        """Encoding cost per phrase. Larger samples give longer matches but need more offset bits."""
        return math.log2(1 + len(self.automaton.prefix_states)) + _PHRASE_OVERHEAD_BITS

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each block, stored as a column of padded bytes."""
        states = np.full(blocks.shape[1], self._moves.restarts[_PADDING])
        phrase_counts = np.count_nonzero(blocks != _PADDING, axis=0).astype(np.int16)
        for symbols in blocks:
            states, extends_phrase = self._moves.advance(
                states, symbols.astype(np.intp)
            )
            phrase_counts -= extends_phrase
        return phrase_counts

    @cached_property
    def _moves(self) -> _TransitionTable:
        return _TransitionTable.of(self.automaton)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one normalised text sample per language (letters only, A-Z lower-cased)."""

    samples: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_bytes: int = SAMPLE_BYTES,
        total_sample_bytes: int = TOTAL_SAMPLE_BYTES,
    ) -> Self:
        """Fit on rows with a non-null ``lang`` and at least one letter in ``text``.

        Samples are limited to ``sample_bytes`` per language and ``total_sample_bytes`` overall.
        Each sample consists of the distinct passages with the lowest hashes, taken from anywhere
        in the texts, so it is independent of duplicates, IDs and row order.
        """
        labelled_docs = docs.filter(F.col("lang").isNotNull() & _has_letter("text"))
        start = F.explode(F.sequence(F.lit(1), F.length("data"), F.lit(_PASSAGE_BYTES)))
        passages = (
            labelled_docs.select("lang", encode_utf8("text").alias("data"))
            .select("*", start.alias("start"))
            .select(
                "lang",
                F.substring("data", F.col("start"), _PASSAGE_BYTES).alias("passage"),
            )
            .withColumn(
                "draw", F.pmod(F.xxhash64("passage"), F.lit(_HASH_RANGE)) / _HASH_RANGE
            )
        )
        max_passages = total_sample_bytes // _PASSAGE_BYTES
        passage_counts = passages.groupBy("lang").agg(F.approx_count_distinct("draw"))
        count_rows = passage_counts.take(max_passages + 1)
        if len(count_rows) > max_passages:
            raise ValueError(
                "total_sample_bytes is too small to give every language a passage"
            )
        quota = max(
            1,
            min(
                sample_bytes // _PASSAGE_BYTES, max_passages // max(1, len(count_rows))
            ),
        )
        count_lookup = create_local_dataframe(
            docs.sparkSession, count_rows, "lang string, n_passages bigint"
        )
        sample_window = Window.partitionBy("lang").orderBy("draw", "passage")
        sampled_passages = (
            passages.join(F.broadcast(count_lookup), "lang")
            .filter(F.col("draw") * F.col("n_passages") <= _OVERSAMPLING * quota + 16)
            .distinct()
            .withColumn("place", F.row_number().over(sample_window))
            .filter(F.col("place") <= quota)
            .groupBy("lang")
            .agg(F.sort_array(F.collect_list("passage")))
        )
        return cls(
            {
                lang: TokenizedTexts.of(
                    pa.array(texts, pa.binary()), _LETTERS
                ).data.tobytes()
                for lang, texts in sorted(sampled_passages.collect())
            }
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred``, ``score`` and ``bits_per_byte``, using only ``text``.

        Predict the language with the lowest cross entropy over the full text, breaking ties
        alphabetically. The score is its likelihood normalised over all languages, from 0 to 1. Null
        texts and texts without letters get ``und`` with score 0, as do all texts if the model has
        no samples. Every row gets a result, including duplicates and rows without an ID.
        """
        fields = {
            name: F.col("score")[name]
            for name in ("score", "lang_pred", "bits_per_byte")
        }
        return docs.withColumn("score", self._verdict()).withColumns(fields)

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to documents whose language is identified with a score of at least ``min_score``."""
        prediction = self._verdict()
        return docs.filter(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )

    def _verdict(self) -> Column:
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            F.lit(None).cast("double").alias("bits_per_byte"),
        )
        if not self.samples:
            return undetermined
        parsers = {
            lang: _PhraseParser(SuffixAutomaton.of([text]))
            for lang, text in self.samples.items()
        }
        identify_udf = text_udf(
            lambda texts: _identify_languages(texts, parsers),
            "lang_pred string, score double, bits_per_byte double",
        )
        return F.when(_has_letter("text"), identify_udf(encode_utf8("text"))).otherwise(
            undetermined
        )


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _identify_languages(texts: pa.Array, parsers: dict[str, _PhraseParser]) -> pa.Array:
    words = TokenizedTexts.of(texts, _LETTERS)
    text_offsets = words.offsets[lengths_to_offsets(words.counts)]
    text_lengths = np.maximum(np.diff(text_offsets), 1)
    n_blocks = -(-text_lengths // BLOCK_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), n_blocks)
    block_starts = text_offsets[text_indices] + BLOCK_BYTES * concat_ranges(
        np.zeros_like(n_blocks), n_blocks
    )
    byte_windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(words.data, (0, BLOCK_BYTES)), BLOCK_BYTES
    )
    bits = np.zeros((len(parsers), len(texts)))
    for batch in np.array_split(
        np.arange(len(block_starts)), math.ceil(len(block_starts) / _BLOCKS_PER_BATCH)
    ):
        blocks = byte_windows[block_starts[batch]].T.copy()
        remaining_bytes = text_offsets[text_indices[batch] + 1] - block_starts[batch]
        blocks[np.arange(BLOCK_BYTES)[:, None] >= remaining_bytes] = _PADDING
        for lang_bits, parser in zip(bits, parsers.values(), strict=True):
            phrase_counts = np.bincount(
                text_indices[batch], parser.count_phrases(blocks), len(texts)
            )
            lang_bits += phrase_counts * parser.bits_per_phrase
    entropies = bits / text_lengths
    min_entropy = entropies.min(axis=0)
    likelihood_ratios = np.exp2(
        (min_entropy - entropies) * np.minimum(text_lengths, _EVIDENCE_BYTES)
    )
    fields = {
        "lang_pred": pa.array(list(parsers)).take(entropies.argmin(axis=0)),
        "score": 1 / likelihood_ratios.sum(axis=0),
        "bits_per_byte": min_entropy,
    }
    return pa.record_batch(fields).to_struct_array()
