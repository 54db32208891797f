"""Score documents with a hidden Markov language model trained on the corpus.

The states emit *symbols*: one per common word, and one per suffix-based class of the remaining
words. Within a class, a word's probability depends on its count. This keeps the model sent to tasks
at a fixed size, while the full vocabulary stays in a distributed table.

Texts are grouped into dictionary-encoded shards. Only the shard dictionaries are joined with the
vocabulary, so each word is shuffled once per shard rather than once per occurrence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.functions.arrays import RaggedArray, to_numpy
from twintext.llm.columns import encode_utf8
from twintext.llm.hmm import SYMBOL, HiddenMarkovModel
from twintext.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    from_buffers,
    lengths_to_offsets,
    iter_text_chunks,
)
from twintext.operators.joins import lookup_join
from twintext.runtime import create_local_dataframe, materialize, store

SHARD_BYTES = 24 << 20

# Symbol for out-of-vocabulary words.
_UNKNOWN_SYMBOL = 0
_SUFFIX_BYTES = 3
_SHARD_SCHEMA = (
    "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, tokens binary, "
    "words array<binary>, counts array<bigint>"
)
_SEQUENCE_SCHEMA = (
    "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, log_counts double, "
    "log_masses double, symbols binary"
)


@dataclass(frozen=True)
class ModelSettings:
    """Model size and number of Baum-Welch training passes."""

    n_states: int = 8
    n_common_words: int = 8191
    n_word_classes: int = 2048
    n_passes: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.n_symbols > np.iinfo(SYMBOL).max:
            raise ValueError("too many common words and classes")

    @property
    def n_symbols(self) -> int:
        return 1 + self.n_word_classes + self.n_common_words


@dataclass(frozen=True)
class Vocabulary:
    """The training vocabulary, stored as a ``table`` of ``word``, ``count`` and ``symbol``.

    ``n_words`` and ``n_tokens`` hold the distinct word count and total token count per symbol.
    """

    table: DataFrame
    n_words: np.ndarray
    n_tokens: np.ndarray

    @classmethod
    def of(cls, shards: DataFrame, settings: ModelSettings) -> Self:
        entries = shards.select(F.inline(F.arrays_zip("words", "counts"))).filter(
            "counts > 0"
        )
        aggregations = F.sum("counts").alias("count"), F.count("*").alias("n_shards")
        word_counts = store(
            entries.groupBy(F.col("words").alias("word")).agg(*aggregations),
            "vocabulary",
        )
        top_words = _get_top_words(word_counts, settings.n_common_words)
        symbol_rows = enumerate(top_words, 1 + settings.n_word_classes)
        common_words = create_local_dataframe(
            shards.sparkSession, symbol_rows, "symbol int, word binary"
        )
        suffix_hash = F.hash(F.substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES))
        symbol = F.coalesce(
            "symbol", 1 + F.pmod(suffix_hash, F.lit(settings.n_word_classes))
        )
        table = word_counts.join(F.broadcast(common_words), "word", "left").withColumn(
            "symbol", symbol
        )

        by_symbol = table.groupBy("symbol").agg(F.count("*"), F.sum("count")).toArrow()
        totals = np.zeros((2, settings.n_symbols), np.int64)
        totals[:, to_numpy(by_symbol[0])] = to_numpy(by_symbol[1]), to_numpy(
            by_symbol[2]
        )
        return cls(table, *totals)

    @property
    def prior(self) -> np.ndarray:
        """Smoothing pseudocounts per symbol: one for each word, and one for the unknown symbol."""
        return self.n_words + (np.arange(len(self.n_words)) == _UNKNOWN_SYMBOL)

    def sequences(self, shards: DataFrame) -> DataFrame:
        """Return one row per document with its ``symbols`` and the count-based terms of its score."""
        entries = shards.select("shard", F.posexplode("words").alias("place", "word"))
        known_words = lookup_join(entries, self.table, ["word"], frequency="n_shards")
        log_masses = np.log10(np.maximum(self.n_tokens + self.prior, 1))
        # Re-alias the columns to avoid ambiguity, since both sides derive from the same table.
        texts = shards.toDF(*shards.columns).drop("words", "counts").groupBy("shard")
        cogrouped = texts.cogroup(
            known_words.select("shard", "place", "count", "symbol").groupBy("shard")
        )
        return cogrouped.applyInArrow(
            lambda shard, words: _to_sequences(shard, words, log_masses),
            _SEQUENCE_SCHEMA,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and a hidden Markov model over its symbols.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Null
    or empty text yields only that token. Every row is counted and scored, including duplicates and
    rows with a null id. With no training rows, all tokens are unknown and all scores are 0.
    """

    vocabulary: Vocabulary
    chain: HiddenMarkovModel

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        is_training: Column,
        settings: ModelSettings = ModelSettings(),
        shard_bytes: int = SHARD_BYTES,
    ) -> tuple[Self, DataFrame]:
        """Fit on rows where ``is_training`` is true and score all rows, reading the input once."""
        shards = _encode_shards(docs, is_training, shard_bytes)
        vocabulary = Vocabulary.of(shards, settings)
        sequences = store(vocabulary.sequences(shards), "symbol-sequences")
        frequencies = vocabulary.n_tokens + vocabulary.prior
        hmm = HiddenMarkovModel.first_guess(
            frequencies, settings.n_states, settings.seed
        )
        for _ in range(settings.n_passes):
            hmm = hmm.reestimated(sequences.filter("training"), vocabulary.prior)
        model = cls(vocabulary, hmm)
        return model, model._scores(sequences)

    def score(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary token count),
        ``training`` flag and three metrics.

        ``score`` is the text's log10 probability and ``perplexity`` is its per-token perplexity.
        ``base_score`` is its log10 probability under an add-one smoothed unigram model with a
        single entry for unknown words.
        """
        shards = _encode_shards(docs, F.lit(False), shard_bytes)
        return self._scores(materialize(self.vocabulary.sequences(shards)))

    def _scores(self, sequences: DataFrame) -> DataFrame:
        hmm = self.chain

        @F.arrow_udf("double")
        def log10_likelihood(symbols: pa.Array) -> pa.Array:
            return pa.array(hmm.log10_likelihoods(symbols))

        total_mass = int((self.vocabulary.n_tokens + self.vocabulary.prior).sum())
        log_prob_given_symbols = F.col("log_counts") - F.col("log_masses")
        return sequences.select(
            "doc_id",
            "training",
            "n_tokens",
            "n_known",
            (F.col("log_counts") - F.col("n_tokens") * math.log10(total_mass)).alias(
                "base_score"
            ),
            (log10_likelihood("symbols") + log_prob_given_symbols).alias("score"),
        ).withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))


def _get_top_words(word_counts: DataFrame, k: int) -> list[bytes]:
    """Return the ``k`` most frequent words.

    A histogram filters out rare words first; otherwise every partition would send ``k`` rows.
    """
    log_bucket = F.floor(F.log2("count"))
    histogram = dict(word_counts.groupBy(log_bucket).count().collect())
    cutoffs = (
        cutoff
        for cutoff in histogram
        if sum(histogram[bucket] for bucket in histogram if bucket >= cutoff) >= k
    )
    candidates = word_counts.filter(log_bucket >= max(cutoffs, default=0))
    return [row.word for row in candidates.orderBy(F.desc("count"), "word").take(k)]


def _encode_shards(docs: DataFrame, is_training: Column, shard_bytes: int) -> DataFrame:
    """Store one row per ``shard``, with tokens encoded as indices into the shard's dictionary."""

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes = max(1, batch["text"].nbytes)
            chunk_bytes = math.ceil(n_bytes / math.ceil(n_bytes / shard_bytes))
            for rows in iter_text_chunks(batch["text"], chunk_bytes):
                yield _to_shard(batch[rows])

    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        is_training.eqNullSafe(True).alias("training"),
        encode_utf8("text").alias("text"),
    )
    shards = rows.mapInArrow(to_shards, _SHARD_SCHEMA)
    return store(
        shards.withColumn("shard", F.monotonically_increasing_id()), "token-shards"
    )


def _to_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    chunks = (
        TokenizedTexts.of(docs["text"][rows], WHITESPACE_TABLE)
        for rows in iter_text_chunks(docs["text"])
    )
    word_arrays, counts = zip(
        *((chunk.to_arrow(), chunk.counts) for chunk in chunks), strict=True
    )
    # The end-of-text token is represented by the empty word and is the last dictionary entry.
    end_token = pa.array([b" "], pa.large_binary())
    encoded = (
        pa.chunked_array([*word_arrays, end_token]).dictionary_encode().combine_chunks()
    )
    words = pc.binary_slice(encoded.dictionary, 0, -1).cast(pa.binary())
    n_words = np.concatenate(counts)
    tokens = np.insert(
        to_numpy(encoded.indices)[:-1], np.cumsum(n_words), len(words) - 1
    )
    training_mask = np.repeat(to_numpy(docs["training"]), n_words + 1)

    def to_single_row(values: pa.Array | np.ndarray) -> pa.Array:
        return RaggedArray(values, [len(values)]).to_arrow()

    return pa.record_batch(
        {
            "doc_ids": to_single_row(docs["doc_id"]),
            "training": to_single_row(docs["training"]),
            "lengths": to_single_row(n_words + 1),
            # Split tokens into byte planes, since the high bytes compress well on their own.
            "tokens": [tokens.view(np.uint8).reshape(-1, 4).T.tobytes()],
            "words": to_single_row(words),
            "counts": to_single_row(
                np.bincount(tokens[training_mask], minlength=len(words))
            ),
        }
    )


def _to_sequences(
    shard: pa.Table, known_words: pa.Table, log_masses: np.ndarray
) -> pa.Table:
    byte_planes = np.frombuffer(shard["tokens"][0].as_buffer(), np.uint8).reshape(4, -1)
    tokens = np.stack(list(byte_planes), axis=1).view(np.int32).ravel()
    counts = np.zeros(tokens.max() + 1, np.int64)
    symbols = np.full(len(counts), _UNKNOWN_SYMBOL, SYMBOL)
    indices = to_numpy(known_words["place"])
    counts[indices], symbols[indices] = to_numpy(known_words["count"]), to_numpy(
        known_words["symbol"]
    )
    lengths = to_numpy(shard["lengths"][0].values)
    offsets = lengths_to_offsets(lengths)

    def sum_per_document(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[tokens], offsets[:-1])

    return pa.table(
        {
            "doc_id": shard["doc_ids"][0].values,
            "training": shard["training"][0].values,
            "n_tokens": lengths,
            "n_known": sum_per_document(counts > 0),
            "log_counts": sum_per_document(np.log10(counts + 1)),
            "log_masses": sum_per_document(log_masses[symbols]),
            "symbols": from_buffers(symbols[tokens], offsets * SYMBOL.itemsize).cast(
                pa.binary()
            ),
        }
    )
