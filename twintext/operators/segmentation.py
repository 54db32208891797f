"""Tokenize text, segmenting runs of Han characters into their most probable dictionary words."""

import math
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.functions.arrays import RaggedArray, to_numpy
from twintext.functions.text import HAN, substrings
from twintext.operators.lexicon import Lexicon
from twintext.runtime import materialize

_HAN_RUN = f"[{HAN}]+"
_OTHER_TOKEN = "(?s)[A-Za-z0-9]+|."
_TIE_TOLERANCE = 1e-9


class Segmenter:
    """Lossless tokenizer: concatenating the tokens in order reproduces the input text.

    Outside Han runs, each ASCII alphanumeric sequence is one token, as is every other character.
    ``dictionary`` has the columns ``word`` and ``freq``. Frequencies of duplicate words are summed,
    rows without a word or a positive frequency are ignored, and out-of-vocabulary characters get a
    frequency of 1.
    """

    def __init__(self, dictionary: DataFrame):
        valid_entries = dictionary.filter((F.col("word") != "") & (F.col("freq") > 0))
        freq = F.sum(F.col("freq").cast("double")).alias("freq")
        word_freqs = materialize(valid_entries.groupBy("word").agg(freq))
        self._total = word_freqs.agg(F.sum("freq")).first()[0] or 1.0
        self._lexicon = Lexicon(word_freqs)

    def segment(
        self, df: DataFrame, text_col: str = "text", output_col: str = "tokens"
    ) -> DataFrame:
        """Tokenize ``text_col`` into ``output_col``, given one row per pair.

        Only Han runs are sent to Python workers.
        """
        han_runs = F.regexp_extract_all(text_col, F.lit(_HAN_RUN), 0)
        with_words = self._lexicon.map(
            df,
            source=han_runs,
            candidates=partial(substrings, han_runs),
            prepare=partial(_RunSplitter, total=self._total),
            name="_words",
            data_type="array<array<string>>",
        )

        def merge_tokens(non_han_text: Column, han_words: Column) -> Column:
            return F.concat(
                F.regexp_extract_all(non_han_text, F.lit(_OTHER_TOKEN), 0), han_words
            )

        words_by_run = F.array_append("_words", F.array().cast("array<string>"))
        tokens = F.flatten(
            F.zip_with(F.split(text_col, _HAN_RUN), words_by_run, merge_tokens)
        )
        return with_words.withColumn(output_col, tokens).drop("_words")


class _RunSplitter:
    def __init__(self, entries: pa.Table, total: float):
        words = entries["word"].to_pylist()
        freqs = entries["freq"].to_pylist()
        self._unlisted = -math.log(total)
        # Store word prefixes with zero probability, so a lookup miss means no longer word matches.
        self._log_p = {
            word[:end]: -math.inf for word in words for end in range(2, len(word))
        }
        self._log_p.update(
            zip(words, (math.log(freq / total) for freq in freqs), strict=True)
        )

    def __call__(self, runs: pa.Array) -> pa.Array:
        """Split each row's runs into words, segmenting each distinct run once per batch."""
        encoded = pc.list_flatten(runs).dictionary_encode()
        splits = map(self._split_run, encoded.dictionary.to_pylist())
        words = pa.array(splits, pa.list_(pa.string()))
        return RaggedArray(
            words.take(encoded.indices), to_numpy(pc.list_value_length(runs))
        ).to_arrow()

    def _split_run(self, run: str) -> list[str]:
        """Segment a run by right-to-left dynamic programming; ties prefer the longer word."""
        best_log_p = [0.0] * (len(run) + 1)
        word_end = list(range(1, len(run) + 1))
        for start in reversed(range(len(run))):
            best_log_p[start] = (
                self._log_p.get(run[start], self._unlisted) + best_log_p[start + 1]
            )
            for end in range(start + 2, len(run) + 1):
                log_p = self._log_p.get(run[start:end])
                if log_p is None:
                    break
                if log_p + best_log_p[end] >= best_log_p[start] - _TIE_TOLERANCE:
                    best_log_p[start], word_end[start] = (
                        max(best_log_p[start], log_p + best_log_p[end]),
                        end,
                    )
        words, start = [], 0
        while start < len(run):
            words.append(run[start : word_end[start]])
            start = word_end[start]
        return words
