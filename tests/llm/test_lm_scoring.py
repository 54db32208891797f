import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_words, words
from twintext.llm import hmm
from twintext.llm.hmm import SYMBOL, HiddenMarkovModel
from twintext.llm.lm_scoring import LanguageModel, ModelSettings
from twintext.llm.queries import language_model_scores


@pytest.mark.parametrize("segment_symbols", [1, 2, 100])
def test_likelihoods_and_counts_match_a_sum_over_all_paths(
    monkeypatch, segment_symbols
):
    monkeypatch.setattr(hmm, "_SEGMENT_SYMBOLS", segment_symbols)
    dirichlet = np.random.default_rng(0).dirichlet
    model = HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3)
    )
    sequences = [[0, 1, 2], [3], [2, 2, 0, 1, 3], [1, 0, 3], [0, 0]]
    likelihoods, counts = [], np.zeros((3, 1 + 3 + 4))
    for symbols in sequences:
        path_probs = {
            path: model.initial[path[0]]
            * math.prod(model.transitions[transition] for transition in pairwise(path))
            * model.emissions[path, symbols].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            columns = [
                0,
                *(1 + state for state in path[1:]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                counts, ([path[0], *path[:-1], *path], columns), prob / likelihoods[-1]
            )
    column = pa.array([np.array(symbols, SYMBOL).tobytes() for symbols in sequences])
    assert np.allclose(model.log10_likelihoods(column), np.log10(likelihoods))
    assert np.allclose(model.expected_counts(column), counts)


def test_report_has_exact_counts_and_outperforms_unigram_baseline(spark, corpus):
    docs = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2,
            [*words(text), ""],
        )
        for doc_id, text in corpus.texts()
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = {
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        ): sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        for doc_id, held_out, tokens in docs
    }
    rows = language_model_scores(spark, corpus.folder).collect()
    assert len(rows) == len(docs)
    assert {row[:5]: row.base_score for row in rows} == pytest.approx(expected)
    assert all(-math.inf < row.score < 0 for row in rows)
    held_out = [row for row in rows if row.held_out and 0 <= row.doc_id < 9000]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.15


def test_scores_are_log_probabilities_independent_of_sharding(
    spark, spark_without_broadcast
):
    texts = [(i, " ".join(generate_words(i, i, 40))) for i in range(30)]
    settings = ModelSettings(n_states=3, n_common_words=5, n_word_classes=4, n_passes=2)
    model, scores = LanguageModel.fit_and_score(
        documents(spark, texts), F.lit(True), settings
    )
    repartitioned = documents(spark_without_broadcast, texts).repartition(4)
    _, sharded_scores = LanguageModel.fit_and_score(
        repartitioned, F.lit(True), settings, shard_bytes=100
    )
    scores_by_id = [
        dict(df.select("doc_id", "score").collect()) for df in (scores, sharded_scores)
    ]
    assert scores_by_id[0] == pytest.approx(scores_by_id[1])

    chain = model.chain
    smoothed_totals = model.vocabulary.n_tokens + model.vocabulary.prior
    emission_probs = {"unseen": chain.emissions[:, 0]} | {
        row.word.decode(): chain.emissions[:, row.symbol]
        * (row["count"] + 1)
        / smoothed_totals[row.symbol]
        for row in model.vocabulary.table.collect()
    }
    assert np.allclose(sum(emission_probs.values()), 1)
    forward = chain.initial
    for token in ("w1", "unseen", "w2", ""):
        forward = (forward * emission_probs[token]) @ chain.transitions
    actual = model.score(documents(spark, [(1, "W1 unseen w2")])).first()
    assert (actual.n_known, actual.score) == (
        3,
        pytest.approx(math.log10(forward.sum())),
    )


def test_no_training_rows(spark):
    docs = documents(spark, [(1, None), (2, "")])
    settings = ModelSettings(n_passes=1)
    _, scores = LanguageModel.fit_and_score(docs, F.lit(False), settings)
    assert [row[2:6] for row in scores.collect()] == [(1, 0, 0, pytest.approx(0))] * 2
