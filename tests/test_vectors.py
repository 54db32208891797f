"""Tests for word vectors, pooling, nearest neighbours and the saved transformer."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, runs, make_table
from twintext.operators.neighbours import approximate_nearest_tokens, nearest_tokens
from twintext.queries import streams
from twintext.runtime import create_local_dataframe
from twintext.sources.tables import read_table


@pytest.fixture(scope="module")
def word_vectors(tables):
    return {
        row["token"]: np.array(row["vector"]) for row in tables.rows("word_vectors")
    }


@pytest.fixture(scope="module")
def true_neighbours(word_vectors):
    return brute_force_neighbours(word_vectors, 10)


def brute_force_neighbours(word_vectors, k):
    tokens = sorted(token for token, vector in word_vectors.items() if np.any(vector))
    unit_vectors = np.array(
        [word_vectors[token] / np.linalg.norm(word_vectors[token]) for token in tokens]
    )
    rows = []
    for i, token in enumerate(tokens):
        cosines = unit_vectors @ unit_vectors[i]
        nearest = [
            j for j in np.argsort(-cosines.round(9), kind="stable")[: k + 1] if j != i
        ]
        rows += [
            (token, rank, tokens[j], cosines[j])
            for rank, j in enumerate(nearest[:k], 1)
        ]
    return rows


def make_sentences(spark, token_lists):
    rows = [("train", pair_id, tokens) for pair_id, tokens in enumerate(token_lists)]
    return create_local_dataframe(
        spark, rows, "split string, pair_id bigint, tokens array<string>"
    )


def mean_vector(tokens, word_vectors):
    vectors = [word_vectors[token] for token in tokens if token in word_vectors]
    return np.mean(vectors, axis=0) if vectors else np.zeros(100), len(vectors)


def expected_pooling(tables, word_vectors):
    for key, tokens in tables.tokens.items():
        buckets = (
            mean_vector(tokens[i : i + 10], word_vectors) for i in range(0, 50, 10)
        )
        means, counts = zip(*buckets, strict=True)
        yield *key, np.concatenate(means).tolist(), sum(counts)


def test_nearest_neighbours_are_independent_of_tile_size(spark):
    vectors = np.random.default_rng(1).integers(-1, 2, (40, 3)).astype(float)
    embeddings = {f"token {i}": vector for i, vector in enumerate(vectors)}
    df = make_table(
        spark,
        "word_vectors",
        [(token, vector.tolist()) for token, vector in embeddings.items()],
    )
    assert_same_rows(
        nearest_tokens(df, k=4, tile_side=7), brute_force_neighbours(embeddings, 4)
    )
    assert_same_rows(
        nearest_tokens(df, k=50, tile_side=2), brute_force_neighbours(embeddings, 50)
    )


@pytest.mark.parametrize("n_tokens", [1, 3, 1500])
def test_approximate_neighbour_recall_on_unclustered_vectors(spark, n_tokens):
    vectors = np.random.default_rng(0).normal(size=(n_tokens, 100)).astype(np.float32)
    embeddings = {f"token {i}": vector for i, vector in enumerate(vectors)}
    df = make_table(
        spark, "word_vectors", zip(embeddings, vectors.tolist(), strict=True)
    )
    actual = {
        (row.token, row.neighbour)
        for row in approximate_nearest_tokens(df, 10).collect()
    }
    expected = {
        (token, neighbour)
        for token, _, neighbour, _ in brute_force_neighbours(embeddings, 10)
    }
    assert len(actual & expected) >= 0.88 * len(expected)


@runs(streams.stream_pair_scoring)
def test_streaming_scores_match_reference_encoder(answer, tables):
    outputs = tables.encoder_outputs.items()
    assert_same_rows(
        answer, [(key[1], score) for key, (_, score) in outputs if key[0] == "test"]
    )
