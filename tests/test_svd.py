"""Tests for non-default TF-IDF settings, with helpers to compare truncated and dense SVD."""

from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, make_corpus
from twintext.operators.tfidf import TermMatrix


@pytest.fixture(scope="module")
def true_values(tables):
    return brute_force.singular_values(
        brute_force.tfidf_rows(list(tables.texts.values()))
    )[:100]


def assert_close_to_spectrum(actual, expected):
    np.testing.assert_allclose(actual[:10], expected[:10], rtol=0.01)
    np.testing.assert_allclose(actual, expected, rtol=0.1)


def assert_features_determined_by_tokens(rows, tables):
    features_by_tokens = defaultdict(list)
    for key, text in tables.texts.items():
        features_by_tokens[tuple(brute_force.words(text))].append(rows[key]["features"])
    assert (
        max(np.ptp(features, axis=0).max() for features in features_by_tokens.values())
        < 1e-9
    )
    assert not np.any(features_by_tokens[()])


def collect_sorted_features(df):
    return np.array(
        [row.features for row in sorted(df.collect(), key=lambda row: row.pair_id)]
    )


def test_tfidf_weights_with_custom_ngram_range(spark):
    texts = ["aa bb aa bb cc", "aa bb", "aa"]
    weights_df = TermMatrix(
        make_corpus(spark, [(text, "", 0) for text in texts]), (2, 3)
    ).weights()
    rows = brute_force.tfidf_rows(texts, ngram_range=(2, 3))
    expected = [
        ("train", pair_id, *entry)
        for pair_id, row in enumerate(rows)
        for entry in row.items()
    ]
    assert_same_rows(weights_df, expected)
