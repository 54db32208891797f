"""Tests for segmentation, vocabularies and token ID sequences."""

from collections import Counter

import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, make_corpus, runs, make_table
from twintext.operators.segmentation import Segmenter
from twintext.operators.vocabulary import encode_tokens, rank_tokens
from twintext.queries import tokens
from twintext.runtime import create_local_dataframe


def pad_ids(ids, length):
    return (ids + [0] * length)[:length]


def get_split_tokens(tables, split):
    return {
        pair_id: pair_tokens
        for (pair_split, pair_id), pair_tokens in tables.tokens.items()
        if pair_split == split
    }


def expected_encodings(tables):
    return [
        (*key, pad_ids(ids, 128), pad_ids([1] * len(ids), 128), len(tables.pieces[key]))
        for key, ids in tables.encoder_ids.items()
    ]


@runs(tokens.segment_tokens)
def test_segmentation_finds_most_probable_words(answer, tables):
    assert_same_rows(
        answer, [(*key, pair_tokens) for key, pair_tokens in tables.tokens.items()]
    )
    assert all(
        "".join(pair_tokens) == tables.texts[key]
        for key, pair_tokens in tables.tokens.items()
    )


@runs(tokens.ranked_vocabulary)
def test_vocabulary_is_ranked_by_frequency(answer, tables):
    counts = Counter(
        token for pair_tokens in tables.tokens.values() for token in pair_tokens
    )
    token_to_id = brute_force.build_token_id_map(tables.tokens.values()) | {
        "<PAD>": 0,
        "<UNK>": 1,
    }
    assert_same_rows(
        answer,
        [(token, token_id, counts[token]) for token, token_id in token_to_id.items()],
    )


@runs(tokens.padded_token_ids)
def test_token_ids_are_padded_or_truncated_to_length_50(answer, tables):
    token_to_id = brute_force.build_token_id_map(tables.tokens.values())
    expected = [
        (
            *key,
            pad_ids([token_to_id[token] for token in pair_tokens], 50),
            len(pair_tokens),
        )
        for key, pair_tokens in tables.tokens.items()
    ]
    assert_same_rows(answer, expected)


@runs(tokens.token_ids_with_unknowns)
def test_out_of_vocabulary_tokens_map_to_unk(answer, tables):
    token_to_id = brute_force.build_token_id_map(
        get_split_tokens(tables, "train").values()
    )
    encoded = {
        pair_id: pad_ids([token_to_id.get(token, 1) for token in pair_tokens], 50)
        for pair_id, pair_tokens in get_split_tokens(tables, "test").items()
    }
    assert_same_rows(
        answer, [(pair_id, ids, ids.count(1)) for pair_id, ids in encoded.items()]
    )


@runs(tokens.subword_encoding)
def test_subword_encoding_uses_longest_match(answer, tables):
    assert_same_rows(answer, expected_encodings(tables))


@runs(tokens.max_len_truncation)
def test_truncation_report(answer, tables):
    lengths_by_tokenizer = {
        "segment": [len(pair_tokens) for pair_tokens in tables.tokens.values()],
        "subword": [len(subwords) + 2 for subwords in tables.pieces.values()],
    }
    expected = [
        (
            tokenizer,
            max_len,
            len(lengths),
            sum(length > max_len for length in lengths),
            sum(length - max_len for length in lengths if length > max_len),
            sum(max_len - length for length in lengths if length < max_len),
        )
        for tokenizer, lengths in lengths_by_tokenizer.items()
        for max_len in (32, 50, 64, 128)
    ]
    assert_same_rows(answer, expected)


@runs(tokens.min_count_coverage)
def test_coverage_report(answer, tables):
    counts = Counter(
        token
        for pair_tokens in get_split_tokens(tables, "train").values()
        for token in pair_tokens
    )
    test_tokens = get_split_tokens(tables, "test").values()
    expected = []
    for min_count in (1, 2, 5, 10):
        vocab_size = 2 + sum(count >= min_count for count in counts.values())
        oov_counts = [
            sum(counts[token] < min_count for token in pair_tokens)
            for pair_tokens in test_tokens
        ]
        expected.append(
            (
                min_count,
                vocab_size,
                sum(map(len, test_tokens)),
                sum(oov_counts),
                sum(map(bool, oov_counts)),
            )
        )
    assert_same_rows(answer, expected)


@runs(tokens.approx_length_quantiles)
def test_length_quantile_rank_error_is_within_half_percent(answer, tables):
    assert len(answer) == 8
    for row in answer.to_pylist():
        lengths = [
            len(pair_tokens)
            for pair_tokens in get_split_tokens(tables, row["split"]).values()
        ]
        assert row["n_pairs"] == len(lengths) and row["n_tokens"] in lengths
        assert (
            100 * sum(length <= row["n_tokens"] for length in lengths) / len(lengths)
            >= row["percent"] - 0.5
        )
        assert (
            100 * sum(length < row["n_tokens"] for length in lengths) / len(lengths)
            <= row["percent"] + 0.5
        )


def test_segmentation_is_unchanged_without_broadcast(spark_without_broadcast, tables):
    tokens_df = tokens.segment_tokens(spark_without_broadcast, tables.folder)
    assert_same_rows(
        tokens_df, [(*key, expected) for key, expected in tables.tokens.items()]
    )


def test_subword_encoding_is_unchanged_without_broadcast(
    spark_without_broadcast, tables
):
    encoded_df = tokens.subword_encoding(spark_without_broadcast, tables.folder)
    assert_same_rows(encoded_df, expected_encodings(tables))


@pytest.mark.parametrize(
    ("dictionary", "expected"),
    [
        ([], ["甲", "乙", "丙"]),
        ([("甲乙", 5), ("乙丙", 5)], ["甲乙", "丙"]),
        ([("甲乙", 5), ("乙丙", 3), ("乙丙", 3)], ["甲", "乙丙"]),
    ],
)
def test_segmenter_prefers_longer_word_on_ties_and_sums_duplicate_entries(
    spark, dictionary, expected
):
    segmenter = Segmenter(make_table(spark, "segment_words", dictionary))
    actual = (
        segmenter.segment(make_corpus(spark, [("甲乙丙", "Ab1é", 1)])).first().tokens
    )
    assert actual == [*expected, " ", "Ab1", "é"]


def test_encode_tokens_with_left_padding_and_min_count(spark):
    rows = [("train", 1, list("bbac")), ("train", 2, list("abbbbbb")), ("test", 1, [])]
    rows = create_local_dataframe(
        spark, rows, "split string, pair_id bigint, tokens array<string>"
    )
    encoded_df = encode_tokens(
        rows, rank_tokens(rows, min_count=2), max_len=5, pad_front=True
    )
    assert_same_rows(
        encoded_df,
        [
            ("train", 1, [0, 2, 2, 3, 1], 4),
            ("train", 2, [3, 2, 2, 2, 2], 7),
            ("test", 1, [0] * 5, 0),
        ],
    )
