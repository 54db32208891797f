"""Queries for word segmentation, vocabularies and token id sequences for the neural models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.operators.corpus import PAIR_KEY, TEST, TRAIN
from twintext.operators.sketches import length_quantiles
from twintext.operators.subwords import SubwordTokenizer
from twintext.operators.vocabulary import (
    UNKNOWN_ID,
    coverage_report,
    encode_tokens,
    rank_tokens,
    truncation_report,
    with_reserved_tokens,
)
from twintext.queries.inputs import (
    read_corpus,
    read_segmented,
    read_segmenter,
    read_split,
    read_tokenized,
)
from twintext.settings import BertSettings, LstmSettings
from twintext.sources.tables import read_table


def _read_segmented_splits(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    segmenter = read_segmenter(spark, data_dir)
    return [
        segmenter.segment(read_split(spark, data_dir, split)) for split in (TRAIN, TEST)
    ]


def _read_subword_tokenizer(spark: SparkSession, data_dir: str) -> SubwordTokenizer:
    return SubwordTokenizer(read_table(spark, data_dir, "subword_vocab"))


def segment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each pair's text, segmenting runs of Han characters into dictionary words."""
    return read_segmented(spark, data_dir).select(*PAIR_KEY, "tokens")


def ranked_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token ids and counts, ranked as padding, unknown, then by descending frequency."""
    return with_reserved_tokens(rank_tokens(read_segmented(spark, data_dir)))


def padded_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each pair as LSTM input, padded or truncated to 50 token ids."""
    tokenized = read_tokenized(spark, data_dir)
    return encode_tokens(tokenized.rows, tokenized.vocabulary, LstmSettings().max_len)


def token_ids_with_unknowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode test pairs with the training vocabulary and count out-of-vocabulary tokens."""
    train_df, test_df = _read_segmented_splits(spark, data_dir)
    encoded_df = encode_tokens(test_df, rank_tokens(train_df), LstmSettings().max_len)
    n_unknown = F.size(F.filter("input_ids", lambda token_id: token_id == UNKNOWN_ID))
    return encoded_df.select("pair_id", "input_ids", n_unknown.alias("n_unknown"))


def subword_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each pair as transformer input: 128 subword ids and an attention mask."""
    tokenizer = _read_subword_tokenizer(spark, data_dir)
    encoded_df = tokenizer.encode(read_corpus(spark, data_dir), BertSettings().max_len)
    return encoded_df.select(*PAIR_KEY, "input_ids", "attention_mask", "n_pieces")


def max_len_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncation and padding for each tokenizer at four maximum sequence lengths."""

    def build_report(tokenizer_name: str, df: DataFrame, length: Column) -> DataFrame:
        stats_df = truncation_report(df, length, max_lens=(32, 50, 64, 128))
        return stats_df.select(F.lit(tokenizer_name).alias("tokenizer"), "*")

    subwords_df = _read_subword_tokenizer(spark, data_dir).pieces(
        read_corpus(spark, data_dir)
    )
    segment_report_df = build_report(
        "segment", read_segmented(spark, data_dir), F.size("tokens")
    )
    # The start and end tokens count towards the transformer's sequence length.
    return segment_report_df.unionByName(
        build_report("subword", subwords_df, F.size("pieces") + 2)
    )


def min_count_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training vocabulary size and test coverage at four minimum token counts."""
    return coverage_report(
        *_read_segmented_splits(spark, data_dir), min_counts=(1, 2, 5, 10)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper token count quantiles per split, to help choose ``max_len``."""
    return length_quantiles(read_segmented(spark, data_dir), percents=(50, 90, 95, 99))
