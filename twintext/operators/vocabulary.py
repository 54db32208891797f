"""Token vocabulary and ID encoding for the sequence model, with reports for sizing both.

Input DataFrames have one row per pair with a ``tokens`` array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.functions.text import pad_ids
from twintext.operators.corpus import BY_PAIR, PAIR_KEY
from twintext.operators.joins import lookup_join
from twintext.operators.ordering import number_rows
from twintext.runtime import create_local_dataframe, materialize

# Each reserved token's ID is its index in this tuple.
RESERVED_TOKENS = ("<PAD>", "<UNK>")
UNKNOWN_ID = RESERVED_TOKENS.index("<UNK>")


def _explode_tokens(tokens_df: DataFrame) -> DataFrame:
    """Return one row per token occurrence.

    Uses ``explode_outer`` because ``explode`` adds an empty-array filter that tokenizes every text
    a second time.
    """
    return tokens_df.select(*PAIR_KEY, F.explode_outer("tokens").alias("token")).dropna(
        subset="token"
    )


def count_tokens(tokens_df: DataFrame) -> DataFrame:
    """Count the occurrences of each ``token`` as ``freq``."""
    return _explode_tokens(tokens_df).groupBy("token").agg(F.count("*").alias("freq"))


def rank_tokens(tokens_df: DataFrame, min_count: int = 1) -> DataFrame:
    """Assign ``token_id`` by descending ``freq``, then token, starting after the reserved IDs."""
    counts = count_tokens(tokens_df).filter(F.col("freq") >= min_count)
    ranked = number_rows(
        counts, [F.desc("freq"), "token"], "token_id", start=len(RESERVED_TOKENS)
    )
    return ranked.select("token", "token_id", "freq")


def with_reserved_tokens(vocabulary: DataFrame) -> DataFrame:
    """Add the padding and unknown tokens to the vocabulary."""
    rows = [(token, token_id, 0) for token_id, token in enumerate(RESERVED_TOKENS)]
    schema = "token string, token_id bigint, freq bigint"
    return create_local_dataframe(vocabulary.sparkSession, rows, schema).unionByName(
        vocabulary
    )


def encode_tokens(
    tokens_df: DataFrame, vocabulary: DataFrame, max_len: int, pad_front: bool = False
) -> DataFrame:
    """Encode each pair as ``input_ids``, padded or truncated to ``max_len``.

    ``n_tokens`` is the token count before truncation.
    """
    truncated_tokens = F.posexplode_outer(F.slice("tokens", 1, max_len)).alias(
        "position", "token"
    )
    occurrences = tokens_df.withColumn("n_tokens", F.size("tokens")).select(
        *BY_PAIR, "n_tokens", truncated_tokens
    )
    entry = F.struct("position", F.coalesce("token_id", F.lit(UNKNOWN_ID)).alias("id"))
    ids = F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), entry)))[
        "id"
    ]
    return (
        lookup_join(
            occurrences, vocabulary.select("token", "token_id"), ["token"], "left"
        )
        .groupBy(*BY_PAIR, "n_tokens")
        .agg(ids.alias("ids"))
        .select(
            *PAIR_KEY,
            pad_ids(F.col("ids"), max_len, pad_front).alias("input_ids"),
            "n_tokens"
        )
    )


def _total(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def truncation_report(
    pairs_df: DataFrame, length: Column, max_lens: Sequence[int]
) -> DataFrame:
    """Count the truncated pairs, dropped tokens and padding tokens for each ``max_len``."""
    lengths, length = pairs_df.select(length.alias("length")), F.col("length")
    reports = [
        F.struct(
            F.lit(max_len).alias("max_len"),
            F.count("*").alias("n_pairs"),
            F.count_if(length > max_len).alias("n_cut"),
            _total(F.greatest(length - max_len, F.lit(0))).alias("n_lost"),
            _total(F.greatest(max_len - length, F.lit(0))).alias("n_padding"),
        )
        for max_len in max_lens
    ]
    return lengths.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))


def coverage_report(
    train_df: DataFrame, test_df: DataFrame, min_counts: Sequence[int]
) -> DataFrame:
    """Report the training vocabulary size and test out-of-vocabulary counts per ``min_count``."""
    counts = materialize(count_tokens(train_df))
    vocab_sizes = counts.agg(
        *(F.count_if(F.col("freq") >= min_count) for min_count in min_counts)
    ).first()
    oov_counts = (
        F.count_if(F.coalesce("freq", F.lit(0)) < min_count) for min_count in min_counts
    )
    pair_stats = (
        lookup_join(_explode_tokens(test_df), counts, ["token"], "left")
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("n_tokens"), F.array(*oov_counts).alias("n_unknown"))
    )
    reports = [
        F.struct(
            F.lit(min_count).alias("min_count"),
            F.lit(vocab_sizes[i] + len(RESERVED_TOKENS))
            .cast("bigint")
            .alias("vocab_size"),
            _total(F.col("n_tokens")).alias("n_tokens"),
            _total(F.col("n_unknown")[i]).alias("n_unknown"),
            F.count_if(F.col("n_unknown")[i] > 0).alias("n_pairs_hit"),
        )
        for i, min_count in enumerate(min_counts)
    ]
    return pair_stats.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )
