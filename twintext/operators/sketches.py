"""Approximate statistics with known error bounds, using one or two passes and minimal shuffle."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.functions.arrays import array_literal, to_numpy
from twintext.functions.scores import simple_mean
from twintext.functions.text import word_ngrams, word_tokens
from twintext.operators.ensemble import unpivot_scores, n_members
from twintext.operators.tfidf import NGRAM_RANGE, NgramRange, with_terms
from twintext.runtime import create_local_dataframe, materialize
from twintext.settings import MODELS

QUANTILE_STEPS = 1000
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14


def estimate_vocabulary(
    corpus: DataFrame, ngram_range: NgramRange = NGRAM_RANGE
) -> DataFrame:
    """Compute exact ``n_occurrences`` and approximate ``n_distinct`` per n-gram length ``n``."""
    lengths = range(ngram_range[0], ngram_range[1] + 1)
    tokens = corpus.select(word_tokens(F.col("text")).alias("tokens"))
    by_length = (
        F.struct(F.lit(n).alias("n"), word_ngrams(F.col("tokens"), n).alias("terms"))
        for n in lengths
    )
    terms = tokens.select(F.inline(F.array(*by_length))).withColumn(
        "term", F.explode("terms")
    )
    sketch = F.hll_sketch_agg(F.xxhash64("term"), _LOG_REGISTERS)
    counts = terms.groupBy("n").agg(
        F.count("*").alias("n_occurrences"),
        F.hll_sketch_estimate(sketch).alias("n_distinct"),
    )
    all_lengths = create_local_dataframe(corpus.sparkSession, zip(lengths), "n int")
    return all_lengths.join(counts, "n", "left").fillna(0)


def frequent_terms(corpus: DataFrame, share: float, error: float) -> DataFrame:
    """Find all terms occurring in at least ``share`` of pairs, and none below ``share - error``.

    Each batch prunes terms that occur in at most a fraction ``error`` of its pairs. Summed over
    batches, ``df_estimate`` therefore undercounts document frequency by at most ``error`` times
    the total number of pairs.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = pc.value_counts(pc.list_flatten(batch["terms"])).flatten()
            doc_freqs = pa.record_batch({"term": terms, "df": counts})
            yield doc_freqs.filter(pc.greater(counts, error * len(batch)))

    distinct_terms = with_terms(corpus).select(F.array_distinct("terms").alias("terms"))
    return (
        distinct_terms.mapInArrow(count_terms, "term string, df bigint")
        .groupBy("term")
        .agg(F.sum("df").alias("df_estimate"))
        .filter(F.col("df_estimate") >= (share - error) * corpus.count())
    )


def length_quantiles(df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return ``n_pairs`` and the approximate length quantile ``n_tokens`` per split and percent."""
    fractions = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx(F.size("tokens"), fractions, QUANTILE_ACCURACY)
    split_stats = df.groupBy("split").agg(
        F.count("*").alias("n_pairs"), quantiles.alias("quantiles")
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), "quantiles"))
    exploded = split_stats.select(
        "split", "n_pairs", by_percent.alias("percent", "n_tokens")
    )
    return exploded.select("split", "percent", "n_pairs", "n_tokens")


def approximate_ranks(members: DataFrame) -> DataFrame:
    """Replace each ensemble member's scores with relative ranks estimated from a quantile grid.

    The rank error is about ``1 / QUANTILE_STEPS``. Score order is preserved, and distinct scores
    only tie if they lie strictly between the same two quantiles.
    """
    members = materialize(members)
    summaries = members.agg(
        *(F.struct(_quantile_grid(model), F.count(model)) for model in MODELS)
    ).first()
    return members.withColumns(
        {
            model: _rank_on_grid(F.col(model), np.array(grid), n_scores)
            for model, (grid, n_scores) in zip(MODELS, summaries, strict=True)
            if n_scores
        }
    )


def _quantile_grid(column: str) -> Column:
    """Estimate the quantiles at the midpoints of ``QUANTILE_STEPS`` equal-frequency bins."""
    midpoints = array_literal(
        (np.arange(QUANTILE_STEPS) + 0.5) / QUANTILE_STEPS, "double"
    )
    return F.percentile_approx(column, midpoints, QUANTILE_ACCURACY)


def _rank_on_grid(score: Column, grid: np.ndarray, n_scores: int) -> Column:
    @F.arrow_udf("double")
    def relative_rank(scores: pa.Array) -> pa.Array:
        values = to_numpy(scores.fill_null(math.nan))
        midranks = (
            grid.searchsorted(values, "left") + grid.searchsorted(values, "right")
        ) / 2
        return pa.array(
            np.minimum(midranks / len(grid) + 0.5 / n_scores, 1), mask=np.isnan(values)
        )

    return relative_rank(score)


def approximate_rank_blend(members: DataFrame) -> DataFrame:
    """Return ``n_members`` and the mean approximate relative rank (``score``) for each pair."""
    score = simple_mean(MODELS).alias("score")
    return approximate_ranks(members).select("pair_id", n_members(), score)


def approximate_auc(held_out: DataFrame) -> DataFrame:
    """Compute each model's exact class counts and AUC to within about ``1 / QUANTILE_STEPS``."""
    by_class = unpivot_scores(held_out, "label").groupBy("model", "label")
    summaries = by_class.agg(F.count("*"), _quantile_grid("score")).collect()
    sketches = {
        (model, label): (count, grid) for model, label, count, grid in summaries
    }
    rows = []
    for model in sorted({model for model, _ in sketches}):
        class_sketches = (sketches.get((model, label), (0, [])) for label in (1, 0))
        class_counts, grids = zip(*class_sketches, strict=True)
        concordance = (1 + np.sign(np.subtract.outer(*grids))) / 2
        rows.append(
            (model, *class_counts, concordance.mean() if concordance.size else None)
        )
    schema = "model string, n_positive bigint, n_negative bigint, auc double"
    return create_local_dataframe(held_out.sparkSession, rows, schema)
