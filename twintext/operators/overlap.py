"""A baseline classifier based on the word overlap between a pair's two questions."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintext.functions.scores import sigmoid
from twintext.functions.text import word_tokens
from twintext.operators.logistic import FitSpec, fit_dense, linear_margin
from twintext.runtime import materialize

OVERLAP_COUNTS = ("shared", "only_q1", "only_q2")


def overlap_features(corpus: DataFrame) -> DataFrame:
    """Compute each pair's ``OVERLAP_COUNTS`` of distinct words, and their log1p as ``features``."""
    tokenized = corpus.withColumns(
        {name: F.array_distinct(word_tokens(F.col(name))) for name in ("q1", "q2")}
    )
    unshared = {f"only_{name}": F.size(name) - F.col("shared") for name in ("q1", "q2")}
    counts = tokenized.withColumn(
        "shared", F.size(F.array_intersect("q1", "q2"))
    ).withColumns(unshared)
    features = F.array(*map(F.log1p, OVERLAP_COUNTS)).alias("features")
    return counts.select("pair_id", "label", *OVERLAP_COUNTS, features)


def fit_overlap_model(train: DataFrame, c: float = 1.0) -> np.ndarray | None:
    """Fit three coefficients and an intercept; return None if a class is absent (no optimum)."""
    examples = materialize(
        overlap_features(train).select("features", "label", F.lit(1).alias("fold"))
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    return (
        None
        if min_label == max_label
        else fit_dense(examples, len(OVERLAP_COUNTS), [FitSpec(c=c)])[0]
    )


def overlap_probabilities(corpus: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """Return each pair's counts and class probabilities ``p0`` and ``p1``; empty if no weights."""
    if weights is None:
        corpus = corpus.filter(F.lit(False))
        weights = np.zeros(len(OVERLAP_COUNTS) + 1)
    scored = overlap_features(corpus).withColumn("p1", sigmoid(linear_margin(weights)))
    return scored.select(
        "pair_id", *OVERLAP_COUNTS, (1 - F.col("p1")).alias("p0"), "p1"
    )
