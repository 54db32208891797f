"""Column expressions for labels, logits, probabilities and term statistics."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PROBABILITY = 1e-300
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def binary_label(label: Column) -> Column:
    """Return 1 for a match and 0 for any other label, including null."""
    return F.when(label == 1, 1).otherwise(0)


def is_finite_vector(vector: Column, width: int) -> Column:
    """Check that an array has exactly ``width`` elements and none is null, NaN or infinite."""
    return (F.size(vector) == width) & F.forall(
        vector, lambda value: F.abs(value) < math.inf
    )


def margin(logits: Column) -> Column:
    """Return the match minus no-match logit, or null unless there are exactly two finite logits."""
    difference = F.get(logits, 1).cast("double") - F.get(logits, 0).cast("double")
    return F.when((F.size(logits) == 2) & (F.abs(difference) < math.inf), difference)


def sigmoid(value: Column) -> Column:
    """Compute the sigmoid (two-class softmax) of a margin. Overflow yields 0, never NaN."""
    return 1 / (1 + F.exp(-value))


def flush_to_zero(probability: Column) -> Column:
    """Zero out probabilities too small to represent precisely as a double."""
    return F.when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)


def cross_entropy(match_margin: Column, label: Column) -> Column:
    """Compute a numerically stable logistic loss that stays finite for very large margins."""
    error_margin = F.when(label == 1, -match_margin).otherwise(match_margin)
    return F.greatest(error_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(match_margin)))


def count_present(columns: Iterable[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return sum(F.col(name).isNotNull().cast("int") for name in columns)


def weighted_mean(weights: Mapping[str, float]) -> Column:
    """Return the weighted mean of the non-null columns, or null if their weights sum to 0."""
    weighted_sum = sum(
        F.coalesce(F.col(name) * weight, F.lit(0.0)) for name, weight in weights.items()
    )
    total_weight = sum(
        F.col(name).isNotNull().cast("int") * weight for name, weight in weights.items()
    )
    return F.try_divide(weighted_sum, total_weight)


def simple_mean(columns: Iterable[str]) -> Column:
    """Return the mean of the non-null columns."""
    return weighted_mean(dict.fromkeys(columns, 1.0))


def rounded_sort_key(value: Column, decimals: int) -> Column:
    """Build a sort key under which values tie if they are equal to ``decimals`` decimal places."""
    return F.rint(value * 10.0**decimals)


def smooth_idf(doc_freq: Column, n_pairs: int) -> Column:
    """Compute the smoothed inverse document frequency, ``ln((1 + N) / (1 + doc_freq)) + 1``."""
    return F.log((1 + n_pairs) / (1 + doc_freq)) + 1


def parse_double(text: Column) -> Column:
    """Parse a decimal string with an optional exponent as a double; return null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
