"""Exact ROC metrics for groups of any size, and summaries over epochs and folds.

Inputs have the grouping columns, a ``score`` and a 0/1 ``label``. Rows are aggregated by score
before sorting, and the sort is distributed across range partitions of the score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.operators.ordering import (
    RANGE_ID,
    preceding_rows_window,
    running_sums,
    with_range_id,
)

# The standard normal quantile that leaves 2.5% in each tail.
_Z_95 = 1.96
_CLASSES = ["n_positive", "n_negative"]


def _class_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return scored.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
    )


def _merge_ranges(ranges: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Merge adjacent score ranges; each range's positives outrank all negatives in earlier ones."""
    negatives_below = F.coalesce(
        F.sum("n_negative").over(preceding_rows_window(by, [order])), F.lit(0)
    )
    u_statistic = F.col("wins") + F.col("n_positive") * negatives_below.cast("double")
    sums = (F.sum(name).alias(name) for name in (*_CLASSES, "wins"))
    return ranges.withColumn("wins", u_statistic).groupBy(*by).agg(*sums)


def roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``auc`` (null if a class is absent) per group.

    The AUC is the fraction of positive-negative pairs that are ranked correctly; ties count half.
    """
    n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    ties = with_range_id(_class_counts(scored, by), [*by, "score"]).withColumn(
        "wins", n_pairs / 2
    )
    merged = _merge_ranges(_merge_ranges(ties, [*by, RANGE_ID], "score"), by, RANGE_ID)
    return merged.select(*by, *_CLASSES, F.try_divide("wins", n_pairs).alias("auc"))


def roc_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve, using every distinct score as an inclusive ``threshold``."""
    counts = running_sums(_class_counts(scored, by), by, ["score"], _CLASSES)
    tp, fp = (F.col(f"{name}_total") - F.col(f"{name}_before") for name in _CLASSES)
    return counts.select(
        *by,
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, "n_positive_total").alias("tpr"),
        F.try_divide(fp, "n_negative_total").alias("fpr"),
    )


def auc_interval(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``auc``, ``std_error`` and the 95% confidence bounds ``low`` and ``high`` per group.

    Follows DeLong, DeLong and Clarke-Pearson (1988), which needs no resampling. Groups with fewer
    than two rows of either class are dropped.
    """
    counts = running_sums(_class_counts(scored, by), by, ["score"], _CLASSES)
    counts = counts.filter(F.least("n_positive_total", "n_negative_total") >= 2)

    def compute_moments(class_col: str, other_col: str) -> tuple[Column, Column]:
        """Return the mean fraction of the other class scoring lower, and that mean's variance."""
        fraction = (F.col(f"{other_col}_before") + F.col(other_col) / 2) / F.col(
            f"{other_col}_total"
        )
        mean = F.sum(fraction * F.col(class_col)) / F.sum(class_col)
        variance = (
            F.sum(fraction * fraction * F.col(class_col)) / F.sum(class_col)
            - mean * mean
        )
        observed = F.when(F.col(class_col) > 0, fraction)
        variance = F.when(F.min(observed) == F.max(observed), 0.0).otherwise(
            F.greatest(variance, F.lit(0.0))
        )
        return mean, variance / (F.sum(class_col) - 1)

    auc, positive_variance = compute_moments("n_positive", "n_negative")
    _, negative_variance = compute_moments("n_negative", "n_positive")
    estimates = counts.groupBy(*by).agg(
        auc.alias("auc"),
        F.sqrt(positive_variance + negative_variance).alias("std_error"),
    )
    margin = _Z_95 * F.col("std_error")
    return estimates.withColumns(
        {"low": F.col("auc") - margin, "high": F.col("auc") + margin}
    )


def select_best_epochs(epoch_aucs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's best epoch (highest AUC above 0, earliest on ties) and last epoch."""
    sort_key = F.when(
        F.col("auc") > 0, F.struct("auc", (-F.col("epoch")).alias("earliness"))
    )
    return epoch_aucs.groupBy(*by).agg(
        (-F.max(sort_key)["earliness"]).alias("best_epoch"),
        F.max(sort_key)["auc"].alias("best_auc"),
        F.max("epoch").alias("last_epoch"),
        F.max_by("auc", "epoch").alias("last_auc"),
    )


def summarize_folds(
    fold_aucs: DataFrame, by: Sequence[str], auc_col: str = "auc"
) -> DataFrame:
    """Compute ``n_folds``, ``mean_auc`` and population ``std_auc`` per group, ignoring nulls."""
    stddev = F.when(F.min(auc_col) == F.max(auc_col), 0.0).otherwise(
        F.stddev_pop(auc_col)
    )
    return (
        fold_aucs.filter(F.col(auc_col).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            F.avg(auc_col).alias("mean_auc"),
            stddev.alias("std_auc"),
        )
    )
