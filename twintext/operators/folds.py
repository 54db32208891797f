"""Stratified folds for cross-validation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintext.operators.corpus import PAIR_KEY
from twintext.operators.ordering import number_rows
from twintext.settings import FoldSettings


@dataclass(frozen=True)
class Folds:
    """Fold ``assignment`` of ``split, pair_id, label, fold``; unlabelled rows have a null fold."""

    assignment: DataFrame
    settings: FoldSettings
    n_positive: int
    n_negative: int
    n_unlabelled: int

    @property
    def numbers(self) -> range:
        return range(1, self.settings.n_folds + 1)

    @property
    def n_labelled(self) -> int:
        return self.n_positive + self.n_negative

    def require_both_classes(self) -> None:
        """Raise ``ValueError`` if any fold lacks a class, since its AUC would be undefined."""
        if min(self.n_positive, self.n_negative) < self.settings.n_folds:
            raise ValueError(
                f"a fold lacks a class: {self.n_positive} matches and {self.n_negative} "
                f"non-matches cannot fill {self.settings.n_folds} folds"
            )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join ``label`` and ``fold`` onto a DataFrame with one row per pair."""
        return df.drop("label").join(self.assignment.hint("shuffle_hash"), PAIR_KEY)

    def roles(self, df: DataFrame) -> DataFrame:
        """Replicate each labelled row once per fold, with ``role`` set to train or valid."""
        labelled = (
            self.attach(df).dropna(subset="fold").withColumnRenamed("fold", "own_fold")
        )
        role = F.when(F.col("fold") == F.col("own_fold"), "valid").otherwise("train")
        replicated = labelled.withColumn("fold", F.explode(F.lit(list(self.numbers))))
        return replicated.withColumn("role", role).drop("own_fold")


def assign_folds(df: DataFrame, settings: FoldSettings = FoldSettings()) -> Folds:
    """Assign labelled rows to folds, stratified by label.

    Each class is ordered by a seeded hash of the id (by id if shuffling is off), so the folds do
    not depend on input order or partitioning. Fold sizes per class differ by at most one.
    """
    sort_key = (
        F.xxhash64(F.lit(settings.seed), "pair_id") if settings.shuffle else F.lit(0)
    )
    keyed = df.select(*PAIR_KEY, "label", sort_key.alias("draw"))
    numbered = number_rows(
        keyed, [F.asc_nulls_last("label"), "draw", "pair_id"], "turn"
    )
    class_counts = dict(numbered.groupBy("label").count().collect())
    n_negative = class_counts.get(0, 0)
    n_positive = class_counts.get(1, 0)

    row_num, n_folds = F.col("turn"), settings.n_folds
    if settings.shuffle:
        fold = F.when(F.col("label").isNotNull(), row_num % n_folds)
    else:
        fold = F.when(F.col("label") == 0, row_num * n_folds / max(n_negative, 1))
        fold = fold.when(
            F.col("label") == 1, (row_num - n_negative) * n_folds / max(n_positive, 1)
        )
    assignment = numbered.select(
        *PAIR_KEY, "label", (fold.cast("int") + 1).alias("fold")
    )
    return Folds(
        assignment, settings, n_positive, n_negative, class_counts.get(None, 0)
    )
