"""Streaming jobs that publish a pair's combined score once all model or fold scores arrive."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.functions.scores import flush_to_zero, sigmoid, weighted_mean
from twintext.operators.ensemble import get_latest_scores
from twintext.operators.run_outputs import with_margins
from twintext.settings import MODEL_WEIGHTS, MODELS, FoldSettings
from twintext.sources.stored_tables import UpsertTable
from twintext.streaming.base import StreamJob


class LiveEnsemble(StreamJob):
    """Maintains the weighted mean of the latest scores for each pair scored by all models."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        weights: Mapping[str, float] = MODEL_WEIGHTS,
    ):
        self._weights = weights
        schema = "pair_id bigint, score double, updated_at timestamp_ntz"
        self._scores = UpsertTable(spark, f"{path}/scores", schema, ["pair_id"])
        super().__init__(spark, path, [self._scores])

    def transform(self, stream: DataFrame) -> DataFrame:
        score = weighted_mean(
            {f"{model}.score": weight for model, weight in self._weights.items()}
        )
        updated_at = F.greatest(*(f"{model}.saved_at" for model in MODELS))
        fully_scored = get_latest_scores(stream).dropna(subset=MODELS)
        return fully_scored.select(
            "pair_id", score.alias("score"), updated_at.alias("updated_at")
        )

    def write(self, batch: DataFrame, version: int) -> None:
        self._scores.upsert(batch, version)

    def result(self) -> DataFrame:
        return self._scores.read()


class FoldAverages(StreamJob):
    """Averages test scores per run and pair once exactly ``n_folds`` folds have predictions."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, n_folds: int = FoldSettings().n_folds
    ):
        self._n_folds = n_folds
        schema = "run_id bigint, pair_id bigint, score double, completed_at timestamp_ntz, n_folds int"
        self._averages = UpsertTable(
            spark, f"{path}/averages", schema, ["run_id", "pair_id"]
        )
        super().__init__(spark, path, [self._averages])

    def transform(self, stream: DataFrame) -> DataFrame:
        """Average the latest prediction from each fold.

        The state for each run and pair is a set with at most one prediction per fold and epoch.
        """
        outputs = with_margins(stream, "test").filter(F.col("margin").isNotNull())
        predictions = F.sort_array(
            F.collect_set(F.struct("fold", "epoch", "margin", "emitted_at"))
        )
        pairs = outputs.groupBy("run_id", "pair_id").agg(predictions.alias("reports"))

        def is_latest_in_fold(prediction: Column, index: Column) -> Column:
            return ~prediction["fold"].eqNullSafe(F.get("reports", index + 1)["fold"])

        score_sum = F.aggregate(
            "last.margin", F.lit(0.0), lambda acc, x: acc + sigmoid(x)
        )
        averages = pairs.withColumn(
            "last", F.filter("reports", is_latest_in_fold)
        ).select(
            "run_id",
            "pair_id",
            flush_to_zero(score_sum / F.size("last")).alias("score"),
            F.array_max("last.emitted_at").alias("completed_at"),
            F.size("last").alias("n_folds"),
        )
        return averages.filter(F.col("n_folds") >= self._n_folds)

    def write(self, batch: DataFrame, version: int) -> None:
        self._averages.upsert(batch, version)

    def result(self) -> DataFrame:
        """Return the averages, excluding pairs scored by more than ``n_folds`` folds."""
        return (
            self._averages.read()
            .filter(F.col("n_folds") == self._n_folds)
            .drop("n_folds")
        )
