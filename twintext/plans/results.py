"""Storage for score files, reports, saved models and per-run metrics."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.plans.cross_validation import CrossValidationResult, Metric, TrainedEpoch
from twintext.runtime import run_concurrently, create_local_dataframe
from twintext.sources.score_files import read_scores, write_scores
from twintext.sources.stored_tables import AppendOnlyTable, UpsertTable
from twintext.sources.versions import PinnedFolder

logger = logging.getLogger(__name__)

_METRIC_KEY = ["run_id", "model", "metric", "fold", "epoch"]
_METRIC_SCHEMA = (
    "run_id string, model string, metric string, value double, fold int, epoch int, "
    "recorded_at timestamp"
)
_EPOCH_KEY = ["run_id", "model", "epoch", "pair_id"]
_EPOCH_SCHEMA = "run_id string, model string, epoch int, pair_id bigint, label int, fold int, score double"


class Results:
    """Stores a run's outputs. Each output replaces the previous version at ``<name>/current``."""

    def __init__(self, spark: SparkSession, path: str, run_id: str | None = None):
        self.spark = spark
        self.path = path
        self.run_id = run_id or uuid.uuid4().hex
        self.metrics = UpsertTable(
            spark, f"{path}/metrics", _METRIC_SCHEMA, _METRIC_KEY
        )
        self._epoch_scores = AppendOnlyTable(
            spark, f"{path}/epoch_scores", _EPOCH_SCHEMA, _EPOCH_KEY
        )
        self.word_vectors_path = f"{path}/word2vec_model"

    def output(self, name: str) -> PinnedFolder:
        """Return the versioned folder for the named output."""
        return PinnedFolder(self.spark, f"{self.path}/{name}")

    def write_scores(self, name: str, scores: DataFrame) -> None:
        """Replace the ``<name>_result`` score file, writing one ``score`` per ``pair_id``."""
        output = self.output(f"{name}_result")
        with output.publish() as folder:
            write_scores(scores, folder)
        logger.info("Saved %s", output.current())

    def read_scores(self, name: str, numbered_pairs: DataFrame) -> DataFrame:
        """Read the ``<name>_result`` score file and attach the IDs of the numbered test pairs."""
        return read_scores(self.output(f"{name}_result").current(), numbered_pairs)

    def write_table(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Replace the named Parquet table."""
        with self.output(name).publish() as folder:
            df.write.partitionBy(*partition_by).parquet(folder)

    def read_table(self, name: str) -> DataFrame:
        """Read the current version of the named Parquet table."""
        return self.spark.read.parquet(self.output(name).current())

    def record(self, model: str, cv_result: CrossValidationResult) -> None:
        """Upsert a model's dataset sizes, losses and AUCs for this run into ``metrics``."""
        self._store_metrics(model, cv_result.metrics())
        cv_result.log()

    def record_epoch(self, model: str, epoch: TrainedEpoch) -> None:
        """Write an epoch's held-out scores, then its metrics, which mark the epoch as complete."""
        metadata_columns = {
            "run_id": F.lit(self.run_id),
            "model": F.lit(model),
            "epoch": F.lit(epoch.number),
        }
        self._epoch_scores.append(epoch.held_out.scores.withColumns(metadata_columns))
        self._store_metrics(model, epoch.metrics())

    def finished_epochs(self, model: str) -> DataFrame:
        """Return this run's held-out scores so far, with their ``train_loss`` and ``val_auc``.

        Safe to call while the run is in progress or after it has been stopped.
        """
        run_filter = (F.col("run_id") == self.run_id) & (F.col("model") == model)
        grouped_metrics = (
            self.metrics.read().filter(run_filter).groupBy("epoch", "fold")
        )
        epoch_metrics = grouped_metrics.pivot("metric", ["loss", "val_auc"]).max(
            "value"
        )
        # The metrics are small enough to broadcast: one row per fold and epoch.
        joined = (
            self._epoch_scores.read()
            .filter(run_filter)
            .join(F.broadcast(epoch_metrics), ["epoch", "fold"])
        )
        loss = F.col("loss").alias("train_loss")
        return joined.select(
            "epoch", "pair_id", "label", "fold", "score", loss, "val_auc"
        )

    def _store_metrics(self, model: str, metrics: list[Metric]) -> None:
        now = datetime.now(UTC)
        rows = [(self.run_id, model, *metric, now) for metric in metrics]
        self.metrics.upsert(
            create_local_dataframe(self.spark, rows, _METRIC_SCHEMA).coalesce(1)
        )

    def publish(self, model: str, cv_result: CrossValidationResult) -> None:
        """Record a model's metrics and replace its score file."""
        self.record(model, cv_result)
        self.write_scores(model, cv_result.test_scores())

    def publish_ensemble(self, scores: DataFrame) -> None:
        """Replace the ensemble score file and the final score file used downstream."""
        run_concurrently(
            self.spark,
            [
                lambda: self.write_scores("ensemble", scores),
                lambda: self.write_scores("final", scores),
            ],
        )
