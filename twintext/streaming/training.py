"""A streaming job that incrementally trains a saved transformer on incoming labelled pairs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.functions.scores import MIN_PROBABILITY
from twintext.neural.encoder import Encoder
from twintext.neural.training import train_epochs
from twintext.neural.weights import WEIGHT_SCHEMA
from twintext.operators.corpus import PAIR_KEY, TRAIN, prepare_pairs
from twintext.operators.metrics import roc_auc
from twintext.runtime import create_local_dataframe, materialize, repartition_small_scan
from twintext.settings import FoldSettings, TrainingSettings
from twintext.sources.stored_tables import AppendOnlyTable
from twintext.sources.tables import write_vectors
from twintext.sources.versions import VersionedFolder
from twintext.streaming.base import StreamJob

_HISTORY_SCHEMA = (
    "version int, n_pairs bigint, train_loss double, loss_before double, auc_before double, "
    "loss_after double, auc_after double"
)


class IncrementalTraining(StreamJob):
    """Fine-tunes the previous model version on each micro-batch and saves it as a new version.

    The history records metrics on the batch before and after training. The metrics from before
    training use unseen pairs, so they are a fair estimate of the current model's performance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        encoder: Encoder,
        settings: TrainingSettings,
        seed: int = FoldSettings().seed,
    ):
        self._original = encoder
        self._settings = settings
        self._seed = seed
        self._models = VersionedFolder(spark, f"{path}/models")
        self._history = AppendOnlyTable(
            spark, f"{path}/history", _HISTORY_SCHEMA, ["version"]
        )
        super().__init__(spark, path, [self._history])

    def encoder(self, version: int | None = None) -> Encoder:
        """Load the model as of ``version`` (default: latest). Version 0 is the original model."""
        folders = self._models.versions()
        eligible_versions = [v for v in folders if version is None or v <= version]
        if not eligible_versions:
            return self._original
        weights = self.spark.read.schema(WEIGHT_SCHEMA).parquet(
            folders[max(eligible_versions)]
        )
        return self._original.with_weights(weights)

    def transform(self, stream: DataFrame) -> DataFrame:
        return prepare_pairs(stream, TRAIN)

    def write(self, batch: DataFrame, version: int) -> None:
        pairs = materialize(repartition_small_scan(batch, *PAIR_KEY))
        n_pairs = pairs.count()
        if not n_pairs:
            return
        previous = self.encoder(version - 1)
        examples = materialize(
            previous.inputs(pairs).withColumn("fold", F.lit(None).cast("int"))
        )
        *_, last_epoch = train_epochs(
            previous.network,
            previous.weights,
            examples,
            1,
            self._settings,
            self._seed + version,
        )
        if version not in self._models.versions():
            with self._models.publish(version) as folder:
                write_vectors(last_epoch.weights, folder)
        metrics_before = _evaluate_model(previous, examples)
        metrics_after = _evaluate_model(self.encoder(version), examples)
        row = (version, n_pairs, last_epoch.losses[1], *metrics_before, *metrics_after)
        self._history.append(
            create_local_dataframe(self.spark, [row], _HISTORY_SCHEMA), version
        )

    def result(self) -> DataFrame:
        return self._history.read()


def _evaluate_model(
    encoder: Encoder, examples: DataFrame
) -> tuple[float, float | None]:
    """Return the model's mean cross-entropy and AUC on encoded pairs, at training precision."""
    inputs = examples.select(*PAIR_KEY, "label", "inputs")
    scored = materialize(encoder.score_inputs(inputs, np.float32))
    true_class_prob = F.when(F.col("label") == 1, F.col("score")).otherwise(
        1 - F.col("score")
    )
    loss = scored.agg(
        F.avg(-F.log(F.greatest(true_class_prob, F.lit(MIN_PROBABILITY))))
    ).first()[0]
    return loss, roc_auc(scored, ["split"]).first().auc
