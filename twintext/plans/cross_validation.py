"""Cross-validation of linear and neural models. All folds are trained in the same Spark jobs."""

import logging
import statistics
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.neural.layers import Network
from twintext.neural.training import Epoch, StopPoint, score_examples, train_epochs
from twintext.operators.corpus import PAIR_KEY
from twintext.operators.folds import Folds
from twintext.operators.logistic import FitSpec, fit_dense, fold_scores
from twintext.operators.metrics import roc_auc
from twintext.runtime import materialize
from twintext.settings import TfidfSettings, TrainingSettings

logger = logging.getLogger(__name__)

EXAMPLE_KEY = [*PAIR_KEY, "label", "fold"]


class Metric(NamedTuple):
    """A single run metric, optionally scoped to a fold and epoch."""

    name: str
    value: float | None
    fold: int | None = None
    epoch: int | None = None


@dataclass(frozen=True)
class CrossValidationResult:
    """Results for one model. ``scores`` has the columns ``split, pair_id, label, fold, score``.

    Labelled pairs get their out-of-fold score; all others get the mean score of the fold models.
    """

    folds: Folds
    scores: DataFrame

    @cached_property
    def fold_aucs(self) -> list[float | None]:
        """The held-out AUCs in fold order; None for a fold that is missing a class."""
        aucs = dict(
            roc_auc(self.held_out_scores(), ["fold"]).select("fold", "auc").collect()
        )
        return [aucs.get(fold) for fold in self.folds.numbers]

    @property
    def mean_auc(self) -> float | None:
        return None if None in self.fold_aucs else statistics.fmean(self.fold_aucs)

    @property
    def std_auc(self) -> float | None:
        """The population standard deviation of the fold AUCs."""
        return None if None in self.fold_aucs else statistics.pstdev(self.fold_aucs)

    def held_out_scores(self) -> DataFrame:
        return self.scores.filter(F.col("fold").isNotNull())

    def test_scores(self) -> DataFrame:
        return self.scores.filter(F.col("fold").isNull()).select("pair_id", "score")

    def report(self) -> DataFrame:
        """Return the scores with a ``fold_auc`` column, populated for held-out rows."""
        return self.scores.withColumn(
            "fold_auc", _value_for_fold(self.fold_aucs).cast("double")
        )

    def metrics(self) -> list[Metric]:
        return [
            Metric("train_size", self.folds.n_labelled),
            Metric("test_size", self.folds.n_unlabelled),
            *(
                Metric("fold_auc", auc, fold)
                for fold, auc in enumerate(self.fold_aucs, 1)
            ),
            Metric("mean_auc", self.mean_auc),
            Metric("std_auc", self.std_auc),
        ]

    def log(self) -> None:
        """Log the AUCs in the format parsed by ``operators.run_logs``."""
        if self.mean_auc is not None:
            for fold in self.folds.numbers:
                self._log_fold(fold)
            logger.info("Mean AUC: %.4f ± %.4f", self.mean_auc, self.std_auc)

    def _log_fold(self, fold: int) -> None:
        logger.info("Fold %d AUC: %.4f", fold, self.fold_aucs[fold - 1])


@dataclass(frozen=True)
class TrainedEpoch:
    """All fold models after one epoch. Validation metrics are computed lazily on first access."""

    network: Network
    epoch: Epoch
    examples: DataFrame
    folds: Folds

    @property
    def number(self) -> int:
        return self.epoch.number

    @property
    def losses(self) -> list[float]:
        """Each fold's mean training loss."""
        return [self.epoch.losses[fold] for fold in self.folds.numbers]

    @cached_property
    def held_out(self) -> CrossValidationResult:
        """The out-of-fold scores and AUCs for the labelled pairs."""
        n_folds = len(self.folds.numbers)
        val_examples = self.examples.dropna(subset="fold").withColumn(
            "model", F.col("fold")
        )
        fold_size = self.folds.n_labelled // n_folds
        scores = score_examples(
            self.network, self.epoch.weights, val_examples, n_folds, fold_size
        )
        return CrossValidationResult(
            self.folds, materialize(scores.select(*EXAMPLE_KEY, "score"))
        )

    def metrics(self) -> list[Metric]:
        return [
            Metric(name, value, fold, self.number)
            for name, fold_values in (
                ("loss", self.losses),
                ("val_auc", self.held_out.fold_aucs),
            )
            for fold, value in enumerate(fold_values, 1)
        ]


# Callback invoked at the end of each epoch, before the next one starts.
EpochListener = Callable[[TrainedEpoch], None]


@dataclass(frozen=True)
class EpochCrossValidationResult(CrossValidationResult):
    """Results for a neural network, with ``losses`` and ``aucs`` per fold and epoch.

    Held-out scores come from the fold's best epoch, and test scores usually from the last one.
    ``by_fold`` contains the ``fold_scores`` that are averaged into each test pair's score.
    """

    losses: list[list[float]]
    aucs: list[list[float]]
    by_fold: DataFrame

    @property
    def fold_aucs(self) -> list[float]:
        return [max(epoch_aucs) for epoch_aucs in self.aucs]

    def report(self) -> DataFrame:
        best_epoch = _value_for_fold(_best_epochs(self.aucs)).alias("best_epoch")
        return super().report().select(*self.scores.columns, best_epoch, "fold_auc")

    def detailed_report(self) -> DataFrame:
        """Return scores with per-epoch AUCs for held-out rows and per-fold scores for test rows."""
        fold_stats = {"best_epoch": _best_epochs(self.aucs), "epoch_aucs": self.aucs}
        columns = {name: _value_for_fold(values) for name, values in fold_stats.items()}
        held_out = self.held_out_scores().withColumns(columns)
        all_scores = held_out.unionByName(self.by_fold, allowMissingColumns=True)
        return all_scores.select(*EXAMPLE_KEY, *fold_stats, "fold_scores", "score")

    def metrics(self) -> list[Metric]:
        return super().metrics() + [
            Metric(name, value, fold, epoch)
            for name, fold_values in (("loss", self.losses), ("val_auc", self.aucs))
            for fold, epoch_values in enumerate(fold_values, 1)
            for epoch, value in enumerate(epoch_values, 1)
        ]

    def _log_fold(self, fold: int) -> None:
        logger.info("Fold %d", fold)
        epoch_metrics = zip(self.losses[fold - 1], self.aucs[fold - 1], strict=True)
        for epoch, (loss, auc) in enumerate(epoch_metrics, 1):
            logger.info("Epoch %d, Loss: %.4f, Val AUC: %.4f", epoch, loss, auc)
        super()._log_fold(fold)


def _value_for_fold(values: Sequence, fold_col: str = "fold") -> Column:
    """Look up the value for each row's 1-based fold number; null if the row has no fold."""
    return F.get(F.lit(list(values)), F.col(fold_col) - 1)


def _best_epochs(aucs: list[list[float]]) -> list[int]:
    """Return the epoch with the highest AUC for each fold, choosing the earliest on ties."""
    return [epoch_aucs.index(max(epoch_aucs)) + 1 for epoch_aucs in aucs]


class LinearFolds:
    """Dense per-pair ``features`` and fold assignments, materialized once for reuse across fits.

    Set ``has_folds`` if the features already include the ``label`` and ``fold`` columns.
    """

    def __init__(
        self,
        features: DataFrame,
        n_features: int,
        folds: Folds,
        has_folds: bool = False,
    ):
        self.folds = folds
        self._n_features = n_features
        examples = (
            features
            if has_folds
            else folds.attach(features.select(*PAIR_KEY, "features"))
        )
        self._examples = materialize(examples.select(*EXAMPLE_KEY, "features"))

    def fit(self, c_values: Sequence[float], max_passes: int) -> np.ndarray:
        """Fit the fold models and return one weight matrix per value of ``c``."""
        fit_specs = [FitSpec(fold, c) for c in c_values for fold in self.folds.numbers]
        weights = fit_dense(self._examples, self._n_features, fit_specs, max_passes)
        return weights.reshape(len(c_values), len(self.folds.numbers), -1)

    def evaluate(self, weights: np.ndarray) -> CrossValidationResult:
        """Score all pairs with one set of fold models."""
        scores = self._examples.select(
            *EXAMPLE_KEY, fold_scores(weights).alias("score")
        )
        return CrossValidationResult(self.folds, materialize(scores))


def cross_validate_linear(
    features: DataFrame,
    n_features: int,
    folds: Folds,
    c: float = 1.0,
    max_passes: int = TfidfSettings.max_regression_passes,
) -> CrossValidationResult:
    """Cross-validate logistic regression on dense per-pair ``features``."""
    linear_folds = LinearFolds(features, n_features, folds)
    return linear_folds.evaluate(linear_folds.fit([c], max_passes)[0])


def cross_validate_network(
    network: Network,
    initial_weights: DataFrame,
    inputs: DataFrame,
    folds: Folds,
    settings: TrainingSettings,
    on_epoch: EpochListener | None = None,
    stop_point: StopPoint | None = None,
) -> EpochCrossValidationResult:
    """Cross-validate a network on per-pair ``inputs``, given ``initial_weights`` for each fold."""
    folds.require_both_classes()
    examples = materialize(folds.attach(inputs.select(*PAIR_KEY, "inputs")))
    n_folds = folds.settings.n_folds
    seed = folds.settings.seed
    epochs = []
    for epoch_state in train_epochs(
        network, initial_weights, examples, n_folds, settings, seed, stop_point
    ):
        epoch = TrainedEpoch(network, epoch_state, examples, folds)
        if on_epoch:
            on_epoch(epoch)
        log_args = epoch.number, statistics.fmean(epoch.losses), epoch.held_out.mean_auc
        logger.info(
            "Trained epoch %d of all folds, mean loss %.4f, mean AUC %.4f", *log_args
        )
        epochs.append(epoch)

    aucs = np.transpose([epoch.held_out.fold_aucs for epoch in epochs]).tolist()
    losses = np.transpose([epoch.losses for epoch in epochs]).tolist()
    best_epochs = _best_epochs(aucs)
    held_out = select_best_held_out_scores(epochs).scores
    test_epochs = best_epochs if settings.keep_best else [len(epochs)] * n_folds
    final_weights = _select_epoch_rows(
        [epoch.epoch.weights for epoch in epochs], test_epochs, "model"
    )

    model_id = F.explode(F.lit(list(folds.numbers)))
    test_examples = examples.filter(F.col("fold").isNull()).withColumn(
        "model", model_id
    )
    scores_by_fold = F.sort_array(F.collect_list(F.struct("model", "score")))["score"]
    test_scores = materialize(
        score_examples(
            network, final_weights, test_examples, n_folds, folds.n_unlabelled
        )
        .groupBy(*EXAMPLE_KEY)
        .agg(F.avg("score").alias("score"), scores_by_fold.alias("fold_scores"))
    )
    scores = held_out.unionByName(test_scores.drop("fold_scores"))
    return EpochCrossValidationResult(folds, scores, losses, aucs, test_scores)


def select_best_held_out_scores(
    epochs: Sequence[TrainedEpoch],
) -> CrossValidationResult:
    """Return held-out scores from each fold's best epoch, given the first ``epochs`` of a run."""
    best_epochs = _best_epochs(
        np.transpose([epoch.held_out.fold_aucs for epoch in epochs]).tolist()
    )
    scores = _select_epoch_rows(
        [epoch.held_out.scores for epoch in epochs], best_epochs, "fold"
    )
    return CrossValidationResult(epochs[0].folds, scores)


def _select_epoch_rows(
    epoch_dfs: Sequence[DataFrame], selected_epochs: list[int], fold_col: str
) -> DataFrame:
    """Union each fold's rows from the DataFrame of its selected epoch."""
    selected_dfs = (
        epoch_dfs[epoch - 1].filter(_value_for_fold(selected_epochs, fold_col) == epoch)
        for epoch in set(selected_epochs)
    )
    return reduce(DataFrame.unionByName, selected_dfs)
