"""Queries that evaluate past training runs from their logits and logs."""

from pyspark.sql import DataFrame, SparkSession

from twintext.operators import run_outputs
from twintext.operators.run_logs import parse_entries, stage_durations
from twintext.queries.inputs import resolve_output_folder, read_labels
from twintext.settings import FoldSettings
from twintext.sources.tables import read_table
from twintext.stores.logged_metrics import LoggedMetricStore


def _read_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    fold_logits = read_table(spark, data_dir, "fold_logits")
    return run_outputs.held_out_margins(fold_logits, read_labels(spark, data_dir))


def _read_complete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "training_runs")
    return run_outputs.filter_complete_runs(
        cv_summary(spark, data_dir), runs, FoldSettings().n_folds
    )


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both class probabilities for every row with valid logits."""
    return run_outputs.probabilities(read_table(spark, data_dir, "fold_logits"))


def epoch_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact held-out AUC per run, fold and epoch."""
    return run_outputs.epoch_aucs(_read_held_out(spark, data_dir))


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out cross-entropy per run, fold and epoch, averaged by row and by batch."""
    return run_outputs.epoch_losses(_read_held_out(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fold's best and last epochs to show the AUC lost to further training."""
    return run_outputs.fold_results(_read_held_out(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation of each run's fold AUCs."""
    return run_outputs.run_summaries(_read_held_out(spark, data_dir))


def best_epoch_oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's out-of-fold scores from the best epoch of every fold."""
    return run_outputs.out_of_fold_scores(_read_held_out(spark, data_dir))


def fold_averaged_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's class probabilities for the test pairs, averaged over its fold models."""
    averages = run_outputs.average_test_folds(
        read_table(spark, data_dir, "fold_logits")
    )
    test_scores = averages.join(
        read_table(spark, data_dir, "test_pairs"), "pair_id", "left_semi"
    )
    return test_scores.select(*averages.columns)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models using each one's latest run that completed all folds."""
    return run_outputs.latest_run_per_model(_read_complete_runs(spark, data_dir))


def settings_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the AUC of each hyperparameter combination across completed runs."""
    return run_outputs.rank_settings(_read_complete_runs(spark, data_dir))


def run_metrics_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the dataset sizes, losses and AUCs parsed from the training logs."""
    store = LoggedMetricStore(spark, resolve_output_folder(spark, output_dir))
    store.load(read_table(spark, data_dir, "run_log"))
    return store.read()


def run_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return durations and started/finished counts per model and stage from the training logs."""
    return stage_durations(parse_entries(read_table(spark, data_dir, "run_log")))
