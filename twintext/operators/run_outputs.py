"""Evaluate past training runs from their raw binary classification outputs.

Outputs have the columns ``run_id, fold, epoch, phase, batch_no, pair_id, logits, emitted_at``.
Rows in the ``valid`` phase score a fold's held-out pairs after each epoch; rows in the ``test``
phase score the test pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintext.functions.scores import (
    cross_entropy,
    parse_double,
    flush_to_zero,
    margin,
    sigmoid,
)
from twintext.operators.joins import lookup_join
from twintext.operators.metrics import select_best_epochs, roc_auc, summarize_folds
from twintext.runtime import materialize

FOLD_KEY = ["run_id", "fold"]
EPOCH_KEY = [*FOLD_KEY, "epoch"]
OUTPUT_KEY = [*EPOCH_KEY, "pair_id"]


def with_margins(outputs: DataFrame, phase: str | None = None) -> DataFrame:
    """Replace ``logits`` with ``margin`` (null if invalid), optionally filtering by phase."""
    filtered = (
        outputs
        if phase is None
        else outputs.filter(F.col("phase") == phase).drop("phase")
    )
    return filtered.withColumn("margin", margin(F.col("logits"))).drop("logits")


def valid_margins(outputs: DataFrame, phase: str | None = None) -> DataFrame:
    """Return the deduplicated outputs that have a non-null margin."""
    return with_margins(outputs, phase).filter(F.col("margin").isNotNull()).distinct()


def probabilities(outputs: DataFrame) -> DataFrame:
    """Compute the class probabilities ``p0`` (no match) and ``p1`` (match) per valid output."""
    return valid_margins(outputs).select(
        *OUTPUT_KEY,
        "phase",
        flush_to_zero(sigmoid(-F.col("margin"))).alias("p0"),
        flush_to_zero(sigmoid(F.col("margin"))).alias("p1"),
    )


def held_out_margins(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join held-out outputs with valid margins to their ``label``, dropping unlabelled pairs."""
    return valid_margins(outputs.drop("emitted_at"), "valid").join(labels, "pair_id")


def epoch_aucs(held_out: DataFrame) -> DataFrame:
    """Compute class counts and AUC per run, fold and epoch."""
    return roc_auc(held_out.withColumnRenamed("margin", "score"), EPOCH_KEY)


def epoch_losses(held_out: DataFrame) -> DataFrame:
    """Compute each epoch's cross-entropy as a mean over rows and as a mean of batch means."""
    loss = cross_entropy(F.col("margin"), F.col("label"))
    batch_losses = held_out.groupBy(*EPOCH_KEY, "batch_no").agg(
        F.count("*").alias("n_rows"), F.sum(loss).alias("loss")
    )
    return batch_losses.groupBy(*EPOCH_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_batches"),
        (F.sum("loss") / F.sum("n_rows")).alias("row_loss"),
        F.avg(F.col("loss") / F.col("n_rows")).alias("batch_loss"),
    )


def fold_results(held_out: DataFrame) -> DataFrame:
    """Return the best and last epochs of each run and fold, with their AUCs."""
    return select_best_epochs(epoch_aucs(held_out), FOLD_KEY)


def run_summaries(held_out: DataFrame) -> DataFrame:
    """Compute the count, mean and population standard deviation of best fold AUCs per run."""
    return summarize_folds(fold_results(held_out), ["run_id"], "best_auc")


def out_of_fold_scores(held_out: DataFrame) -> DataFrame:
    """Return the match probabilities of held-out pairs at their fold's best epoch."""
    held_out = materialize(held_out.select(*OUTPUT_KEY, "label", "margin"))
    best_epochs = fold_results(held_out).select(
        *FOLD_KEY, F.col("best_epoch").alias("epoch")
    )
    score = flush_to_zero(sigmoid(F.col("margin"))).alias("score")
    best_epoch_outputs = lookup_join(
        held_out, materialize(best_epochs), EPOCH_KEY, "left_semi"
    )
    return best_epoch_outputs.select(*FOLD_KEY, "pair_id", "epoch", "label", score)


def average_test_folds(outputs: DataFrame) -> DataFrame:
    """Average last-epoch test ``p0`` and ``p1`` across folds per run and pair, with ``n_folds``."""
    test_margins = with_margins(outputs, "test").filter(F.col("margin").isNotNull())
    latest = test_margins.groupBy(*FOLD_KEY, "pair_id").agg(
        F.max_by("margin", "epoch").alias("margin")
    )
    return latest.groupBy("run_id", "pair_id").agg(
        F.count("*").cast("int").alias("n_folds"),
        flush_to_zero(F.avg(sigmoid(-F.col("margin")))).alias("p0"),
        flush_to_zero(F.avg(sigmoid(F.col("margin")))).alias("p1"),
    )


def filter_complete_runs(
    summaries: DataFrame, runs: DataFrame, n_folds: int
) -> DataFrame:
    """Return summaries of registered runs that completed all folds, joined to their settings."""
    return summaries.filter(F.col("n_folds") == n_folds).join(runs, "run_id")


def latest_run_per_model(complete_runs: DataFrame) -> DataFrame:
    """Return each model's most recently started complete run, with its AUC mean and stddev."""
    latest = F.max(F.struct("started_at", "run_id", "mean_auc", "std_auc")).alias(
        "latest"
    )
    return (
        complete_runs.groupBy("model")
        .agg(latest)
        .select("model", "latest.*")
        .drop("started_at")
    )


def rank_settings(complete_runs: DataFrame) -> DataFrame:
    """Compute the run count and the mean and maximum AUC per model and hyperparameter set."""
    return complete_runs.groupBy(
        "model",
        "params.epochs",
        "params.batch_size",
        "params.max_len",
        parse_double(F.col("params.learning_rate")).alias("learning_rate"),
    ).agg(
        F.count("*").alias("n_runs"),
        F.avg("mean_auc").alias("avg_auc"),
        F.max("mean_auc").alias("top_auc"),
    )
