"""Streaming jobs that run until all available data in their source table is processed.

Rerunning a job with the same ``output_dir`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from twintext.queries.inputs import resolve_output_folder, read_encoder, read_labels
from twintext.settings import BertSettings
from twintext.sources.tables import read_table_stream
from twintext.streaming.monitoring import HourlyLoss, RunStatus
from twintext.streaming.pairs import PairIngest, PairScoring, TermFrequencies
from twintext.streaming.scores import FoldAverages, LiveEnsemble
from twintext.streaming.training import IncrementalTraining


def stream_pair_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest delivered lines and return line counts per day, split and status."""
    job = PairIngest(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "pair_lines"))


def stream_term_doc_freq(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count terms in incoming train pairs and return each term's document frequency and IDF."""
    job = TermFrequencies(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "train_pairs"))


def stream_pair_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming test pairs with the saved transformer."""
    job = PairScoring(
        spark, resolve_output_folder(spark, output_dir), read_encoder(spark, data_dir)
    )
    return job.catch_up(read_table_stream(spark, data_dir, "test_pairs"))


def stream_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend incoming scores and return the weighted score of each pair scored by all models."""
    job = LiveEnsemble(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "member_scores"))


def stream_fold_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average incoming test predictions and return each run's pairs scored by all five folds."""
    job = FoldAverages(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "fold_logits"))


def stream_hourly_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor incoming held-out logits and return loss and invalid row counts per run and hour."""
    job = HourlyLoss(
        spark, resolve_output_folder(spark, output_dir), read_labels(spark, data_dir)
    )
    return job.catch_up(read_table_stream(spark, data_dir, "fold_logits"))


def stream_run_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the training logs and return each run's progress and status."""
    job = RunStatus(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "run_log"))


def stream_continued_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fine-tune the saved transformer on new train pairs and return one row per saved version."""
    folder = resolve_output_folder(spark, output_dir)
    encoder = read_encoder(spark, data_dir)
    job = IncrementalTraining(spark, folder, encoder, BertSettings().training)
    return job.catch_up(read_table_stream(spark, data_dir, "train_pairs"))
