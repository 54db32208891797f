"""Queries on the pair tables: row counts, missing values, folds and exports for other tools."""

from pyspark.sql import DataFrame, SparkSession

from twintext.operators import corpus
from twintext.operators.corpus import PAIR_KEY, TRAIN
from twintext.operators.folds import assign_folds
from twintext.queries.inputs import open_results, read_corpus, read_split
from twintext.sources.pair_files import read_pair_records, write_pair_files
from twintext.sources.tables import read_table


def _read_pair_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "train_pairs"), read_table(
        spark, data_dir, "test_pairs"
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and missing-value markers to be filled, per split, column and marker."""
    return corpus.count_missing(*_read_pair_tables(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test pair counts and the class balance."""
    return corpus.split_sizes(*_read_pair_tables(spark, data_dir))


def pair_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's text (missing values filled), label and row number, train pairs first."""
    numbered_pairs = corpus.with_row_numbers(
        read_corpus(spark, data_dir).drop("q1", "q2")
    )
    return numbered_pairs.select(*PAIR_KEY, "row_no", "text", "label")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each train pair a deterministic cross-validation fold, shared by all models."""
    return assign_folds(read_split(spark, data_dir, TRAIN)).assignment.drop("split")


def fold_split_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the splits for non-Spark trainers, partitioned by fold and role, and read them back."""
    train = read_split(spark, data_dir, TRAIN)
    results = open_results(spark, output_dir)
    splits = (
        assign_folds(train)
        .roles(train)
        .select("fold", "pair_id", "role", "text", "label")
    )
    results.write_table("folds", splits, "fold", "role")
    stored_splits = spark.read.schema(splits.schema).parquet(
        results.output("folds").current()
    )
    return stored_splits.select(*splits.columns)


def pair_tsv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the train pairs as TSV files without IDs and read them back."""
    output = open_results(spark, output_dir).output("pair_files")
    with output.publish() as folder:
        write_pair_files(read_table(spark, data_dir, "train_pairs"), folder)
    return read_pair_records(spark, output.current())
