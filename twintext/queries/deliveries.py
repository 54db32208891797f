"""Queries that load, validate and upsert delivered pair files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.operators.corpus import TEST, TRAIN, filter_split
from twintext.operators.deliveries import (
    DELIVERY_LINE,
    FILE_LINE,
    PAIR_FIELDS,
    filter_by_deliveries,
    exclude_deliveries,
    get_latest_deliveries,
    validate_deliveries,
)
from twintext.operators.ordering import number_within_groups
from twintext.plans.file_scoring import score_pair_lines
from twintext.queries.inputs import open_results, resolve_output_folder
from twintext.sources.tables import read_table
from twintext.stores.pairs import DeliveryStore, LatestFileStore, LatestLineStore


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_lines").filter(
        F.col("split").isin(TRAIN, TEST)
    )


def _load_split(
    spark: SparkSession, data_dir: str, output_dir: str | None, split: str
) -> DataFrame:
    store = DeliveryStore(spark, resolve_output_folder(spark, output_dir))
    store.load(filter_split(_read_lines(spark, data_dir), split))
    return filter_split(store.read(), split).select(
        *DELIVERY_LINE, "status", *PAIR_FIELDS
    )


def load_train_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the train lines of all deliveries and return both valid and quarantined rows."""
    return _load_split(spark, data_dir, output_dir, TRAIN)


def load_test_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the test lines and return both valid and quarantined rows, numbered per delivery."""
    lines = _load_split(spark, data_dir, output_dir, TEST)
    numbered_lines = number_within_groups(lines, ["delivery_id"], ["line_no"], "row_no")
    return numbered_lines.select(*DELIVERY_LINE, "row_no", "status", "q1", "q2")


def pair_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality report for each delivery, for review before training."""
    return validate_deliveries(_read_lines(spark, data_dir))


def pair_line_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each file's lowest-numbered delivery, then upsert the rest by file and line number."""
    lines = _read_lines(spark, data_dir)
    store = LatestLineStore(spark, resolve_output_folder(spark, output_dir))
    initial_deliveries = lines.groupBy("file_name").agg(
        F.min("delivery_id").alias("delivery_id")
    )
    store.merge(filter_by_deliveries(lines, initial_deliveries))
    store.merge(exclude_deliveries(lines, initial_deliveries))
    return store.read().select(*FILE_LINE, "delivery_id", *PAIR_FIELDS, "n_versions")


def pair_file_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each file's previous delivery with its latest and return the line-level diff."""
    lines = _read_lines(spark, data_dir)
    store = LatestFileStore(spark, resolve_output_folder(spark, output_dir))
    store.replace(exclude_deliveries(lines, get_latest_deliveries(lines)))
    return store.changes(store.replace(lines))


def files_to_scores_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the TF-IDF model on each file's latest delivery and score every test file."""
    lines = read_table(spark, data_dir, "pair_lines")
    latest_lines = filter_by_deliveries(
        lines, get_latest_deliveries(lines)
    ).dropDuplicates(DELIVERY_LINE)
    return score_pair_lines(latest_lines, open_results(spark, output_dir))
