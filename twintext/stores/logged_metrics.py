"""Storage for metrics extracted from training logs."""

from pyspark.sql import DataFrame, SparkSession

from twintext.operators.run_logs import LINE_KEY, extract_metrics, parse_entries
from twintext.sources.stored_tables import AppendOnlyTable

_SCHEMA = (
    "log_id bigint, line_no bigint, metric string, run_line bigint, model string, fold int, "
    "epoch int, value double, logged_at timestamp_ntz"
)


class LoggedMetricStore:
    """An append-only store with one row per log, line and metric."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendOnlyTable(spark, path, _SCHEMA, [*LINE_KEY, "metric"])

    def load(self, lines_df: DataFrame) -> None:
        """Extract metrics from whole log files and append only those not already stored."""
        self._table.append_missing(extract_metrics(parse_entries(lines_df)))

    def read(self) -> DataFrame:
        """Return all stored metrics."""
        return self._table.read()
