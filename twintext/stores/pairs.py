"""Stores for delivered pair files: full history, latest version per line, and latest per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.operators.deliveries import (
    DELIVERY_LINE,
    FILE_LINE,
    OK,
    filter_accepted,
    compare_pairs,
    filter_by_deliveries,
    get_latest_deliveries,
    parse_distinct_lines,
    parse_lines,
    filter_rejected,
)
from twintext.runtime import run_concurrently, materialize
from twintext.sources.stored_tables import AppendOnlyTable, UpsertTable
from twintext.stores.revisions import LatestRevisionTable

_DELIVERY_SCHEMA = "file_name string, delivery_id bigint, delivered_at timestamp_ntz"
_PAIR_SCHEMA = (
    f"{_DELIVERY_SCHEMA}, split string, line_no bigint, q1 string, q2 string, label int"
)
_REJECTED_SCHEMA = (
    f"{_DELIVERY_SCHEMA}, split string, line_no bigint, line string, status string"
)


class DeliveryStore:
    """Stores all accepted lines in ``pairs`` and rejected ones, with reasons, in ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        self.pairs = AppendOnlyTable(
            spark, f"{path}/pairs", _PAIR_SCHEMA, DELIVERY_LINE
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{path}/quarantine", _REJECTED_SCHEMA, DELIVERY_LINE
        )

    def load(self, lines: DataFrame) -> None:
        """Append lines that are not already stored, skipping empty lines."""
        parsed = materialize(parse_distinct_lines(lines))
        run_concurrently(
            lines.sparkSession,
            [
                lambda: self.pairs.append_missing(filter_accepted(parsed)),
                lambda: self.quarantine.append_missing(filter_rejected(parsed)),
            ],
        )

    def read(self) -> DataFrame:
        """Return the union of accepted and rejected lines, each with its ``status``."""
        pairs = self.pairs.read().withColumn("status", F.lit(OK))
        return pairs.unionByName(self.quarantine.read(), allowMissingColumns=True)


class LatestLineStore:
    """Stores the latest valid pair per file and line; malformed or missing lines delete no rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._pairs = LatestRevisionTable(
            spark,
            path,
            _PAIR_SCHEMA,
            key=FILE_LINE,
            recency=["delivered_at", "delivery_id"],
            count_distinct="delivery_id",
            count_as="n_versions",
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert the valid lines. Deliveries may arrive out of order."""
        self._pairs.merge(filter_accepted(parse_lines(lines)))

    def read(self) -> DataFrame:
        """Return the current pairs with their delivery metadata and ``n_versions``."""
        return self._pairs.read()


class LatestFileStore:
    """Exposes only the pairs from the latest delivery of each file.

    A file is replaced by appending the new delivery's pairs and then updating its delivery pointer.
    Other files are not rewritten, and the replacement is atomic for readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._pairs = AppendOnlyTable(
            spark, f"{path}/pairs", _PAIR_SCHEMA, DELIVERY_LINE
        )
        self._files = UpsertTable(
            spark, f"{path}/files", _DELIVERY_SCHEMA, ["file_name"]
        )

    def replace(self, lines: DataFrame) -> DataFrame:
        """Replace each file with its latest delivery in ``lines``, if newer than the stored one.

        Returns the replacements made: ``file_name``, ``delivery_id`` and ``replaced_id``.
        """
        recency = F.struct("delivered_at", "delivery_id")
        stored = self._files.read().select("file_name", recency.alias("stored"))
        replacements = materialize(
            get_latest_deliveries(lines)
            .join(stored, "file_name", "left")
            .filter(F.col("stored").isNull() | (recency > F.col("stored")))
            .withColumn("replaced_id", F.col("stored.delivery_id"))
        )
        self._pairs.append_missing(
            filter_accepted(
                parse_distinct_lines(filter_by_deliveries(lines, replacements))
            )
        )
        self._files.upsert(replacements)
        return replacements.select("file_name", "delivery_id", "replaced_id")

    def changes(self, replacements: DataFrame) -> DataFrame:
        """Return the line-level diff for the given replacements."""
        pairs = self._pairs.read()
        replaced = replacements.select(
            "file_name", F.col("replaced_id").alias("delivery_id")
        )
        return compare_pairs(
            filter_by_deliveries(pairs, replaced),
            filter_by_deliveries(pairs, replacements),
        )

    def read(self) -> DataFrame:
        """Return the pairs from each file's current delivery."""
        return filter_by_deliveries(self._pairs.read(), self._files.read())
