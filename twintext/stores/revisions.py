"""A table of the latest revision per key that tolerates out-of-order and duplicate input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.operators.joins import lookup_join
from twintext.runtime import materialize
from twintext.sources.stored_tables import AppendOnlyTable, UpsertTable


class LatestRevisionTable:
    """Keeps the latest revision per ``key``, ordered by the ``recency`` columns.

    The ``count_as`` column holds the number of distinct ``count_distinct`` values per key. Exact
    counts with duplicate input require a revision history. A merge appends to the history first and
    then recomputes the affected keys, so an interrupted merge can safely be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        key: Sequence[str],
        recency: Sequence[str],
        count_distinct: str,
        count_as: str,
    ):
        self._history = AppendOnlyTable(
            spark, f"{path}/history", schema, [*key, *recency]
        )
        self._current = UpsertTable(
            spark, f"{path}/current", f"{schema}, {count_as} bigint", key
        )
        value_columns = [
            name for name in self._history.columns if name not in self._history.key
        ]
        self._newest = F.max(F.struct(*recency, *value_columns)).alias("newest")
        self._count = F.count_distinct(count_distinct).alias(count_as)

    def merge(self, revisions: DataFrame) -> None:
        """Upsert the revisions. A revision older than the current row only affects the count."""
        key = self._current.key
        revisions = revisions.select(*self._history.columns).dropDuplicates(
            self._history.key
        )
        revisions = materialize(revisions)
        affected_keys = materialize(revisions.select(*key).distinct())
        existing = materialize(
            lookup_join(self._history.read(), affected_keys, key, "left_semi")
        )
        self._history.append(revisions.join(existing, self._history.key, "left_anti"))
        merged = (
            existing.unionByName(revisions).groupBy(*key).agg(self._newest, self._count)
        )
        self._current.upsert(merged.select("*", "newest.*"))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current.read()
