"""Parquet tables that jobs append to or upsert into.

Each write is committed atomically as a version containing only that write's rows. Streaming jobs
derive the version number from the micro-batch id, which makes replays idempotent.

To keep reads fast, every ``MERGE_FAN_IN`` versions are compacted into one directory, and those
directories are compacted in tiers with the same fan-in. Each row is therefore rewritten only a few
times, even in a long-running job.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twintext.runtime import create_local_dataframe, materialize
from twintext.sources.versions import VersionedFolder

MERGE_FAN_IN = 32
_VERSION = "_version"


class StoredTable:
    """A Parquet table made up of all versions committed under a path."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.spark = spark
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, {_VERSION} bigint"
        self._changes = VersionedFolder(spark, f"{path}/changes")
        self._merged = VersionedFolder(spark, f"{path}/merged")

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._resolve(self.folders()).select(*self.columns)

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return version in self._changes.versions()

    def latest_version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return self._changes.latest_number()

    def folders(self, after: int = 0) -> list[str]:
        """Return the fewest directories needed to read the versions newer than ``after``."""
        compacted = self._merged.versions()
        paths = []
        max_uncovered = math.inf
        for version, change_path in reversed(self._changes.versions().items()):
            if after < version <= max_uncovered:
                paths.append(compacted.get(version, change_path))
                max_uncovered = version - (
                    _get_compaction_span(version) if version in compacted else 1
                )
        return paths

    def _publish(self, df: DataFrame, version: int | None) -> None:
        committed = self._changes.versions()
        version = max(committed, default=0) + 1 if version is None else version
        if version in committed:
            return
        versioned_df = df.select(
            *self.columns, F.lit(version).cast("bigint").alias(_VERSION)
        )
        with self._changes.publish(version) as path:
            versioned_df.write.parquet(path)
        span = _get_compaction_span(version)
        if span > 1 and list(committed)[1 - span :] == list(
            range(version - span + 1, version)
        ):
            with self._merged.publish(version) as path:
                self._resolve(self.folders(after=version - span)).write.parquet(path)

    def _resolve(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(*paths)


class AppendOnlyTable(StoredTable):
    """A table whose rows are immutable once written."""

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows whose keys are known to be new. No-op if ``version`` is already committed."""
        self._publish(df, version)

    def append_missing(self, df: DataFrame) -> None:
        """Append rows whose key is not in the table yet. ``df`` must already be deduplicated.

        Only existing rows within the input's min/max range of the first key column are read.
        """
        df, key_col = materialize(df), F.col(self.key[0])
        in_range = (
            key_col.between(*df.agg(F.min(key_col), F.max(key_col)).first())
            | key_col.isNull()
        )
        existing_keys_df = self.read().filter(in_range).select(*self.key)
        join_condition = [
            df[name].eqNullSafe(existing_keys_df[name]) for name in self.key
        ]
        self.append(df.join(existing_keys_df, join_condition, "left_anti"))


class UpsertTable(StoredTable):
    """A table with one row per key and last-write-wins semantics."""

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace one row per key. No-op if ``version`` is already committed."""
        self._publish(df, version)

    def _resolve(self, paths: list[str]) -> DataFrame:
        df = super()._resolve(paths)
        if len(paths) <= 1:
            return df
        latest_cols = (
            F.max_by(name, _VERSION).alias(name) for name in df.drop(*self.key).columns
        )
        return df.groupBy(*self.key).agg(*latest_cols)


class CountTable(StoredTable):
    """A table with one row per key, whose ``total`` column is summed across all versions.

    Other columns keep their latest values. Increments are written without reading earlier ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        total: str,
    ):
        if VersionedFolder(spark, f"{path}/changes").versions():
            raise ValueError(
                f"{path} holds totals, not increments; count again into a new folder"
            )
        super().__init__(spark, f"{path}/increments", schema, key)
        self._total = total

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Write one increment per key. No-op if ``version`` is already committed."""
        self._publish(df, version)

    def _resolve(self, paths: list[str]) -> DataFrame:
        df = super()._resolve(paths)
        if len(paths) <= 1:
            return df
        other_cols = df.drop(*self.key, self._total).columns
        latest_cols = (F.max_by(name, _VERSION).alias(name) for name in other_cols)
        # One partition per input file keeps tasks about as large as the writers', avoiding spill.
        grouped = df.repartition(max(1, len(df.inputFiles())), *self.key).groupBy(
            *self.key
        )
        return grouped.agg(F.sum(self._total).alias(self._total), *latest_cols)


def _get_compaction_span(version: int) -> int:
    """Return how many versions to compact: the largest power of the fan-in dividing ``version``."""
    span = 1
    while version and version % (span * MERGE_FAN_IN) == 0:
        span *= MERGE_FAN_IN
    return span
