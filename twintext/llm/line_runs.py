"""Incremental index of a corpus's line hashes, stored as LSM-style levels of sorted runs."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.runtime import create_local_dataframe, materialize
from twintext.sources.versions import VersionedFolder

LINE_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high bigint, hash_low bigint, n_docs bigint, owner bigint"


class LineHashIndex:
    """Maps each line hash to its document count and owner document.

    Each batch adds a run at level 0. When a level reaches ``fan_out`` runs, they are compacted into
    one run at the next level. The run counts per level therefore match the digits of the batch
    count in base ``fan_out``, and each entry is rewritten O(log n) times over n batches.

    Runs are stored as Parquet, bucketed and sorted by hash, so joining a batch against them does
    not shuffle them. A run becomes visible only once published, so a failed batch is safe to retry.
    ``n_buckets`` (default: the shuffle partition count) and ``fan_out`` are fixed at creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n_buckets: int | None = None,
        fan_out: int = 4,
    ):
        if fan_out < 2:
            raise ValueError("a compaction needs at least two runs")
        self._spark = spark
        self._folder = VersionedFolder(spark, folder)
        if not self._folder.versions():
            layout = (
                n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
                fan_out,
            )
            with self._folder.publish(0) as path:
                create_local_dataframe(
                    spark, [layout], "n_buckets int, fan_out int"
                ).write.parquet(path)
        self.n_buckets, self.fan_out = spark.read.parquet(
            self._folder.versions()[0]
        ).first()

    def levels(self) -> dict[int, int]:
        """Return the level of each active run, keyed by the number of the batch that wrote it."""
        return self._levels_after(self._folder.latest_number())

    def add(self, line_hashes: DataFrame, batch_no: int | None = None) -> None:
        """Add a batch of line hashes, each with the ``doc_key`` of its document.

        A new hash is owned by the largest ``doc_key`` containing it in the batch. Batches must not
        share documents. They are numbered from 1, and re-adding a batch number is a no-op.
        """
        next_batch_no = self._folder.latest_number() + 1
        if batch_no is not None and batch_no < next_batch_no:
            return
        if batch_no not in (None, next_batch_no):
            raise ValueError(
                f"batch {next_batch_no} must be added before batch {batch_no}"
            )
        runs = {version: self._read(version) for version in self.levels()}
        aggregations = F.count_distinct("doc_key").alias("n_docs"), F.max(
            "doc_key"
        ).alias("owner")
        batch_stats = materialize(
            line_hashes.groupBy(*LINE_HASH_COLUMNS).agg(*aggregations)
        )
        new_hashes = reduce(
            lambda acc, run: acc.join(
                run.hint("merge"), LINE_HASH_COLUMNS, "left_anti"
            ),
            runs.values(),
            batch_stats.drop("n_docs").repartition(self.n_buckets, *LINE_HASH_COLUMNS),
        )
        batch_entries = batch_stats.drop("owner").unionByName(
            new_hashes, allowMissingColumns=True
        )
        runs_to_compact = (
            runs[version]
            for version in runs.keys() - self._levels_after(next_batch_no).keys()
        )
        entries = reduce(DataFrame.unionByName, runs_to_compact, batch_entries)
        with self._folder.publish(next_batch_no) as path:
            self._write(
                _merge_entries(entries.repartition(self.n_buckets, *LINE_HASH_COLUMNS)),
                path,
            )

    def entries(self) -> DataFrame:
        """Merge all active runs into one row per hash, with its ``n_docs`` and ``owner``."""
        empty_df = create_local_dataframe(self._spark, [], _RUN_SCHEMA)
        return _merge_entries(
            reduce(DataFrame.union, map(self._read, self.levels()), empty_df)
        )

    def _levels_after(self, n_batches: int) -> dict[int, int]:
        levels, level = {}, 0
        while n_batches:
            while n_batches % self.fan_out ** (level + 1):
                levels[n_batches] = level
                n_batches -= self.fan_out**level
            level += 1
        return levels

    # Spark keeps bucketing metadata only in the catalog, so a run is temporarily registered as an
    # external table for writing or query planning. Dropping the table does not delete the files.

    def _write(self, entries: DataFrame, path: str) -> None:
        table_name = f"line_run_{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self.n_buckets, *LINE_HASH_COLUMNS).sortBy(
            *LINE_HASH_COLUMNS
        )
        writer.saveAsTable(table_name, "parquet", path=path)
        self._spark.sql(f"DROP TABLE {table_name}")

    def _read(self, version: int) -> DataFrame:
        table_name = f"line_run_{uuid.uuid4().hex}"
        bucket_cols = ", ".join(LINE_HASH_COLUMNS)
        location = (
            self._folder.versions()[version].replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY ({bucket_cols}) "
            f"SORTED BY ({bucket_cols}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )
        run = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return run


def _merge_entries(entries: DataFrame) -> DataFrame:
    aggregations = F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner")
    return entries.groupBy(*LINE_HASH_COLUMNS).agg(*aggregations)
