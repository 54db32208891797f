"""Streaming jobs that monitor training runs through their outputs and logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.functions.scores import cross_entropy
from twintext.operators.joins import lookup_join
from twintext.operators.run_logs import (
    ENTRY_SCHEMA,
    LINE_KEY,
    parse_entries,
    run_states,
)
from twintext.operators.run_outputs import OUTPUT_KEY, with_margins
from twintext.runtime import materialize
from twintext.sources.stored_tables import AppendOnlyTable, UpsertTable
from twintext.streaming.base import StreamJob

_RUN_HOUR_KEYS = ["run_id", "hour_start"]


class HourlyLoss(StreamJob):
    """Tracks validation output count, invalid output count and mean loss per run and clock hour."""

    def __init__(self, spark: SparkSession, path: str, labels: DataFrame):
        self._labels = labels
        schema = "run_id bigint, hour_start timestamp_ntz, n_rows bigint, n_broken bigint, loss double"
        self._sums = AppendOnlyTable(spark, f"{path}/sums", schema, _RUN_HOUR_KEYS)
        super().__init__(spark, path, [self._sums])

    def transform(self, stream: DataFrame) -> DataFrame:
        # Avoid date_trunc, which is affected by the session time zone and its DST gaps.
        midnight = F.col("emitted_at").cast("date").cast("timestamp_ntz")
        hour_start = midnight + F.make_dt_interval(hours=F.hour("emitted_at"))
        outputs = with_margins(stream, "valid").dropDuplicates(OUTPUT_KEY)
        return outputs.select(
            "run_id", hour_start.alias("hour_start"), "pair_id", "margin"
        )

    def write(self, batch: DataFrame, version: int) -> None:
        """Append the batch's partial aggregates, reading only labels in its ``pair_id`` range."""
        outputs = materialize(batch)
        id_range = outputs.agg(F.min("pair_id"), F.max("pair_id")).first()
        labelled = outputs.join(
            self._labels.filter(F.col("pair_id").between(*id_range)), "pair_id"
        )
        partial_sums = labelled.groupBy(*_RUN_HOUR_KEYS).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("margin").isNull()).alias("n_broken"),
            F.sum(cross_entropy(F.col("margin"), F.col("label"))).alias("loss"),
        )
        self._sums.append(partial_sums, version)

    def result(self) -> DataFrame:
        n_rows = F.sum("n_rows")
        n_invalid = F.sum("n_broken")
        mean_loss = F.try_divide(F.sum("loss"), n_rows - n_invalid).alias("mean_loss")
        by_hour = self._sums.read().groupBy(*_RUN_HOUR_KEYS)
        return by_hour.agg(
            n_rows.alias("n_rows"), n_invalid.alias("n_broken"), mean_loss
        )


class RunStatus(StreamJob):
    """Tracks each logged run's status (scores saved, failed or unfinished) and completed folds.

    A late Start entry splits a run in two, which an incremental aggregate cannot handle. The job
    therefore stores the entries and recomputes the runs that new lines may affect.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "log_id bigint, run_line bigint, model string, started_at timestamp_ntz, "
            "last_at timestamp_ntz, folds_done int, status string"
        )
        self._entries = AppendOnlyTable(
            spark, f"{path}/entries", ENTRY_SCHEMA, LINE_KEY
        )
        self._runs = UpsertTable(spark, f"{path}/runs", schema, ["log_id", "run_line"])
        super().__init__(spark, path, [self._entries, self._runs])

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_entries(stream)

    def write(self, batch: DataFrame, version: int) -> None:
        new_entries = materialize(batch)
        self._entries.append(new_entries, version)
        # Predicate pushdown uses file statistics to skip logs that have ended.
        min_log_id = new_entries.agg(F.min("log_id")).first()[0]
        recent_entries = self._entries.read().filter(F.col("log_id") >= min_log_id)
        entries = lookup_join(
            recent_entries, self._first_affected_lines(new_entries), ["log_id"]
        )
        affected = entries.filter(F.col("line_no") >= F.col("from_line")).drop(
            "from_line"
        )
        self._runs.upsert(run_states(affected), version)

    def result(self) -> DataFrame:
        return self._runs.read()

    def _first_affected_lines(self, new_entries: DataFrame) -> DataFrame:
        """Return each updated log's ``from_line``: the start of its first new entry's run."""
        first_new = new_entries.groupBy("log_id").agg(
            F.min("line_no").alias("first_new")
        )
        preceding_start = F.when(
            F.col("run_line") <= F.col("first_new"), F.col("run_line")
        )
        from_line = F.coalesce(F.max(preceding_start), F.min("first_new")).alias(
            "from_line"
        )
        known_runs = first_new.join(self._runs.read(), "log_id", "left")
        return materialize(known_runs.groupBy("log_id").agg(from_line))
