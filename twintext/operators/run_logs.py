"""Parse training logs into tables of metrics, stage durations and run states.

Input rows have the columns ``log_id, line_no, line``. A run spans from a ``Start`` entry up to the
next one in the same file. Runs are assigned using running maxima computed over slices of each
file, so a single large log file does not become a bottleneck.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.operators.ordering import running_maxima

LINE_KEY = ["log_id", "line_no"]
ENTRY_SCHEMA = "log_id bigint, line_no bigint, logged_at timestamp_ntz, level string, message string"

_ENTRY_PATTERN = r"(?s)\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - trainer - (INFO|WARNING|ERROR) - (.*)"
_TIMESTAMP_LENGTH = len("2024-01-31 23:59:59,999")
_COUNT = r"(\d{1,9})"
_FIGURE = r"(\d+\.\d+|nan)"
_NAME = r"([^ ]+)"
# Patterns for the INFO messages logged by the trainer.
_MESSAGE_PATTERNS = {
    "start": f"Start {_NAME}",
    "stage": f"Stage {_NAME}",
    "train_size": f"Train size: {_COUNT}",
    "test_size": f"Test size: {_COUNT}",
    "fold": f"Fold {_COUNT}",
    "epoch": f"Epoch {_COUNT}, Loss: {_FIGURE}, Val AUC: {_FIGURE}",
    "fold_auc": f"Fold {_COUNT} AUC: {_FIGURE}",
    "mean_auc": f"Mean AUC: {_FIGURE} ± {_FIGURE}",
    "saved": f"Saved {_NAME}",
}
# Maps each metric to its message type and regex capture group.
_METRICS = {
    "train_size": ("train_size", 1),
    "test_size": ("test_size", 1),
    "loss": ("epoch", 2),
    "val_auc": ("epoch", 3),
    "fold_auc": ("fold_auc", 2),
    "mean_auc": ("mean_auc", 1),
    "std_auc": ("mean_auc", 2),
}


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming lines into deduplicated log entries with valid timestamps."""
    timestamp_str = F.replace(
        F.substring("line", 1, _TIMESTAMP_LENGTH), F.lit(","), F.lit(".")
    )
    entries = lines.filter(F.col("line").rlike(_ENTRY_PATTERN)).select(
        *LINE_KEY,
        timestamp_str.try_cast("timestamp_ntz").alias("logged_at"),
        F.regexp_extract("line", _ENTRY_PATTERN, 1).alias("level"),
        F.regexp_extract("line", _ENTRY_PATTERN, 2).alias("message"),
    )
    return entries.filter(F.col("logged_at").isNotNull()).dropDuplicates(LINE_KEY)


def _extract_value(message_type: str, group_index: int = 1) -> Column:
    """Extract a capture group as a string from INFO messages of the given type; null otherwise."""
    value = F.regexp_extract(
        "message", rf"\A{_MESSAGE_PATTERNS[message_type]}\z", group_index
    )
    return F.when(F.col("level") == "INFO", F.nullif(value, F.lit("")))


def _assign_runs(entries: DataFrame, **fill_cols: Column) -> DataFrame:
    """Add a ``run`` struct with the line number, model and timestamp of the run's Start entry.

    Entries outside a run are dropped. Each struct in ``fill_cols`` must have ``line_no`` as its
    first field and is forward-filled into ``<name>_before``, which holds its latest value from an
    earlier line of the same file.
    """
    model = _extract_value("start")
    start = F.when(
        model.isNotNull(), F.struct("line_no", model.alias("model"), "logged_at")
    )
    marked = entries.withColumns({"start": start, **fill_cols})
    filled = running_maxima(marked, ["log_id"], ["line_no"], ["start", *fill_cols])
    return filled.withColumn("run", F.coalesce("start", "start_before")).dropna(
        subset="run"
    )


def extract_metrics(entries: DataFrame) -> DataFrame:
    """Return one row per logged dataset size, loss or AUC, with its run, fold and epoch."""
    fold = _extract_value("fold").cast("int")
    fold_start = F.when(fold.isNotNull(), F.struct("line_no", fold.alias("fold")))
    run_entries = _assign_runs(entries, opened=fold_start)
    epoch = _extract_value("epoch").cast("int")
    is_fold_epoch = epoch.isNotNull() & (
        F.col("opened_before.line_no") > F.col("run.line_no")
    )
    metrics = (
        F.struct(F.lit(metric).alias("metric"), _extract_value(*source).alias("text"))
        for metric, source in _METRICS.items()
    )
    metrics = run_entries.select("*", F.inline(F.array(*metrics))).filter(
        F.col("text").isNotNull()
    )
    return metrics.select(
        *LINE_KEY,
        "metric",
        F.col("run.line_no").alias("run_line"),
        "run.model",
        F.when(is_fold_epoch, F.col("opened_before.fold"))
        .otherwise(_extract_value("fold_auc").cast("int"))
        .alias("fold"),
        epoch.alias("epoch"),
        F.nullif(F.col("text"), F.lit("nan")).cast("double").alias("value"),
        "logged_at",
    )


def stage_durations(entries: DataFrame) -> DataFrame:
    """Aggregate start counts, finish counts and durations in seconds per model and stage.

    A stage ends when the run's next stage or its summary begins. Negative durations, caused by the
    clock moving backwards, are clamped to 0.
    """
    stage = F.coalesce(
        _extract_value("stage"), F.when(_extract_value("fold").isNotNull(), "fold")
    )
    boundaries = entries.withColumn("stage", stage)
    boundaries = boundaries.filter(
        F.coalesce(
            "stage", _extract_value("mean_auc"), _extract_value("start")
        ).isNotNull()
    )
    run_entries = _assign_runs(
        boundaries, border=F.struct("line_no", "stage", "logged_at")
    )

    elapsed = (F.col("logged_at") - F.col("border_before.logged_at")).cast(
        "decimal(18, 3)"
    )
    start_event = F.struct("stage", F.lit(None).cast("double").alias("seconds"))
    end_event = F.struct(
        F.when(F.col("start").isNull(), F.col("border_before.stage")).alias("stage"),
        F.greatest(elapsed.cast("double"), F.lit(0.0)).alias("seconds"),
    )
    events = run_entries.select(
        "run.model", F.inline(F.array(start_event, end_event))
    ).dropna(subset="stage")
    return events.groupBy("model", "stage").agg(
        F.count_if(F.col("seconds").isNull()).alias("n_started"),
        F.count("seconds").alias("n_finished"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def run_states(entries: DataFrame) -> DataFrame:
    """Return each run's start time, last entry time, completed fold count and ``status``."""
    status = (
        F.when(F.count(_extract_value("saved")) > 0, "saved")
        .when(F.bool_or(F.col("level") == "ERROR"), "failed")
        .otherwise("unfinished")
    )
    return (
        _assign_runs(entries)
        .groupBy(
            "log_id",
            F.col("run.line_no").alias("run_line"),
            "run.model",
            F.col("run.logged_at").alias("started_at"),
        )
        .agg(
            F.max_by("logged_at", "line_no").alias("last_at"),
            F.count_distinct(_extract_value("fold_auc").cast("int"))
            .cast("int")
            .alias("folds_done"),
            status.alias("status"),
        )
    )
