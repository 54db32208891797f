"""Parse and validate the lines of delivered question-pair files.

Input rows have ``delivery_id, file_name, split, line_no, line, delivered_at``; a delivery is one
upload of one file. Train lines have the fields q1, q2 and label; test lines have only q1 and q2.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintext.functions.text import fill_missing
from twintext.functions.tsv import has_valid_quoting, split_raw_fields, unquote_field
from twintext.operators.corpus import TEST, TRAIN
from twintext.operators.joins import lookup_join
from twintext.runtime import materialize
from twintext.settings import TextSettings

DELIVERY_LINE = ["delivery_id", "line_no"]
FILE_LINE = ["file_name", "line_no"]
FILE_DELIVERY = ["file_name", "delivery_id"]
PAIR_FIELDS = ["q1", "q2", "label"]
OK, EMPTY = "ok", "empty"
REJECTION_REASONS = ("bad_quote", "extra_fields", "bad_label")


def parse_lines(lines: DataFrame, settings: TextSettings = TextSettings()) -> DataFrame:
    """Add ``status`` and, for valid lines, ``q1``, ``q2`` and ``label`` with missing values filled.

    The status is empty, the first of the ``REJECTION_REASONS`` that applies, or ok. Lines with an
    unknown split are dropped. Supports both batch and streaming DataFrames.
    """
    line = F.col("line")
    fields = F.col("fields")
    is_train = F.col("split") == TRAIN
    q1, q2, label = (unquote_field(F.get(fields, i)) for i in range(3))
    label = F.when(is_train, fill_missing(label, "0"))
    status = (
        F.when(line == "", EMPTY)
        .when(~has_valid_quoting(line, fields), "bad_quote")
        .when(F.size(fields) > F.when(is_train, 3).otherwise(2), "extra_fields")
        .when(~label.isin("0", "1"), "bad_label")
        .otherwise(OK)
    )
    values = {
        "q1": fill_missing(q1, settings.fill),
        "q2": fill_missing(q2, settings.fill),
        "label": (label == "1").cast("int"),
    }
    return (
        lines.filter(F.col("split").isin(TRAIN, TEST))
        # The explode blocks predicate pushdown, which would repeat the regex per field reference.
        .withColumn("fields", F.explode(F.array(split_raw_fields(line))))
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == OK, value)
                for name, value in values.items()
            }
        )
        .drop("fields")
    )


def parse_distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by delivery and line number, then apply ``parse_lines``."""
    return parse_lines(lines.dropDuplicates(DELIVERY_LINE))


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a valid pair."""
    return parsed.filter(F.col("status") == OK)


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation and should be quarantined."""
    return parsed.filter(F.col("status").isin(*REJECTION_REASONS))


def validate_deliveries(lines: DataFrame) -> DataFrame:
    """Count each delivery's lines by status; ``passed`` requires a valid pair and no rejections."""
    parsed = parse_lines(lines.groupBy(*DELIVERY_LINE, "split", "line").count())
    statuses = (EMPTY, *REJECTION_REASONS, OK)
    report = parsed.groupBy("delivery_id").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.col("count") - 1).alias("n_repeats"),
        *(
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in statuses
        ),
        F.count_if(F.col("label") == 1).alias("n_matches"),
    )
    has_no_rejections = F.col("n_ok") + F.col("n_empty") == F.col("n_lines")
    return report.withColumn("passed", has_no_rejections & (F.col("n_ok") > 0))


def get_latest_deliveries(lines: DataFrame) -> DataFrame:
    """Return each file's latest delivery by ``delivered_at``, breaking ties by highest id."""
    latest = F.max(F.struct("delivered_at", "delivery_id")).alias("newest")
    return lines.groupBy("file_name").agg(latest).select("file_name", "newest.*")


def filter_by_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the lines that belong to the given deliveries."""
    return lookup_join(
        lines,
        materialize(deliveries.select(*FILE_DELIVERY)),
        FILE_DELIVERY,
        "left_semi",
    )


def exclude_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the lines that do not belong to the given deliveries."""
    return lookup_join(
        lines,
        materialize(deliveries.select(*FILE_DELIVERY)),
        FILE_DELIVERY,
        "left_anti",
    )


def compare_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff pairs by file and line number, returning the ``change`` type and any new values."""

    def pack_fields(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.select(*FILE_LINE, F.struct(*PAIR_FIELDS).alias(name))

    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(
            (F.col("old.q1") != F.col("new.q1")) | (F.col("old.q2") != F.col("new.q2")),
            "text_changed",
        )
        .when(~F.col("old.label").eqNullSafe(F.col("new.label")), "relabelled")
        .otherwise("same")
    )
    joined = pack_fields(old, "old").join(pack_fields(new, "new"), FILE_LINE, "full")
    return joined.select(*FILE_LINE, change_type.alias("change"), "new.*")
