"""Read and write headerless TSV pair files with columns q1, q2 and an optional label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.functions.text import fill_missing
from twintext.functions.tsv import (
    has_unclosed_quote,
    has_valid_quoting,
    split_raw_fields,
    record,
    unquote_field,
)
from twintext.operators.ordering import (
    number_within_groups,
    running_maxima,
    running_sums,
)
from twintext.settings import TextSettings
from twintext.sources.text_files import (
    FILE_ORDER_COLUMNS,
    with_file_order,
    write_sorted_lines,
)


def write_pair_files(pairs_df: DataFrame, path: str) -> None:
    """Write labelled pairs to a new directory, sorted by ``pair_id`` and without the id column."""
    line = record(F.col("q1"), F.col("q2"), F.col("label").cast("string"))
    write_sorted_lines(pairs_df, "pair_id", line, path)


def read_pair_records(
    spark: SparkSession,
    path: str,
    labelled: bool = True,
    settings: TextSettings = TextSettings(),
) -> DataFrame:
    """Parse well-formed pair files, fill missing values and add a 1-based ``row_no`` across files.

    Records end with an unquoted LF or CRLF; quoted line breaks are part of the field. Blank lines
    are skipped, and invalid quoting raises an error. Files of any size are read in parallel, but
    ``read_pair_lines`` takes fewer passes if there are no multiline fields.
    """
    lines_df = with_file_order(
        spark.read.schema("line string").text(path, lineSep="\n")
    )
    records_df = _merge_lines_into_records(_flag_continuation_lines(lines_df))
    text = F.regexp_replace("record", r"\r\z", "")
    quoting_error = F.raise_error(
        F.format_string("record %d is badly quoted", "row_no")
    )
    fields = F.when(
        has_valid_quoting(text, split_raw_fields(text)), split_raw_fields(text)
    ).otherwise(quoting_error)
    q1, q2, label = (unquote_field(F.get("fields", i)) for i in range(3))
    return records_df.withColumn("fields", fields).select(
        "row_no",
        fill_missing(q1, settings.fill).alias("q1"),
        fill_missing(q2, settings.fill).alias("q2"),
        F.when(F.lit(labelled), fill_missing(label, "0").cast("int")).alias("label"),
    )


def _flag_continuation_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``continues`` flag for lines that start inside a quoted field.

    Each line preserves the quote state, toggles it, or resets it to a value independent of the
    previous state. The state can therefore be derived from the last reset and the number of
    toggles since.
    """
    unclosed_if_outside = has_unclosed_quote(F.col("line"))
    unclosed_if_inside = has_unclosed_quote(F.concat(F.lit('"'), "line"))
    transitions = {
        "flips": (unclosed_if_outside & ~unclosed_if_inside).cast("int"),
        "sets": F.when(
            unclosed_if_outside == unclosed_if_inside, unclosed_if_outside.cast("int")
        ),
    }
    toggles_df = running_sums(
        lines_df.withColumns(transitions), [], FILE_ORDER_COLUMNS, ["flips"]
    )
    state = F.struct(
        *FILE_ORDER_COLUMNS, (F.col("sets") + F.col("flips_before")).alias("parity")
    )
    reset_state = F.when(F.col("sets").isNotNull(), state).alias("setting")
    resets_df = toggles_df.select(*lines_df.columns, "flips_before", reset_state)
    parity = F.coalesce("setting_before.parity", F.lit(0)) + F.col("flips_before")
    forward_filled_df = running_maxima(resets_df, [], FILE_ORDER_COLUMNS, ["setting"])
    return forward_filled_df.select(
        *lines_df.columns, (parity % 2 == 1).alias("continues")
    )


def _merge_lines_into_records(lines_df: DataFrame) -> DataFrame:
    is_start = (~F.col("continues")).cast("int")
    filtered_df = lines_df.filter(F.col("continues") | ~F.col("line").isin("", "\r"))
    numbered_df = running_sums(
        filtered_df.withColumn("starts", is_start), [], FILE_ORDER_COLUMNS, ["starts"]
    )
    row_no = (F.col("starts_before") + F.col("starts")).alias("row_no")
    sorted_lines = F.sort_array(F.collect_list(F.struct(*FILE_ORDER_COLUMNS, "line")))[
        "line"
    ]
    return numbered_df.groupBy(row_no).agg(
        F.array_join(sorted_lines, "\n").alias("record")
    )


def read_pair_lines(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read the files at ``path`` as ``file_name, split, line_no, line``, one record per line.

    Files of any size are read in parallel. File names must be unique.
    """
    lines_df = with_file_order(spark.read.schema("line string").text(path))
    file_name_col, *order_cols = FILE_ORDER_COLUMNS
    numbered_df = number_within_groups(lines_df, [file_name_col], order_cols, "line_no")
    return numbered_df.select(
        file_name_col, F.lit(split).alias("split"), "line_no", "line"
    )
