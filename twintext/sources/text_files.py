"""Headerless text files whose records are identified only by their position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sorting by these columns restores record order: by file name, then by position in the file.
FILE_ORDER_COLUMNS = ["file_name", "_block_start", "_read_order"]


def write_sorted_lines(
    df: DataFrame,
    order_col: str,
    line: Column,
    path: str,
    partition_by: str | None = None,
) -> None:
    """Write one ``line`` per row, sorted by ``order_col`` across part files in file name order.

    If ``partition_by`` is set, each value of that column is written to its own subdirectory.
    """
    partition_cols = [] if partition_by is None else [partition_by]
    lines_df = df.select(*partition_cols, order_col, line.alias("value"))
    sorted_df = lines_df.repartitionByRange(
        *partition_cols, order_col
    ).sortWithinPartitions(*partition_cols, order_col)
    sorted_df.drop(order_col).write.partitionBy(*partition_cols).text(
        path, lineSep="\n"
    )


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``FILE_ORDER_COLUMNS`` to a DataFrame that comes directly from a file reader.

    Large files are split into blocks across tasks, and each block is read sequentially.
    """
    encoded_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return df.select(
        "*",
        F.url_decode(encoded_name).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block_start"),
        F.monotonically_increasing_id().alias("_read_order"),
    )
