"""Score files: one probability per test pair, in ``pair_id`` order, without header or ids.

A score file is a directory of part files, read in file name order. Null scores are written as
empty lines to keep subsequent lines aligned with their pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.operators.ordering import number_rows
from twintext.sources.text_files import (
    FILE_ORDER_COLUMNS,
    with_file_order,
    write_sorted_lines,
)


def format_score_line() -> Column:
    """Format the ``score`` column as a line of text that round-trips to the same double."""
    return F.coalesce(F.col("score").cast("string"), F.lit(""))


def write_scores(scores_df: DataFrame, path: str) -> None:
    """Write the ``score`` column to a new directory, sorted by ``pair_id``."""
    write_sorted_lines(scores_df, "pair_id", format_score_line(), path)


def with_line_numbers(pairs_df: DataFrame) -> DataFrame:
    """Add ``line_no``, each pair's 1-based line number in a score file."""
    return number_rows(pairs_df, ["pair_id"], "line_no", start=1)


def read_scores(path: str, numbered_pairs_df: DataFrame) -> DataFrame:
    """Read a score file and join it to the pairs from ``with_line_numbers``.

    Returns ``line_no, pair_id, score``. Raises ``ValueError`` if the line and pair counts differ.
    """
    lines_df = with_file_order(
        numbered_pairs_df.sparkSession.read.schema("line string").text(path)
    )
    scores_df = number_rows(lines_df, FILE_ORDER_COLUMNS, "line_no", start=1)
    n_lines = scores_df.count()
    n_pairs = numbered_pairs_df.count()
    if n_lines != n_pairs:
        raise ValueError(f"{path} holds {n_lines} scores for {n_pairs} test pairs")
    score = F.nullif(F.col("line"), F.lit("")).cast("double").alias("score")
    return scores_df.join(numbered_pairs_df, "line_no").select(
        "line_no", "pair_id", score
    )
