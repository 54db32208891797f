"""Helpers for joining operator results back to their source documents.

Operators compute results on narrow tables and join them to the text once. The join key includes
a content hash as well as the id, so rows with null or duplicate ids get their own results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.operators.joins import fits_broadcast

ROW_KEY_COLUMNS = ["doc_key", "content_key"]
# Sentinel for null ids, so that they sort last.
MAX_ID = 2**63 - 1


def pack_rows(docs: DataFrame, *content_columns: str) -> DataFrame:
    """Return each row's ``ROW_KEY_COLUMNS`` and its original columns in a ``row`` struct.

    The struct prevents name collisions between input and operator columns. ``content_columns``
    names the columns that distinguish rows with the same id.
    """
    hash_inputs = [
        expr for name in content_columns for expr in (F.col(name), F.isnull(name))
    ]
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID)).alias("doc_key"),
        F.xxhash64(F.isnull("doc_id"), *hash_inputs).alias("content_key"),
        F.struct("*").alias("row"),
    )


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original columns and add ``columns``, replacing any with the same name."""
    # Extract fields individually so that unused ones are pruned from the scan.
    original_columns = {
        name: F.col("row")[name] for name in rows.schema["row"].dataType.names
    }
    projection = {
        name.lower(): value.alias(name)
        for name, value in [*original_columns.items(), *columns.items()]
    }
    return rows.select(*projection.values())


def attach(rows: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join keyed rows to a materialized table with one row per key, without sorting the texts."""
    build_side = (
        F.broadcast(results)
        if fits_broadcast(results)
        else results.hint("shuffle_hash")
    )
    return rows.join(build_side, ROW_KEY_COLUMNS, how)


def join_deduplicated_rows(rows: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row per key in the materialized ``selected_keys``, with both tables' columns.

    ``selected_keys.n_rows`` is the row count for each key. Only duplicate keys are aggregated.
    """
    unique_keys, duplicate_keys = (
        selected_keys.filter(condition) for condition in ("n_rows = 1", "n_rows > 1")
    )
    unique_rows = attach(rows, unique_keys, "inner")
    if duplicate_keys.isEmpty():
        return unique_rows
    first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
    return unique_rows.unionByName(
        attach(rows, duplicate_keys, "inner")
        .groupBy(*selected_keys.columns)
        .agg(first_row)
    )
