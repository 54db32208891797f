"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_utf8(text: str | Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` (CRC-32 of its string form); false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def remove_spans(data: Column, starts: Column, ends: Column) -> Column:
    """Remove disjoint byte spans, given as ascending start and exclusive end offsets."""

    def concat_segments(content: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(ends, 0),
            F.array_append(starts, F.length(content)),
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", segments).cast("binary")

    return bind(data, concat_segments)
