"""Column expressions for parsing and formatting TSV records.

A field that starts with a double quote extends to its closing quote, and embedded quotes are
escaped by doubling. All other quotes, and all backslashes, are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'{_OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^\t]*+'
# \G anchors each match to the previous one, so matching stops at the first malformed quoted field.
_FIELD_AND_TAB_PATTERN = rf"\G({_FIELD_PATTERN})\t"
# A byte order mark is quoted too, or readers would drop it at the start of a file.
_NEEDS_QUOTES_PATTERN = r'[\t\n\r"\ufeff]'


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes and stopping at the first malformed quoted field."""
    return F.regexp_extract_all(
        F.concat(line, F.lit("\t")), F.lit(_FIELD_AND_TAB_PATTERN), 1
    )


def has_unclosed_quote(text: Column) -> Column:
    """Check whether ``text``, parsed as the start of a record, ends inside a quoted field."""
    return text.rlike(rf"\A(?:(?:{_FIELD_PATTERN})\t)*+{_OPEN_QUOTED_FIELD_PATTERN}\z")


def has_valid_quoting(line: Column, fields: Column) -> Column:
    """Check that the fields from ``split_raw_fields`` cover the entire line."""
    return F.array_join(fields, "\t") == line


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its embedded quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def record(*values: Column) -> Column:
    """Format strings as a TSV record with minimal quoting; nulls become empty fields."""

    def format_field(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(
            F.coalesce(value, F.lit(""))
        )

    return F.concat_ws("\t", *map(format_field, values))
