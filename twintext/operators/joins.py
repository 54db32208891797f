"""Looking rows up in a table of unknown size when a few keys may hold most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from twintext.functions.scores import count_present
from twintext.runtime import broadcast_limit, materialize

ROWS_PER_SALT = 20_000
_SAMPLE_FRACTION = 0.01
# Bounds the broadcast list of hot keys. A key that misses it holds under 1/200,000 of the rows.
_MAX_HOT_KEYS = 200_000
_MAX_SALTS = 50_000
_ROW_OVERHEAD_BYTES = 16


def measure_bytes(table: DataFrame) -> int:
    """The size in memory of a table of numbers, texts, bytes, and arrays and structs of them."""

    def value_bytes(value: Column, kind: DataType) -> Column:
        if isinstance(kind, StringType | BinaryType):
            content = F.octet_length(value)
        elif isinstance(kind, StructType):
            content = sum(
                value_bytes(value[field.name], field.dataType) for field in kind
            )
        elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
            content = 8 * F.array_size(value)
        elif isinstance(kind, ArrayType):
            sizes = F.transform(
                value, lambda element: value_bytes(element, kind.elementType)
            )
            content = F.aggregate(sizes, F.lit(0), lambda total, size: total + size)
        else:
            return F.lit(8)
        return 8 + F.coalesce(content, F.lit(0))

    sizes = (value_bytes(F.col(field.name), field.dataType) for field in table.schema)
    return table.agg(F.sum(sum(sizes, F.lit(_ROW_OVERHEAD_BYTES)))).first()[0] or 0


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table, measured rather than estimated, may be sent to every executor."""
    return measure_bytes(table) <= broadcast_limit(table.sparkSession)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` with few rows per key; ``how`` is inner or a left join.

    A small table is broadcast, and a larger one goes through ``salted_join``. The table is read
    more than once, so pass a stored or materialized one.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(rows, table, on, how, frequency)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """A shuffle join that splits each hot key of ``rows`` into parts of about ``rows_per_salt``.

    ``frequency`` names a column of the table that says how many rows have the key. Without one, the
    rows are materialized and sampled. It only decides how finely a key is split; all are joined.
    """
    key_hash = F.xxhash64(*on).alias("_key_hash")
    if frequency is None:
        rows = materialize(rows)
        sample = rows.sample(_SAMPLE_FRACTION, seed=0)
        sizes = sample.groupBy(key_hash).agg(
            (F.count("*") / _SAMPLE_FRACTION).alias("size")
        )
    else:
        sizes = table.select(key_hash, F.col(frequency).alias("size"))
    hot = sizes.filter(F.col("size") > rows_per_salt)
    hottest = hot.orderBy(F.desc("size")).limit(_MAX_HOT_KEYS)
    n_salts = F.least(F.ceil(F.col("size") / rows_per_salt), F.lit(_MAX_SALTS))
    hot_keys = materialize(
        hottest.groupBy("_key_hash").agg(F.max(n_salts).alias("_n_salts"))
    )

    def salted(frame: DataFrame, salt: Column) -> DataFrame:
        marked = frame.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return marked.select(*frame.columns, salt.alias("_salt"))

    salts = F.coalesce("_n_salts", F.lit(1))
    # A row with a null key matches nothing, so it may go anywhere.
    row_salts = F.when(count_present(on) == len(on), salts).otherwise(_MAX_SALTS)
    scattered = salted(rows, F.pmod(F.xxhash64(*rows.columns), row_salts))
    repeated = salted(table, F.explode(F.sequence(F.lit(0), salts - 1)))
    return scattered.join(repeated.hint("merge"), [*on, "_salt"], how).drop("_salt")
