"""Row numbers and running aggregates that avoid moving a whole group into a single partition.

Rows are range-partitioned by the grouping and sort keys into partitions of similar size. Each is
processed independently; offsets from earlier partitions come from per-partition summary rows.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from twintext.functions.arrays import array_literal
from twintext.runtime import materialize

RANGE_ID = "_slice"
_POSITION = "_place"
# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_BITS = 33

Order = Sequence[str | Column]


def with_range_id(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition by ``order`` and add ``RANGE_ID``, which is non-decreasing in that order.

    Range boundaries are sampled, so materialize the result before using it more than once.
    """
    return df.repartitionByRange(*order).withColumn(RANGE_ID, F.spark_partition_id())


def preceding_rows_window(by: Sequence[str], order: Order) -> WindowSpec:
    """Return a window over the group's preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(df: DataFrame, order: Order, name: str, start: int = 0) -> DataFrame:
    """Assign consecutive row numbers from ``start``; ``order`` must have no ties."""
    return number_ranges(df.repartitionByRange(*order), order, name, start)


def number_ranges(df: DataFrame, order: Order, name: str, start: int = 0) -> DataFrame:
    """Like ``number_rows``, for a DataFrame that is already range-partitioned by ``order``."""
    position = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    helper_cols = {RANGE_ID: F.spark_partition_id(), _POSITION: position}
    indexed = materialize(df.sortWithinPartitions(*order).withColumns(helper_cols))
    counts = dict(indexed.groupBy(RANGE_ID).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=start
    )
    range_offset = array_literal(offsets, "bigint")[F.col(RANGE_ID)]
    return indexed.withColumn(name, range_offset + F.col(_POSITION)).drop(
        RANGE_ID, _POSITION
    )


def number_within_groups(
    df: DataFrame, by: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Assign row numbers from 1 within each group; ``order`` must have no ties."""
    running_counts = running_sums(df.withColumn(name, F.lit(1)), by, order, [name])
    return running_counts.select(*df.columns, (F.col(f"{name}_before") + 1).alias(name))


def running_sums(
    df: DataFrame, by: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """For each column ``c``, add its sum over the group's preceding rows and its group total.

    The new columns are named ``c_before`` and ``c_total``.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))

    summed = _running_aggregate(df, by, order, columns, F.sum, null_safe_add)
    return summed.fillna(0, [f"{name}_total" for name in columns])


def running_maxima(
    df: DataFrame, by: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Like ``running_sums`` for maxima; ``c_before`` is null if no non-null value precedes the row.

    For structs whose first field is the sort key, this forward-fills the latest value.
    """
    return _running_aggregate(df, by, order, columns, F.max, F.greatest)


def _running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned = materialize(with_range_id(df, [*by, *order]))
    keys = [*by, RANGE_ID]
    summaries = partitioned.groupBy(*keys).agg(
        *(aggregate(name).alias(name) for name in columns)
    )
    prior_ranges = preceding_rows_window(by, [RANGE_ID])
    all_ranges = prior_ranges.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_aggregates = summaries.select(
        *keys,
        *(
            aggregate(name).over(prior_ranges).alias(f"{name}_before")
            for name in columns
        ),
        *(aggregate(name).over(all_ranges).alias(f"{name}_total") for name in columns),
    )
    local_window = preceding_rows_window(keys, order)
    return partitioned.join(range_aggregates, keys).withColumns(
        {
            f"{name}_before": combine(
                F.col(f"{name}_before"), aggregate(name).over(local_window)
            )
            for name in columns
        }
    )
