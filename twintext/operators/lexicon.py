"""Apply Arrow batch functions that look up words in a lexicon of any size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.operators.corpus import BY_PAIR
from twintext.operators.joins import fits_broadcast, salted_join

BatchFunction = Callable[[pa.Array], pa.Array]


class Lexicon:
    """A lookup table with one row per word, keyed by its first column.

    A lexicon within the broadcast limit is broadcast, so rows are mapped without a shuffle.
    Otherwise, each row is joined to only the entries for its candidate words.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries
        self._word = entries.columns[0]
        sc = entries.sparkSession.sparkContext
        self._broadcast = (
            sc.broadcast(entries.toArrow()) if fits_broadcast(entries) else None
        )

    def map(
        self,
        df: DataFrame,
        *,
        source: Column,
        candidates: Callable[[int], Column],
        prepare: Callable[[pa.Table], BatchFunction],
        name: str,
        data_type: str,
    ) -> DataFrame:
        """Add the column ``name`` by applying the function ``prepare(entries)`` to ``source``.

        ``candidates(max_length)`` lists the words of up to ``max_length`` characters that may be
        looked up for a row. The entries passed to ``prepare`` cover these and may have duplicates.
        """
        broadcast_entries = self._broadcast
        if broadcast_entries is not None:

            @F.arrow_udf(data_type)
            def broadcast_lookup_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
                yield from map(prepare(broadcast_entries.value), batches)

            return df.withColumn(name, broadcast_lookup_udf(source))

        @F.arrow_udf(data_type)
        def joined_lookup_udf(values: pa.Array, entries: pa.Array) -> pa.Array:
            return prepare(pa.Table.from_struct_array(pc.list_flatten(entries)))(values)

        max_length = self._entries.agg(F.max(F.length(self._word))).first()[0] or 1
        candidate_words = df.select(
            *BY_PAIR,
            F.explode(F.array_distinct(candidates(max_length))).alias(self._word),
        )
        matched_entries = (
            salted_join(candidate_words, self._entries, [self._word])
            .groupBy(*BY_PAIR)
            .agg(F.collect_list(F.struct(*self._entries.columns)).alias("_entries"))
        )
        joined = df.join(matched_entries.hint("merge"), BY_PAIR, "left")
        return joined.withColumn(name, joined_lookup_udf(source, "_entries")).drop(
            "_entries"
        )
