"""Line-level deduplication: remove long boilerplate lines shared by many documents."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.llm.columns import ascii_lower, bind
from twintext.llm.line_runs import LINE_HASH_COLUMNS, LineHashIndex
from twintext.llm.rows import MAX_ID, ROW_KEY_COLUMNS, attach, pack_rows, unpack_rows
from twintext.operators.joins import lookup_join
from twintext.runtime import materialize, scratch_folder, store

_WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class LineDedup:
    """Drops lines whose key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` documents.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased; keys are compared by
    a 128-bit hash. One document, the key's owner, keeps all of its lines with that key.

    The output has the input columns, with ``text`` set to the remaining lines. ``with_counts`` adds
    or replaces ``n_lines`` (the original line count) and ``n_dropped``. Null or empty text counts
    as one empty line and is left unchanged. Rows with the same id count as one document, but each
    produces its own output row. Null ids sort after all other ids.
    """

    min_chars: int = 40
    min_docs: int = 5
    with_counts: bool = True

    def apply(self, docs: DataFrame, n_batches: int = 4) -> DataFrame:
        """Deduplicate a whole corpus. Each key is owned by the largest ``doc_id`` containing it.

        The corpus is added to a new index in ``n_batches`` batches by descending id, so the first
        batch containing a key includes its owner. Lines are dropped only after all batches are
        counted, so batching does not affect the result.
        """
        spark = docs.sparkSession
        rows = pack_rows(docs, "text")
        line_hashes = store(self._sightings(rows), "line-hashes")
        index = LineHashIndex(spark, scratch_folder(spark, "line-runs"))
        quantiles = [i / n_batches for i in range(n_batches)]
        lower_bounds = (
            line_hashes.agg(F.percentile_approx("doc_key", quantiles)).first()[0] or []
        )
        for end, start in pairwise(
            [MAX_ID + 1, *sorted(set(lower_bounds), reverse=True)]
        ):
            index.add(line_hashes.filter(F.col("doc_key").between(start, end - 1)))
        return self._drop_lines(rows, line_hashes, index)

    def ingest(
        self, docs: DataFrame, index: LineHashIndex, batch_no: int | None = None
    ) -> DataFrame:
        """Add new documents to a persistent ``index`` and deduplicate them against all its batches.

        Each key is owned by the largest ``doc_id`` containing it in the batch where it first appeared.
        """
        rows = pack_rows(docs, "text")
        line_hashes = materialize(self._sightings(rows))
        index.add(line_hashes, batch_no)
        return self._drop_lines(rows, line_hashes, index)

    def _sightings(self, rows: DataFrame) -> DataFrame:
        """Return the position and hash of each line whose key is at least ``min_chars`` long."""
        stripped = F.transform(
            _split_lines(), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
        )
        hashes = (
            F.xxhash64(F.lit(name), "key").alias(name) for name in LINE_HASH_COLUMNS
        )
        return (
            rows.select(
                *ROW_KEY_COLUMNS, F.posexplode(stripped).alias("line_no", "line")
            )
            .filter(F.length("line") >= self.min_chars)
            .withColumn("key", ascii_lower(F.col("line")))
            .select(*ROW_KEY_COLUMNS, "line_no", *hashes)
        )

    def _drop_lines(
        self, rows: DataFrame, line_hashes: DataFrame, index: LineHashIndex
    ) -> DataFrame:
        frequent_hashes = materialize(
            index.entries().filter(F.col("n_docs") >= self.min_docs)
        )
        lines_to_drop = (
            lookup_join(
                line_hashes, frequent_hashes, LINE_HASH_COLUMNS, frequency="n_docs"
            )
            .filter(F.col("doc_key") != F.col("owner"))
            .groupBy(*ROW_KEY_COLUMNS)
            .agg(F.collect_set("line_no").alias("dropped"))
        )

        def join_remaining_lines(lines: Column) -> Column:
            remaining_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
            )
            return F.array_join(
                F.transform(remaining_indices, lambda line_no: lines[line_no]), "\n"
            )

        text = F.when(F.isnull("dropped"), F.col("row.text")).otherwise(
            bind(_split_lines(), join_remaining_lines)
        )
        counts = {
            "n_lines": F.size(_split_lines()).cast("bigint"),
            "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint"),
        }
        joined = attach(rows, materialize(lines_to_drop))
        return unpack_rows(joined, text=text, **(counts if self.with_counts else {}))


def _split_lines() -> Column:
    return F.split(F.coalesce("row.text", F.lit("")), "\n")
