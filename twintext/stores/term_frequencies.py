"""Document frequencies updated incrementally per release, without rereading earlier pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.functions.scores import smooth_idf
from twintext.operators.corpus import PAIR_KEY
from twintext.operators.shards import (
    MAX_TASKS,
    SHARD,
    repartition_by_key,
    hash_shard_id,
)
from twintext.operators.tfidf import TEXT_BYTES_PER_SHARD, with_terms
from twintext.runtime import task_count
from twintext.sources.stored_tables import CountTable

# This sentinel term is added to every pair, so its row stores the total pair count. The count is
# therefore updated atomically with the frequencies.
TOTAL_COUNT_TERM = ""


def compute_document_frequencies(corpus: DataFrame) -> DataFrame:
    """Return the document frequency ``df`` of each ``term``, including ``TOTAL_COUNT_TERM``.

    The partition count is based on text size, as the terms take many times the space of the text.
    """
    n_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = min(
        task_count(corpus.sparkSession, n_bytes, TEXT_BYTES_PER_SHARD), MAX_TASKS
    )
    sharded = corpus.select("text", hash_shard_id(n_shards, *PAIR_KEY).alias(SHARD))
    term_col = F.explode(
        F.array_append(F.array_distinct("terms"), TOTAL_COUNT_TERM)
    ).alias("term")
    terms = with_terms(sharded.repartitionById(n_shards, SHARD)).select(SHARD, term_col)
    partial_counts = terms.groupBy(SHARD, "term").count().drop(SHARD)
    return (
        repartition_by_key(partial_counts, n_shards, "term")
        .groupBy("term")
        .agg(F.sum("count").alias("df"))
    )


def with_idf(counts: DataFrame) -> DataFrame:
    """Add ``idf`` to stored ``compute_document_frequencies`` rows and drop the sentinel row."""
    total_row = counts.filter(F.col("term") == TOTAL_COUNT_TERM).select("df").first()
    idf = smooth_idf(F.col("df"), total_row.df if total_row else 0)
    return counts.filter(F.col("term") != TOTAL_COUNT_TERM).withColumn("idf", idf)


class TermFrequencyStore:
    """Accumulates document frequencies across numbered releases of pairs."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "term string, df bigint, added_df bigint, release bigint"
        self._table = CountTable(spark, path, schema, ["term"], total="df")

    def merge(self, release: int, corpus: DataFrame) -> None:
        """Add a release's frequencies unless already merged. Release numbers increase from 1."""
        if self._table.has_version(release):
            return
        if release <= self._table.latest_version():
            raise ValueError(f"release {release} is not newer than the stored ones")
        release_columns = {
            "added_df": F.col("df"),
            "release": F.lit(release).cast("bigint"),
        }
        # Sorted terms share prefixes and compress much better.
        increments = compute_document_frequencies(corpus).sortWithinPartitions("term")
        self._table.add(increments.withColumns(release_columns), release)

    def read(self) -> DataFrame:
        """Return ``term, old_df, df, idf``, where ``old_df`` excludes the latest release."""
        is_latest_release = F.col("release") == self._table.latest_version()
        old_df = F.col("df") - F.when(is_latest_release, F.col("added_df")).otherwise(0)
        return with_idf(self._table.read().select("term", old_df.alias("old_df"), "df"))
