"""Streaming jobs that ingest incoming pairs, count their terms and score them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.neural.encoder import Encoder
from twintext.operators.corpus import PAIR_KEY, TEST, TRAIN, prepare_pairs
from twintext.operators.deliveries import (
    EMPTY,
    filter_accepted,
    parse_distinct_lines,
    filter_rejected,
)
from twintext.runtime import run_concurrently, materialize, repartition_small_scan
from twintext.sources.stored_tables import AppendOnlyTable, CountTable, UpsertTable
from twintext.stores.pairs import DeliveryStore
from twintext.stores.term_frequencies import compute_document_frequencies, with_idf
from twintext.streaming.base import StreamJob


class PairIngest(StreamJob):
    """Deduplicates delivered lines, routes them to pairs or quarantine, and keeps daily counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = DeliveryStore(spark, path)
        schema = "day date, split string, status string, n_lines bigint"
        self._counts = UpsertTable(
            spark, f"{path}/daily_counts", schema, ["day", "split", "status"]
        )
        super().__init__(
            spark, path, [self.store.pairs, self.store.quarantine, self._counts]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_distinct_lines(stream)

    def write(self, batch: DataFrame, version: int) -> None:
        parsed = materialize(batch)
        increments = parsed.filter(F.col("status") != EMPTY).select(
            F.col("delivered_at").cast("date").alias("day"),
            "split",
            "status",
            F.lit(1).alias("n_lines"),
        )
        counts = increments.unionByName(self._counts.read()).groupBy(*self._counts.key)
        run_concurrently(
            self.spark,
            [
                lambda: self.store.pairs.append(filter_accepted(parsed), version),
                lambda: self.store.quarantine.append(filter_rejected(parsed), version),
                lambda: self._counts.upsert(
                    counts.agg(F.sum("n_lines").alias("n_lines")), version
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class TermFrequencies(StreamJob):
    """Maintains document frequencies and the total count for a stream of labelled pairs.

    Each micro-batch adds its own counts to the table, so no term has to be kept in a state store.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "term string, df bigint"
        self._counts = CountTable(
            spark, f"{path}/frequencies", schema, ["term"], total="df"
        )
        super().__init__(spark, path, [self._counts])

    def transform(self, stream: DataFrame) -> DataFrame:
        return prepare_pairs(stream, TRAIN).select(*PAIR_KEY, "text")

    def write(self, batch: DataFrame, version: int) -> None:
        self._counts.add(compute_document_frequencies(batch), version)

    def result(self) -> DataFrame:
        """Return frequencies with IDF computed on read, since each new pair changes every IDF."""
        return with_idf(self._counts.read())


class PairScoring(StreamJob):
    """Scores incoming pairs with a frozen transformer and appends their match probabilities."""

    def __init__(self, spark: SparkSession, path: str, encoder: Encoder):
        self._encoder = encoder
        schema = "pair_id bigint, score double"
        self._scores = AppendOnlyTable(spark, f"{path}/scores", schema, ["pair_id"])
        super().__init__(spark, path, [self._scores])

    def transform(self, stream: DataFrame) -> DataFrame:
        return prepare_pairs(stream, TEST)

    def write(self, batch: DataFrame, version: int) -> None:
        self._scores.append(
            self._encoder.scores(repartition_small_scan(batch, *PAIR_KEY)), version
        )

    def result(self) -> DataFrame:
        return self._scores.read()
