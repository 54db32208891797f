"""Base class for streaming jobs, providing a storage path, checkpointing and idempotent writes.

These jobs accept arbitrarily late data, so none sets a watermark and their state is unbounded. Run
them with the RocksDB state store, as configured by ``build_session``.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twintext.sources.stored_tables import StoredTable


class StreamJob(ABC):
    """Writes a stream to tables under ``path``, resuming from any checkpoint stored there."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, tables: Sequence[StoredTable]):
        self.spark = spark
        self._checkpoint = f"{path}/checkpoint"
        self._tables = tables

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""

    @abstractmethod
    def write(self, batch: DataFrame, version: int) -> None:
        """Publish one micro-batch of the transformed stream as ``version`` of each table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(self._write_once)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _write_once(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if all(table.has_version(version) for table in self._tables):
            # A replayed batch must still be computed, or its state would not be committed.
            batch.write.format("noop").mode("append").save()
        else:
            self.write(batch, version)
