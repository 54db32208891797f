"""SparkSession configuration for this package's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs build many small plans and checkpoint after every step.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state never expires, so keep it on disk in RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession, leaving the master and cluster size to spark-submit."""
    builder = SparkSession.builder.appName("twintext")
    spark = builder.config(map={**SESSION_SETTINGS, **(overrides or {})}).getOrCreate()
    sc = spark.sparkContext
    partitions_conf_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and not sc.getConf().contains(partitions_conf_key):
        spark.conf.set(partitions_conf_key, sc.defaultParallelism)
    return spark
