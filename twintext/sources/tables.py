"""Batch and streaming I/O for Parquet tables, with explicit input schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "train_pairs": "pair_id bigint, q1 string, q2 string, label int, round_no int",
    "test_pairs": "pair_id bigint, q1 string, q2 string, test_set string",
    "pair_lines": (
        "delivery_id bigint, file_name string, split string, line_no bigint, line string, "
        "delivered_at timestamp_ntz"
    ),
    "member_scores": "pair_id bigint, model string, score double, saved_at timestamp_ntz",
    "fold_logits": (
        "run_id bigint, fold int, epoch int, phase string, batch_no int, pair_id bigint, "
        "logits array<float>, emitted_at timestamp_ntz"
    ),
    "run_log": "log_id bigint, line_no bigint, line string",
    "score_lines": "folder string, file_name string, line_id bigint, line string",
    "training_runs": (
        "run_id bigint, model string, started_at timestamp_ntz, "
        "params struct<epochs: int, batch_size: int, max_len: int, learning_rate: string>"
    ),
    "segment_words": "word string, freq bigint",
    "subword_vocab": "piece string, piece_no int",
    "word_vectors": "token string, vector array<float>",
    "encoder_weights": "tensor string, row_no int, weights array<float>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

STREAM_BYTES_PER_CORE = 32 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream.

    Micro-batches are capped by ``files_per_batch``, or else by a byte limit proportional to the
    core count, so a large backlog is processed incrementally and progress survives a restart.
    """
    # By default, Spark ignores late-arriving files more than a week older than the newest file.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch is None:
        max_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def write_vectors(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write Parquet without dictionary encoding, which only slows high-cardinality numeric data."""
    writer = df.write.option("parquet.enable.dictionary", "false")
    writer.parquet(path, compression=compression)
