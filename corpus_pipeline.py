"""Build a training data mix from raw documents in five stages.

Each stage takes the session, the previous stage's output, and the data directory. All stages return
the ``documents`` columns; the last also upsamples documents and numbers the copies in ``copy_no``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.llm.decontamination import decontaminate
from twintext.llm.language_id import LanguageIdentifier
from twintext.llm.line_dedup import LineDedup
from twintext.llm.queries import TRAINING_MIXTURE, read_input_table
from twintext.llm.simhash import drop_near_duplicates
from twintext.runtime import store
from twintext.session import build_session

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or no confident match to a labelled language."""
    _set_default_arrow_batch_size(spark)
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines shared by many documents. Documents are kept even if they become empty."""
    return _refresh_char_counts(LineDedup(with_counts=False).apply(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact or near duplicates."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that overlap the benchmark and drop documents that are mostly contaminated."""
    _set_default_arrow_batch_size(spark)
    return _refresh_char_counts(
        decontaminate(docs, read_input_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    return TRAINING_MIXTURE.apply(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each stage's output to Parquet."""
    docs = read_input_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless configured. The JVM and Python each buffer a batch."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
