"""Shared helpers for reading query inputs and resolving output locations."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.neural.encoder import Encoder
from twintext.operators.corpus import PAIR_KEY, build_corpus, labels, prepare_pairs
from twintext.operators.segmentation import Segmenter
from twintext.plans.neural_models import TokenizedCorpus
from twintext.plans.results import Results
from twintext.runtime import scratch_folder, repartition_small_scan
from twintext.settings import Word2VecSettings
from twintext.sources.tables import read_table
from twintext.sources.word_vectors import WordVectors

RESULTS_SETTING = "spark.twintext.resultsDir"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path under ``spark.twintext.resultsDir``.

    If neither is set, the output is treated as temporary and goes to a scratch folder.
    """
    if output_dir:
        return output_dir
    root = spark.conf.get(RESULTS_SETTING, None)
    return (
        f"{root}/{uuid.uuid4().hex[:12]}" if root else scratch_folder(spark, "output")
    )


def open_results(spark: SparkSession, output_dir: str | None) -> Results:
    """Open the result store in the query's output folder."""
    return Results(spark, resolve_output_folder(spark, output_dir))


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and test pairs, with missing values filled."""
    train, test = (
        read_table(spark, data_dir, name) for name in ("train_pairs", "test_pairs")
    )
    return build_corpus(train, test)


def read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the pairs of one split (train or test), with missing values filled."""
    return repartition_small_scan(
        prepare_pairs(read_table(spark, data_dir, f"{split}_pairs"), split), *PAIR_KEY
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 label of every train pair."""
    return labels(read_table(spark, data_dir, "train_pairs"))


def read_segmenter(spark: SparkSession, data_dir: str) -> Segmenter:
    """Build a segmenter from the dictionary in ``data_dir``."""
    return Segmenter(read_table(spark, data_dir, "segment_words"))


def read_segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and segment each pair into a ``tokens`` column."""
    return read_segmenter(spark, data_dir).segment(read_corpus(spark, data_dir))


def read_tokenized(spark: SparkSession, data_dir: str) -> TokenizedCorpus:
    """Return the segmented corpus with its ranked vocabulary."""
    dictionary = read_table(spark, data_dir, "segment_words")
    return TokenizedCorpus.of(read_corpus(spark, data_dir), dictionary)


def read_word_vectors(spark: SparkSession, data_dir: str) -> WordVectors:
    """Read the pretrained word vectors."""
    vectors = read_table(spark, data_dir, "word_vectors")
    size_row = vectors.select(F.size("vector")).first()
    return WordVectors(
        vectors, size_row[0] if size_row else Word2VecSettings().vector_size
    )


def read_encoder(spark: SparkSession, data_dir: str) -> Encoder:
    """Load the saved transformer and validate it against its vocabulary."""
    tensors = read_table(spark, data_dir, "encoder_weights")
    return Encoder.load(tensors, read_table(spark, data_dir, "subword_vocab"))
