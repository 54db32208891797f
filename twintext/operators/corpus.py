"""The corpus: train and test pairs in one table, with missing values filled.

Its columns are ``split, pair_id, q1, q2, text, label``. Rows are identified by ``PAIR_KEY``, never
by position. The label is null if and only if the row is a test pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintext.functions.scores import binary_label
from twintext.functions.text import fill_missing, is_missing
from twintext.operators.ordering import number_rows
from twintext.runtime import repartition_small_scan
from twintext.settings import TextSettings

PAIR_KEY = ["split", "pair_id"]
# Key for grouping and windows: Spark sorts much faster with the high-cardinality column first.
BY_PAIR = ["pair_id", "split"]
TRAIN = "train"
TEST = "test"


def prepare_pairs(
    pairs: DataFrame, split: str, settings: TextSettings = TextSettings()
) -> DataFrame:
    """Convert one split's pairs to the corpus schema. Supports batch and streaming input."""
    label = binary_label(F.col("label")) if split == TRAIN else F.lit(None).cast("int")
    question_cols = {
        name: fill_missing(F.col(name), settings.fill) for name in ("q1", "q2")
    }
    return pairs.withColumns(question_cols).select(
        F.lit(split).alias("split"),
        "pair_id",
        "q1",
        "q2",
        F.concat_ws(settings.separator, "q1", "q2").alias("text"),
        label.alias("label"),
    )


def build_corpus(
    train: DataFrame, test: DataFrame, settings: TextSettings = TextSettings()
) -> DataFrame:
    """Union the labelled and unlabelled pairs without deduplicating texts."""
    corpus = prepare_pairs(train, TRAIN, settings).unionByName(
        prepare_pairs(test, TEST, settings)
    )
    return repartition_small_scan(corpus, *PAIR_KEY)


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows of the given split (train or test)."""
    return df.filter(F.col("split") == split)


def labels(train: DataFrame) -> DataFrame:
    """Select ``pair_id`` and the binary ``label`` from labelled pairs."""
    return train.select("pair_id", binary_label(F.col("label")).alias("label"))


def with_row_numbers(corpus: DataFrame) -> DataFrame:
    """Add a zero-based ``row_no``, ordered by split (train first) and id. Only keys are sorted."""
    keys = number_rows(
        corpus.select(*PAIR_KEY), [F.col("split") == TEST, "pair_id"], "row_no"
    )
    return corpus.join(keys.hint("shuffle_hash"), PAIR_KEY)


def split_sizes(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the pair count of each split, including empty ones, plus class counts for train."""
    pair_count = F.count("*").alias("n_pairs")
    train_counts = labels(train).select(
        F.lit(TRAIN).alias("split"),
        pair_count,
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
    )
    test_counts = test.select(F.lit(TEST).alias("split"), pair_count)
    return train_counts.unionByName(test_counts, allowMissingColumns=True)


def count_missing(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count missing values by split, column and marker. Nulls are reported as ``(null)``."""

    def unpivot(pairs: DataFrame, split: str, *columns: str) -> DataFrame:
        string_cols = [F.col(name).cast("string") for name in columns]
        wide_df = pairs.select(F.lit(split).alias("split"), *string_cols)
        return wide_df.unpivot("split", list(columns), "column_name", "value")

    values = unpivot(train, TRAIN, "q1", "q2", "label").unionByName(
        unpivot(test, TEST, "q1", "q2")
    )
    return (
        values.filter(is_missing(F.col("value")))
        .groupBy(
            "split", "column_name", F.coalesce("value", F.lit("(null)")).alias("marker")
        )
        .agg(F.count("*").alias("n_values"))
    )
