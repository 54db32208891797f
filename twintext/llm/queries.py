"""Queries that run each corpus operator on a full input table and return a compact report.

Reports contain digests instead of full text, so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.llm.columns import in_fold, encode_utf8
from twintext.llm.decontamination import find_overlaps
from twintext.llm.language_id import LanguageIdentifier
from twintext.llm.line_dedup import LineDedup
from twintext.llm.lm_scoring import LanguageModel
from twintext.llm.mixing import Mixture
from twintext.llm.rows import ROW_KEY_COLUMNS, attach, pack_rows
from twintext.llm.secret_scan import BASE_RULES, find_secrets
from twintext.llm.simhash import find_near_duplicate_groups
from twintext.llm.suffix_dedup import remove_duplicate_substrings
from twintext.llm.top_k import quantize, top_k_search
from twintext.runtime import materialize

TRAINING_MIXTURE = Mixture(weights=(5, 2, 1), budget=1.5, max_repeats=2)


def read_input_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    overlaps = find_overlaps(
        read_input_table(spark, data_dir),
        read_input_table(spark, data_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training to measure accuracy."""
    docs = read_input_table(spark, data_dir)
    held_out = in_fold(2, n_folds=4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_input_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document stats for removing spans of 50+ bytes seen in an earlier document."""
    n_bytes = F.length(encode_utf8("text")).cast("bigint")
    return remove_duplicate_substrings(read_input_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("span_starts").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``TRAINING_MIXTURE`` samples from each document."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = TRAINING_MIXTURE.plan(read_input_table(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth id, find the top 20 other embeddings by quantized inner product."""
    vectors = materialize(
        quantize(read_input_table(spark, data_dir, "embeddings"), scale=64)
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base rule match counts and digest, plus the spans of all rules.

    A base rule's span covers the full match, so an assignment's span starts at its keyword.
    """
    docs = read_input_table(spark, data_dir)
    is_base = F.col("rule_no") < len(BASE_RULES)
    start = F.when(is_base, F.col("match_start")).otherwise(F.col("start"))
    span = F.struct(
        start, "rule_no", F.concat_ws(":", "kind", start, "end").alias("label")
    )

    def concat_span_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    counts = {
        f"n_{rule.kind}": F.count_if(F.col("kind") == rule.kind) for rule in BASE_RULES
    }
    match_summary = (
        find_secrets(docs)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            concat_span_labels(F.when(is_base, span)).alias("base"),
            concat_span_labels(span).alias("spans"),
        )
    )
    rows = pack_rows(docs, "text").select(*ROW_KEY_COLUMNS, "row.doc_id")
    report = (
        attach(rows, materialize(match_summary))
        .fillna(0, list(counts))
        .fillna("", ["base", "spans"])
    )
    return report.select(
        "doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document stats for deduplicating long lines shared by five or more documents."""
    text_digest = F.sha2(encode_utf8("text"), 256).alias("kept_sha256")
    deduplicated = LineDedup().apply(read_input_table(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_dropped", text_digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a model trained with a seventh of them held out."""
    model, scores = LanguageModel.fit_and_score(
        read_input_table(spark, data_dir), ~in_fold(2, n_folds=7)
    )
    return scores.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(model.vocabulary.n_tokens.sum()))
        .cast("bigint")
        .alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
