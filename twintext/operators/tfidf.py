"""TF-IDF over word n-grams, in long format with one entry per pair and term.

There are about 30 entries per pair, and a common word appears in a third of all pairs, so entries
are never shuffled. Instead, pairs are hash-partitioned into shards before their text is exploded.
Each shard emits its distinct terms, receives their global statistics, and joins and normalizes its
entries locally. This avoids skew: even a hot term is shuffled only once per shard.
"""

from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintext.functions.scores import smooth_idf
from twintext.functions.text import run_ends, word_terms, word_tokens
from twintext.operators.corpus import BY_PAIR, PAIR_KEY
from twintext.operators.ordering import number_ranges, number_rows
from twintext.operators.shards import (
    MAX_TASKS,
    SHARD,
    repartition_by_key,
    hash_shard_id,
)
from twintext.runtime import task_count
from twintext.settings import TfidfSettings

NGRAM_RANGE = TfidfSettings().ngram_range
TEXT_BYTES_PER_SHARD = 3_000_000
# Including the shard in the grouping key tells Spark that a pair's entries are already co-located.
ROW_KEY = [*BY_PAIR, SHARD]

NgramRange = tuple[int, int]


def term_hash(term: Column) -> Column:
    """Return a 63-bit hash of the term that is deterministic across clusters.

    Collisions are unlikely below billions of terms, and only cause two terms to be counted as one.
    """
    return F.shiftrightunsigned(F.xxhash64(term), 1)


def with_terms(
    text_df: DataFrame,
    ngram_range: NgramRange = NGRAM_RANGE,
    text_col: str = "text",
    hashed: bool = False,
) -> DataFrame:
    """Add a ``terms`` array with the n-grams of ``text_col`` or their hashes, keeping duplicates."""
    tokenized = text_df.withColumn("terms", word_tokens(F.col(text_col)))
    terms = word_terms(F.col("terms"), ngram_range)
    return tokenized.withColumn(
        "terms", F.transform(terms, term_hash) if hashed else terms
    )


def explode_distinct_terms(
    text_df: DataFrame, ngram_range: NgramRange = NGRAM_RANGE, hashed: bool = False
) -> DataFrame:
    """Explode each row into one row per distinct ``term`` in its text."""
    term = F.explode(F.array_distinct("terms"))
    return (
        with_terms(text_df, ngram_range, hashed=hashed)
        .withColumn("term", term)
        .drop("terms")
    )


def count_terms(
    text_df: DataFrame, ngram_range: NgramRange = NGRAM_RANGE, hashed: bool = False
) -> DataFrame:
    """Explode each row into one row per distinct ``term``, with its term frequency ``tf``.

    Both columns are null for a row with no terms. Counts come from run-length encoding each row's
    sorted term array, so no aggregation is needed.
    """
    terms, ends = F.col("terms"), F.col("ends")

    def build_entry(run_end: Column, run_index: Column) -> Column:
        tf = run_end - F.coalesce(F.get(ends, run_index - 1), F.lit(0))
        return F.struct(terms[run_end - 1].alias("term"), tf.cast("bigint").alias("tf"))

    runs = with_terms(text_df, ngram_range, hashed=hashed).withColumn(
        "terms", F.sort_array(terms)
    )
    runs = runs.withColumn("ends", run_ends(terms))
    return runs.select(*text_df.columns, F.inline_outer(F.transform(ends, build_entry)))


def document_frequencies(
    corpus: DataFrame, ngram_range: NgramRange = NGRAM_RANGE
) -> DataFrame:
    """Return one row per ``term`` with ``df``, the number of pairs that contain it."""
    return (
        explode_distinct_terms(corpus, ngram_range)
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )


class TermMatrix:
    """The document-term matrix of a corpus, where each pair is one document."""

    def __init__(self, corpus: DataFrame, ngram_range: NgramRange = NGRAM_RANGE):
        self.ngram_range = ngram_range
        self.n_pairs, n_bytes = corpus.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        required_shards = task_count(
            corpus.sparkSession, n_bytes or 0, TEXT_BYTES_PER_SHARD
        )
        self._n_shards = min(required_shards, MAX_TASKS)
        # An oversized shard's terms may not fit in a hash table; sort-merge join can spill to disk.
        self._join_method = "shuffle_hash" if required_shards <= MAX_TASKS else "merge"
        self._corpus, self._hashed = corpus, False
        sharded = corpus.withColumn(SHARD, hash_shard_id(self._n_shards, *PAIR_KEY))
        self._shards = sharded.repartitionById(
            self._n_shards, SHARD
        ).sortWithinPartitions(*BY_PAIR)

    def hashed(self) -> Self:
        """Return a copy that uses ``term_hash`` as ``term`` in ``shared_terms`` and ``entries``.

        Integers are smaller to shuffle and faster to sort than strings.
        """
        matrix = copy(self)
        matrix._hashed = True
        return matrix

    def idf(self) -> Column:
        """Compute the IDF from the ``df`` column, treating null as a document frequency of 1."""
        return smooth_idf(F.coalesce("df", F.lit(1)), self.n_pairs)

    def vocabulary(self) -> DataFrame:
        """Return ``df`` and ``idf`` for each ``term``."""
        return document_frequencies(self._corpus, self.ngram_range).withColumn(
            "idf", self.idf()
        )

    def numbered_terms(self, min_df: int = 1, max_df: int | None = None) -> DataFrame:
        """Return terms in ``min_df`` to ``max_df`` pairs, with ``term_no`` in code point order."""
        in_df_range = F.col("df").between(
            min_df, self.n_pairs if max_df is None else max_df
        )
        return number_rows(
            self.vocabulary().filter(in_df_range).drop("idf"), ["term"], "term_no"
        )

    def shared_terms(self) -> DataFrame:
        """Return each shard's terms that occur in multiple pairs of the corpus, with their ``df``.

        Most terms occur in a single pair, so their statistics need not be shuffled back.
        ``min_hash`` is the minimum hash of a term's pairs; co-occurring terms tend to share it.
        ``is_first`` flags exactly one shard per term.
        """
        pairs = self._shards.withColumn("hash", F.hash(*PAIR_KEY))
        pair_terms = explode_distinct_terms(pairs, self.ngram_range, self._hashed)
        shard_stats = pair_terms.groupBy(SHARD, "term").agg(
            F.count("*").alias("count"), F.min("hash").alias("hash")
        )
        term_window = Window.partitionBy("term")
        doc_freq = F.sum("count").over(term_window).alias("df")
        min_hash = F.min("hash").over(term_window).alias("min_hash")
        is_first = (F.min(SHARD).over(term_window) == F.col(SHARD)).alias("is_first")
        repartitioned = repartition_by_key(shard_stats, self._n_shards, "term")
        return repartitioned.select(SHARD, "term", doc_freq, min_hash, is_first).filter(
            F.col("df") > 1
        )

    def terms_from(self, vocabulary: DataFrame) -> DataFrame:
        """Return the vocabulary rows for the terms that occur in each shard.

        Tasks are sized for this corpus. The vocabulary is the streamed side of the join, so it can
        be any size.
        """
        shard_terms = (
            explode_distinct_terms(self._shards, self.ngram_range)
            .select(SHARD, "term")
            .distinct()
        )
        repartitioned = repartition_by_key(shard_terms, self._n_shards, "term").hint(
            self._join_method
        )
        return repartitioned.join(vocabulary, "term")

    def entries(self, shard_terms: DataFrame) -> DataFrame:
        """Return the ``count_terms`` rows left-joined to ``shared_terms`` or ``terms_from``."""
        counts = count_terms(self._shards, self.ngram_range, self._hashed)
        return self._join_in_place(counts, shard_terms)

    def spelled_entries(self, hashed_terms: DataFrame) -> DataFrame:
        """Return hashed ``entries`` for non-null terms, keeping the term text in ``words``."""
        counts = count_terms(self._shards, self.ngram_range).filter(
            F.col("term").isNotNull()
        )
        hashed_counts = counts.withColumns(
            {"words": F.col("term"), "term": term_hash(F.col("term"))}
        )
        return self._join_in_place(hashed_counts, hashed_terms)

    def attach(self, matrix_rows: DataFrame, pairs_df: DataFrame) -> DataFrame:
        """Left-join per-pair data to rows aggregated from entries, shuffling only ``pairs_df``."""
        sharded = pairs_df.withColumn(SHARD, hash_shard_id(self._n_shards, *PAIR_KEY))
        copartitioned = sharded.repartitionById(self._n_shards, SHARD).hint(
            self._join_method
        )
        return matrix_rows.join(copartitioned, ROW_KEY, "left")

    def weights(self) -> DataFrame:
        """Return the TF-IDF ``weight`` per pair and ``term``, using the IDF of this corpus."""
        return self._own_weights().drop(SHARD)

    def weights_from(self, vocabulary: DataFrame) -> DataFrame:
        """Return the TF-IDF ``weight`` per pair and ``term``, using a fitted ``idf``.

        Out-of-vocabulary terms are dropped and do not affect normalization.
        """
        return _normalize_weights(
            self.entries(self.terms_from(vocabulary)), F.col("idf")
        ).drop(SHARD)

    def top_terms(self, k: int) -> DataFrame:
        """Return each pair's top ``k`` terms by weight, ranked in ``place``; ties break by term."""
        rank_window = Window.partitionBy(*ROW_KEY).orderBy(F.desc("weight"), "term")
        ranked = self._own_weights().withColumn(
            "place", F.row_number().over(rank_window)
        )
        return ranked.filter(F.col("place") <= k).select(
            *PAIR_KEY, "place", "term", "weight"
        )

    def sparse_rows(self) -> DataFrame:
        """Return a sparse vector per pair: ``n_features``, sorted ``indices`` and ``weights``."""
        shard_counts = (
            explode_distinct_terms(self._shards, self.ngram_range)
            .groupBy(SHARD, "term")
            .count()
        )
        # A single shuffle counts the terms, orders them and collects the shards that contain them.
        grouped_terms = shard_counts.repartitionByRange(self._n_shards, "term").groupBy(
            "term"
        )
        term_stats = grouped_terms.agg(
            F.sum("count").alias("df"), F.collect_list(SHARD).alias(SHARD)
        )
        terms = number_ranges(term_stats, ["term"], "term_no")
        entries = self.entries(terms.withColumn(SHARD, F.explode(SHARD)))
        vectors = collect_normalized_rows(
            entries, F.col("term_no"), F.col("tf") * self.idf()
        )
        n_features = F.lit(terms.count()).cast("bigint").alias("n_features")
        return vectors.select(*PAIR_KEY, n_features, "indices", "weights")

    def hashed_rows(self, n_buckets: int) -> DataFrame:
        """Return a feature-hashed sparse vector per pair; ``indices`` may repeat on collisions."""
        bucket = F.when(
            F.col("term").isNotNull(), F.pmod(F.xxhash64("term"), F.lit(n_buckets))
        )
        vectors = collect_normalized_rows(
            self.entries(self.shared_terms()), bucket, F.col("tf") * self.idf()
        )
        return vectors.select(*PAIR_KEY, "indices", "weights")

    def question_cosines(self) -> DataFrame:
        """Return the TF-IDF ``cosine`` and ``n_shared`` term count of each pair's two questions."""
        questions = self._shards.select(
            *ROW_KEY, F.posexplode(F.array("q1", "q2")).alias("side", "q")
        )
        terms = with_terms(questions, self.ngram_range, "q")
        terms = terms.withColumn("term", F.explode_outer("terms"))
        counts = terms.groupBy(*ROW_KEY, "term").agg(
            F.count(F.when(F.col("side") == 0, F.col("term"))).alias("tf1"),
            F.count(F.when(F.col("side") == 1, F.col("term"))).alias("tf2"),
        )
        weight1 = F.col("tf1") * self.idf()
        weight2 = F.col("tf2") * self.idf()
        norm_product = F.sqrt(F.sum(weight1 * weight1) * F.sum(weight2 * weight2))
        cosine = F.coalesce(
            F.try_divide(F.sum(weight1 * weight2), norm_product), F.lit(0.0)
        )
        return (
            self._join_in_place(counts, self.shared_terms())
            .groupBy(*ROW_KEY)
            .agg(
                F.count_if(F.least("tf1", "tf2") > 0).alias("n_shared"),
                cosine.alias("cosine"),
            )
            .select(*PAIR_KEY, "n_shared", "cosine")
        )

    def _own_weights(self) -> DataFrame:
        return _normalize_weights(self.entries(self.shared_terms()), self.idf())

    def _join_in_place(self, entries: DataFrame, shard_terms: DataFrame) -> DataFrame:
        copartitioned = shard_terms.repartitionById(self._n_shards, SHARD).hint(
            self._join_method
        )
        return entries.join(copartitioned, [SHARD, "term"], "left")


def _normalize_weights(entries: DataFrame, idf: Column) -> DataFrame:
    weighted = entries.select(*ROW_KEY, "term", (F.col("tf") * idf).alias("weight"))
    weight = F.col("weight")
    l2_norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*ROW_KEY)))
    normalized = (weight / l2_norm).alias("weight")
    return weighted.filter(weight.isNotNull()).select(
        *PAIR_KEY, SHARD, "term", normalized
    )


def collect_normalized_rows(
    entries: DataFrame,
    index: Column,
    weight: Column,
    scale: Column | float = 1.0,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate each pair's entries into ascending ``indices`` and L2-normalized ``weights``.

    Entries with a null index contribute to the norm, ``length``, but are omitted from the vector.
    Each output weight is also multiplied by its ``scale``. ``aggregates`` become extra columns.
    """
    entry = F.struct(index.alias("index"), (weight * scale).alias("weight"))
    aggregated = entries.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(F.when(index.isNotNull(), entry))).alias("entries"),
        F.sqrt(F.sum(weight * weight)).alias("length"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    weights = F.transform("entries.weight", lambda value: value / F.col("length"))
    vectors = aggregated.withColumns(
        {"indices": F.col("entries.index"), "weights": weights}
    )
    return vectors.drop("entries")
