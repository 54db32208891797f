"""Scan documents for credentials, using a trigram index to skip most regex evaluations."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintext.llm.rows import ROW_KEY_COLUMNS, attach, pack_rows
from twintext.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from twintext.operators.joins import lookup_join
from twintext.runtime import create_local_dataframe, materialize

_BLOCK_BYTES = 4096

_KEY_LABEL_PATTERN = r"[A-Z ]{0,20}PRIVATE KEY-----"
_COMPLETE_KEY_PATTERN = (
    rf"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_LABEL_PATTERN}"
)
# If a key has no END line, match through the end of its headers and base64 body.
_TRUNCATED_KEY_PATTERN = (
    r"(?:(?:\s|\\[nr])++(?:(?:Proc-Type|DEK-Info): [\w,-]++"
    r"""|[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?![^\r\n\\"'])))*+"""
)


@dataclass(frozen=True)
class Rule:
    """A Java regex that detects one kind of secret. It must not match the empty string.

    In each leftmost non-overlapping match, capture group ``group`` holds the secret and must end
    where the match ends. Secrets shorter than ``min_length`` characters are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Generic secret patterns.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of well-known credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL_PATTERN}(?:{_COMPLETE_KEY_PATTERN}|{_TRUNCATED_KEY_PATTERN})",
    ),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/:@]{3,}+)(?=@)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index of the lowercased text: one posting per byte trigram and row key.

    Persist the full index, sorted by trigram, to try new rules without reindexing. For a one-off
    scan, pass ``trigrams`` to index only those that will be queried.
    """

    def explode_start_positions(column: str, step: int) -> Column:
        return F.explode(F.sequence(F.lit(1), F.length(column) - 2, F.lit(step))).alias(
            "start"
        )

    encoded_docs = pack_rows(docs, "text").select(
        *ROW_KEY_COLUMNS, F.lower("row.text").cast("binary").alias("data")
    )
    postings = (
        encoded_docs.filter(F.length("data") >= 3)
        .select("*", explode_start_positions("data", _BLOCK_BYTES))
        .select(
            *ROW_KEY_COLUMNS,
            F.substring("data", F.col("start"), _BLOCK_BYTES + 2).alias("block"),
        )
        .select("*", explode_start_positions("block", 1))
        .select(
            F.substring("block", F.col("start"), 3).alias("trigram"), *ROW_KEY_COLUMNS
        )
    )
    if trigrams is not None:
        postings = postings.filter(
            F.col("trigram").cast("string").isin(sorted(trigrams))
        )
    return postings.distinct()


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each secret's ``doc_id``, ``kind``, ``rule_no``, ``start``, ``end`` and row key.

    Offsets are zero-based code point positions with an exclusive end. They cover the text to mask,
    such as an assignment's value; the full match runs from ``match_start`` to the same end. Each
    rule is evaluated only on texts that satisfy its trigram query, or on all texts if it has no
    required trigrams. ``index`` is a stored ``build_trigram_index`` result for the same documents.

    Null and empty texts have no matches. Duplicate rows are reported once, and rows with a shared
    or null id are distinguished by ``content_key``.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    rows = attach(
        pack_rows(docs, "text"), materialize(_find_candidates(docs, queries, index))
    )
    text = F.col("row.text")

    def apply_rule(rule_no: int) -> Column:
        is_candidate = F.array_contains("rule_nos", rule_no) | F.lit(
            queries[rule_no] == MATCH_ALL
        )
        rule_matches = F.when(
            text.rlike(rules[rule_no].pattern),
            _extract_matches(text, rules[rule_no], rule_no),
        )
        return F.when(is_candidate, rule_matches)

    matches_by_rule = F.array(*map(apply_rule, range(len(rules))))
    matches = rows.select(
        "row.doc_id", *ROW_KEY_COLUMNS, F.explode(matches_by_rule).alias("matches")
    )
    cumulative_window = Window.partitionBy(*ROW_KEY_COLUMNS, "rule_no").orderBy(
        "match_no"
    )
    return (
        matches.select("doc_id", *ROW_KEY_COLUMNS, F.inline("matches"))
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .filter("counts")
        .withColumn("kind", F.lit([rule.kind for rule in rules])[F.col("rule_no")])
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn("match_start", F.col("end") - F.col("match_size"))
        .select(
            "doc_id", "kind", "rule_no", "start", "end", *ROW_KEY_COLUMNS, "match_start"
        )
    )


def _find_candidates(
    docs: DataFrame, queries: Sequence[Query], index: DataFrame | None
) -> DataFrame:
    """Return the ``rule_nos`` for which each text contains all trigrams of a query alternative."""
    terms = [
        (trigram.encode(), rule_no, alternative_no, len(alternative))
        for rule_no, query in enumerate(queries)
        for alternative_no, alternative in enumerate(query)
        for trigram in alternative
    ]
    query_trigrams = sorted({term[0] for term in terms})
    if index is None:
        postings = build_trigram_index(
            docs, [trigram.decode() for trigram in query_trigrams]
        )
    else:
        postings = index.filter(F.col("trigram").isin(query_trigrams))
    schema = "trigram binary, rule_no int, choice_no int, n_needed int"
    return (
        lookup_join(
            postings,
            create_local_dataframe(docs.sparkSession, terms, schema),
            ["trigram"],
        )
        .groupBy(*ROW_KEY_COLUMNS, "rule_no", "choice_no", "n_needed")
        .count()
        .filter("count = n_needed")
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.collect_set("rule_no").alias("rule_nos"))
    )


def _extract_matches(text: Column, rule: Rule, rule_no: int) -> Column:
    """Extract each secret's length and end offset delta; a running sum gives absolute offsets."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    return F.transform(
        parts,
        lambda part, match_no: F.struct(
            F.lit(rule_no).alias("rule_no"),
            match_no.alias("match_no"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match"]).alias("match_size"),
            F.length(part["secret"]).alias("size"),
            (F.length(part["secret"]) >= rule.min_length).alias("counts"),
        ),
    )
