import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    QUESTION,
    as_multiset,
    documents,
    generate_words,
    lower,
    sha256,
)
from twintext.llm import decontamination
from twintext.llm.decontamination import decontaminate, find_overlaps
from twintext.llm.queries import benchmark_overlap
from twintext.llm.suffix_automaton import SuffixAutomaton
from twintext.runtime import materialize

ITEM_SCHEMA = "item_id bigint, text string"


def expected_overlaps(texts, items, ngram_size):
    """Yield each document's id, word count, matched word count and sorted matching item ids."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(1, len(words) - ngram_size + 1)):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in texts:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=150), max_size=4), st.text("abc", max_size=100))
def test_automaton_tracks_the_longest_match(items, text):
    text += "".join(items)
    automaton = SuffixAutomaton.of(item.encode() for item in items)
    _, lengths = automaton.longest_matches(np.array(list(text.encode()), int))
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in ["", *items])
        )
        for end in range(1, len(text) + 1)
    ]
    assert lengths.tolist() == expected


def test_report_matches_brute_force(spark, corpus):
    items = [(row["item_id"], row["text"]) for row in corpus.rows("benchmark")]
    expected = Counter(
        (doc_id, n_words, n_hit, len(ids), sha256(",".join(ids)), n_hit > 0)
        for doc_id, n_words, n_hit, ids in expected_overlaps(corpus.texts(), items, 10)
    )
    report = benchmark_overlap(spark, corpus.folder)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in get_executed_plan(report)
    assert as_multiset(report.drop("longest_match")) == expected


def test_multi_pass_matches_brute_force_on_dense_overlaps(spark):
    items = [(i, " ".join(generate_words(i, 2 + i % 9, 5))) for i in range(20)]
    texts = [(i, " ".join(generate_words(-i, 3 * i, 6))) for i in range(50)]
    overlaps = find_overlaps(
        documents(spark, texts), documents(spark, items, ITEM_SCHEMA), 4, 250
    )
    rows = overlaps.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sorted(map(tuple, rows)) == list(expected_overlaps(texts, items, 4))


def test_multi_pass_matches_single_pass_without_persisting_text(
    spark_without_broadcast, monkeypatch
):
    materialized_schemas = []

    def materialize_spy(df):
        materialized_schemas.append(df.schema.simpleString())
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [(i or None, " ".join(generate_words(i, 2 + i % 9, 5))) for i in range(20)]
    texts = [(i % 7 or None, " ".join(generate_words(-i, 3 * i, 6))) for i in range(30)]
    docs = documents(spark_without_broadcast, [*texts, *texts[-3:], (1, None)])
    benchmark = documents(spark_without_broadcast, items, ITEM_SCHEMA)
    multi_pass, single_pass = (
        find_overlaps(docs, benchmark, 4, size).collect() for size in (250, 10**6)
    )
    assert Counter(map(str, multi_pass)) == Counter(map(str, single_pass))
    assert materialized_schemas and not any(
        "text" in schema for schema in materialized_schemas
    )


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    padding = "é " * 10
    texts = [
        (1, f"{padding}«, {QUESTION}?» {padding}"),
        (2, QUESTION),
        (3, None),
        (4, "Clean."),
    ]
    cleaned = decontaminate(
        documents(spark, texts), documents(spark, [(1, QUESTION)], ITEM_SCHEMA)
    )
    assert dict(cleaned.collect()) == {
        1: f"{padding}«, ?» {padding}",
        3: None,
        4: "Clean.",
    }
    plan = cleaned._jdf.queryExecution().sparkPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == plan.count("apply(") == 1
        and "Exchange" not in plan
    )


def test_empty_benchmark(spark):
    row = find_overlaps(
        documents(spark, [(1, "a b")]), documents(spark, [], ITEM_SCHEMA)
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
