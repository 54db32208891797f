import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents
from twintext.llm.language_id import LanguageIdentifier, _TransitionTable, _PhraseParser
from twintext.llm.queries import predicted_languages, read_input_table
from twintext.llm.suffix_automaton import SuffixAutomaton

LABELLED_DOC_SCHEMA = "doc_id bigint, text string, lang string"


def count_greedy_phrases(text, sample):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=60), st.lists(st.text("abcd", max_size=40), min_size=1))
def test_phrase_counts_match_a_greedy_parse(sample, texts):
    blocks = np.array(
        [list(text.encode().ljust(40, b"\0")) for text in texts], np.uint8
    ).T
    counts = _PhraseParser(SuffixAutomaton.of([sample.encode()])).count_phrases(blocks)
    assert counts.tolist() == [count_greedy_phrases(text, sample) for text in texts]


def test_large_alphabet_parses_exactly_with_compact_transition_table():
    rng = np.random.default_rng(0)
    sample = rng.integers(1, 250, 5000, np.uint8)
    blocks = np.stack([sample[start : start + 60] for start in range(0, 4000, 50)])
    blocks[:, ::7] = rng.integers(1, 256, blocks[:, ::7].shape)
    automaton = SuffixAutomaton.of([sample.tobytes()])
    expected = [
        count_greedy_phrases(block.tobytes(), sample.tobytes()) for block in blocks
    ]
    assert _PhraseParser(automaton).count_phrases(blocks.T).tolist() == expected
    n_bytes = sum(
        table.nbytes for table in vars(_TransitionTable.of(automaton)).values()
    )
    assert n_bytes < 100 * len(automaton.lengths)


def test_held_out_accuracy_and_edge_case_rows(spark, corpus):
    rows = predicted_languages(spark, corpus.folder).collect()
    assert len(rows) == len(corpus.rows())
    assert all(0 <= row.score <= 1 for row in rows)
    assert {9000, 9001, 9002, 9003} <= {
        row.doc_id for row in rows if row.lang_pred == "und"
    }
    for row in rows:
        bucket = (
            None if row.doc_id is None else zlib.crc32(str(row.doc_id).encode()) % 4
        )
        assert row.held_out == (bucket == 2)
    labels = {row["doc_id"]: row["lang"] for row in corpus.rows() if row["n_chars"]}
    correct = [
        row[2] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(correct) > 0.95


def test_sample_is_bounded_and_ignores_duplicates_and_row_order(spark, corpus):
    docs = read_input_table(spark, corpus.folder)
    model = LanguageIdentifier.fit(docs, sample_bytes=4096)
    assert all(3000 < len(sample) <= 4096 + 32 for sample in model.samples.values())
    assert (
        LanguageIdentifier.fit(docs.union(docs).repartition(5), sample_bytes=4096)
        == model
    )


def test_tie_breaking_and_small_samples(spark):
    rows = [
        (1, "the cat sat on the mat", "b"),
        (2, "the cat sat on the mat", "a"),
        (3, "x", "c"),
    ]
    docs = documents(spark, rows, LABELLED_DOC_SCHEMA)
    predicted = LanguageIdentifier.fit(docs).predict(docs).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predicted] == ["a", "a", "c"]
    assert round(predicted[0].score, 6) == 0.5


def test_no_labelled_rows(spark):
    unlabelled = documents(spark, [(1, "words", None)], LABELLED_DOC_SCHEMA)
    assert (
        LanguageIdentifier.fit(unlabelled).predict(unlabelled).first().lang_pred
        == "und"
    )
