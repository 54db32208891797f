"""Test task-level processing of text batches without Spark."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import words
from twintext.llm.decontamination import _BenchmarkIndex
from twintext.llm.language_id import _identify_languages, _PhraseParser
from twintext.llm.lm_scoring import _to_shard
from twintext.llm.simhash import _compute_fingerprints
from twintext.llm.suffix_automaton import SuffixAutomaton
from twintext.llm.words import WHITESPACE_TABLE, TokenizedTexts, iter_text_chunks


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZÉ \t\n\x00\x1c\xa0😀")), st.integers(1, 20))
def test_tokenization_matches_regex_for_any_chunk_size(texts, chunk_size):
    column = pa.array([text.encode() for text in texts], pa.binary())
    chunks = [
        TokenizedTexts.of(column[rows], WHITESPACE_TABLE)
        for rows in iter_text_chunks(column, chunk_size)
    ]
    actual_words = [
        word[:-1].decode() for chunk in chunks for word in chunk.to_arrow().to_pylist()
    ]
    assert actual_words == [word for text in texts for word in words(text)]
    assert [n for chunk in chunks for n in chunk.counts] == [
        len(words(text)) for text in texts
    ]


@pytest.mark.parametrize("blank", [b"", b" \n"])
def test_handles_batch_with_no_words(blank):
    texts = pa.array([blank])
    empty_lists = pa.array([[]], pa.list_(pa.int32()))
    assert _compute_fingerprints(texts, 4).to_pylist() == [0]
    assert (
        _identify_languages(texts, {"en": _PhraseParser(SuffixAutomaton.of([b"a"]))})[
            0
        ]["score"].as_py()
        == 1
    )
    for item_text in (b"a b", blank):
        benchmark = _BenchmarkIndex.of(
            pa.table({"item_id": ["1"], "text": [item_text]}), 10
        )
        assert (
            benchmark.match(texts, empty_lists, empty_lists)[0]["n_words"].as_py() == 0
        )
    shard = _to_shard(
        pa.record_batch({"doc_id": [1], "training": [True], "text": texts})
    )
    assert (shard["words"].to_pylist(), shard["counts"].to_pylist()) == ([[b""]], [[1]])
