import pytest

from tests.llm.corpora import BOILERPLATE, as_multiset, documents
from twintext.llm.line_dedup import LineDedup
from twintext.llm.line_runs import LineHashIndex
from twintext.llm.queries import deduplicated_lines
from twintext.llm.queries_sql import DEDUPLICATED_LINES


def test_report_matches_sql(spark, corpus):
    assert as_multiset(deduplicated_lines(spark, corpus.folder)) == corpus.sql(
        DEDUPLICATED_LINES
    )


def test_thresholds_count_code_points_and_documents(spark_without_broadcast):
    long = "😀" * 40
    short = "😀" * 39
    rare = "é" * 40
    texts = [
        (i, f"{long}\n {short} \n{rare if i else rare.upper()}\n{long}")
        for i in range(5)
    ]
    cleaned = LineDedup().apply(documents(spark_without_broadcast, texts), n_batches=2)
    expected = {
        i: text.removeprefix(f"{long}\n").removesuffix(f"\n{long}") for i, text in texts
    }
    assert dict(cleaned.select("doc_id", "text").collect()) == expected | {
        4: texts[4][1]
    }


def test_incremental_batches_are_compacted_and_replay_is_idempotent(spark, tmp_path):
    def ingest(batch_no):
        index = LineHashIndex(spark, str(tmp_path / "my runs"), n_buckets=2, fan_out=2)
        docs = documents(spark, [(batch_no, f"own\n{BOILERPLATE}")])
        return (
            LineDedup(min_docs=3).ingest(docs, index, batch_no).first().n_dropped,
            index.levels(),
        )

    assert ingest(1) == (0, {1: 0})
    assert ingest(2) == (0, {2: 1})
    assert ingest(2) == (0, {2: 1})
    assert ingest(3) == (1, {2: 1, 3: 0})
    with pytest.raises(ValueError, match="batch 4"):
        ingest(5)
