from collections import Counter

import corpus_pipeline
from tests.llm.corpora import BOILERPLATE, CONFLICTING_COLUMNS, QUESTION
from twintext.llm.decontamination import find_overlaps
from twintext.llm.queries import read_input_table
from twintext.runtime import store


def test_each_stage_transforms_corpus_and_preserves_columns(spark, corpus):
    input_df = docs = read_input_table(spark, corpus.folder)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, corpus.folder), name)
        results.append(docs)
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    identified, trimmed, deduplicated, decontaminated, mixed = (
        result.collect() for result in results
    )

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    regular_ids = {row["doc_id"] for row in corpus.rows() if row["n_chars"]}
    assert not {9000, 9001, 9002, 9003} & count_ids(identified).keys()
    assert len(regular_ids - count_ids(identified).keys()) <= 0.01 * len(regular_ids)

    assert count_ids(trimmed) == count_ids(identified)
    assert [row.doc_id for row in trimmed if BOILERPLATE in row.text] == [None]
    assert all(row.n_chars == len(row.text) for row in trimmed + decontaminated)

    assert (
        0.8 * len(trimmed)
        < len(deduplicated)
        == len({row.text for row in deduplicated})
    )

    benchmark_df = read_input_table(spark, corpus.folder, "benchmark")
    assert find_overlaps(results[3], benchmark_df).filter("n_hit > 0").isEmpty()
    no_overlap_df = (
        find_overlaps(results[2], benchmark_df)
        .filter("n_hit = 0")
        .select("doc_id", "text")
    )
    assert set(no_overlap_df.collect()) <= {
        (row.doc_id, row.text) for row in decontaminated
    }
    assert not any(QUESTION in row.text for row in decontaminated)

    assert {row.copy_no for row in mixed} == {1, 2}
    assert {row[:-1] for row in mixed} <= set(decontaminated)
    assert all(row[column] == "mine" for row in mixed for column in CONFLICTING_COLUMNS)
