from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from tests.llm.corpora import documents, words
from twintext.llm import mixing
from twintext.llm.mixing import Mixture
from twintext.llm.queries import TRAINING_MIXTURE, read_input_table, source_mix

SOURCE_DOC_SCHEMA = "doc_id bigint, text string, source string"


def targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def report(spark, corpus):
    return source_mix(spark, corpus.folder).collect()


def test_source_totals_are_within_half_a_document_of_targets(report, corpus):
    input_rows = [
        (row["doc_id"], row["source"], len(words(row["text"]))) for row in corpus.rows()
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in report) == Counter(
        input_rows
    )
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in targets(sizes).items():
        rows = by_source[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_mixed_corpus_matches_plan_after_repartitioning(
    report, spark_without_broadcast, corpus
):
    docs = read_input_table(spark_without_broadcast, corpus.folder).repartition(7)
    mixed_df = TRAINING_MIXTURE.apply(docs)
    assert mixed_df.columns == [*docs.columns, "copy_no"]
    expected = Counter(
        row[:2] for row in report for _ in range(row.taken // max(row.size, 1))
    )
    assert (
        Counter((row.doc_id, len(words(row.text))) for row in mixed_df.collect())
        == expected
    )


def test_deep_tree_sampling_is_unbiased_by_document_size(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_TREE_FAN_IN", 16)
    rows = [(i, "w " * (1, 5, 40)[i % 3], "hot") for i in range(6000)] + [
        (-1, "w", "unlisted")
    ]
    plan = (
        Mixture({"hot": 1}, budget=0.3)
        .plan(documents(spark, rows, SOURCE_DOC_SCHEMA))
        .toPandas()
    )
    hot_plan = plan[plan.source == "hot"]
    assert plan[plan.source == "unlisted"].copies.tolist() == [0]
    assert (
        abs((hot_plan["size"] * hot_plan.copies).sum() - hot_plan.target.iloc[0]) <= 20
    )
    assert np.allclose(hot_plan.groupby("size").copies.mean(), 0.3, atol=0.04)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        Mixture([1, -1])
