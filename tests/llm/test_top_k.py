from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import as_multiset
from twintext.llm.queries import nearest_embeddings
from twintext.llm.queries_sql import NEAREST_EMBEDDINGS
from twintext.llm.top_k import quantize, top_k_search
from twintext.runtime import create_local_dataframe

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def test_report_matches_sql(spark, corpus):
    assert as_multiset(nearest_embeddings(spark, corpus.folder)) == corpus.sql(
        NEAREST_EMBEDDINGS
    )


@pytest.mark.parametrize(
    ("low", "high", "sign", "k"),
    [(-2, 3, 1, 7), (2**27, 2**27 + 9, -1, 3), (-50, 50, 1, 500)],
    ids=["ties", "negative scores too large for doubles", "fewer than k"],
)
def test_search_with_multiple_blocks_and_lists_matches_brute_force(
    spark, low, high, sign, k
):
    candidates = np.random.default_rng(0).integers(low, high, (120, 7))
    queries = sign * candidates[:20]
    expected = Counter()
    for query_id, scores in enumerate((queries @ candidates.T).tolist()):
        neighbors = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        expected.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, 1)
        )
    input_dfs = (
        create_local_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
        for vectors in (queries, candidates)
    )
    result_df = top_k_search(
        *input_dfs, k, n_lists=3, queries_per_block=8, candidates_per_block=40
    )
    assert as_multiset(result_df) == expected


def test_quantize_drops_vectors_whose_scores_could_overflow(spark):
    embeddings_df = create_local_dataframe(
        spark, [(1, [1e30]), (2, [-0.01])], "vec_id int, embedding array<float>"
    )
    assert quantize(embeddings_df, 64).collect() == [(2, [-1])]
