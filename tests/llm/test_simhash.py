import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import as_multiset, documents, generate_words, words
from twintext.llm import simhash
from twintext.llm.components import connected_components
from twintext.llm.queries import simhash_groups
from twintext.runtime import create_local_dataframe


def fingerprint(text):
    tokens = words(text)
    starts = range(max(len(tokens) - 3, bool(tokens)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + 4]).encode(), 42) for i in starts
    ]
    bit_counts = [((np.uint64(hashes) >> bit) & 1).sum() for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def groups(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def expected_components(fingerprints, radius):
    pairs = combinations(set(fingerprints), 2)
    return groups(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius),
    )


def test_report_matches_brute_force(spark, corpus):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in corpus.texts()]
    components = expected_components([value for _, value in fingerprints], 4)

    def get_min_doc_id(value):
        doc_ids = (
            doc_id for doc_id, other in fingerprints if other in components[value]
        )
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    expected = Counter(
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    )
    assert as_multiset(simhash_groups(spark, corpus.folder)) == expected


@pytest.mark.parametrize(
    ("radius", "per_sweep"), [(1, 10**6), (3, 10**6), (4, 10**6), (4, 500)]
)
def test_fingerprint_components_match_all_pairs_comparison(
    spark, monkeypatch, radius, per_sweep
):
    monkeypatch.setattr(simhash, "_VARIANTS_PER_SWEEP", per_sweep)
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < 200:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    signed_fingerprints = np.unique(np.uint64(fingerprints).view(np.int64)).tolist()
    fingerprints_df = create_local_dataframe(
        spark, zip(signed_fingerprints), "fingerprint bigint"
    )
    edges = simhash.link_fingerprints(fingerprints_df, radius).collect()
    assert groups(signed_fingerprints, edges) == expected_components(
        signed_fingerprints, radius
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((1000, leaf) for leaf in range(100, 400)),
    ]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = dict.fromkeys(path, -30) | dict.fromkeys([1000, *range(100, 400)], 100)
    assert dict(connected_components(edges_df).collect()) == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark_without_broadcast):
    text_a, text_b, text_c = (" ".join(generate_words(seed, 3000)) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a + " more"),
        (9, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
    ]
    rows += [
        (7, text_b + " more"),
        (None, text_c),
        (None, text_c),
        (11, None),
        (12, ""),
    ]
    deduplicated = simhash.drop_near_duplicates(
        documents(spark_without_broadcast, rows)
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == {3: 1, 7: 1, None: 1, 11: 1}
    assert set(map(tuple, deduplicated)) <= set(rows)
