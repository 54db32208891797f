import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import MAX_ID, as_multiset, documents, sha256
from twintext.llm.multikey_sort import multikey_ranks
from twintext.llm.queries import repeated_spans
from twintext.llm.suffix_dedup import (
    _find_duplicates_in_bucket,
    _Splitters,
    _window_keys,
    remove_duplicate_substrings,
)
from twintext.llm.suffixes import Suffixes


def expected_removal_masks(texts, min_length):
    """Yield (doc_id, bytes, mask) per text, masking windows that occur in an earlier document."""
    rows = [
        (doc_id, MAX_ID if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in texts
    ]
    first_seen = {}
    for _, doc_key, data in sorted(rows, key=lambda row: row[1]):
        for start in range(len(data) - min_length + 1):
            first_seen.setdefault(data[start : start + min_length], doc_key)
    for doc_id, doc_key, data in rows:
        mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if first_seen[data[start : start + min_length]] < doc_key:
                mask[start : start + min_length] = True
        yield doc_id, np.frombuffer(data, np.uint8), mask


def generate_overlapping_texts(seed, n_texts, alphabet):
    """Generate (doc_id, text) pairs from random characters and previously generated substrings."""
    rng, texts = random.Random(seed), []
    for _ in range(n_texts):
        text = ""
        for _ in range(rng.randrange(6)):
            start = rng.randrange(100)
            text += rng.choice([*texts, text])[start : start + rng.randrange(120)]
            text += "".join(rng.choices(alphabet, k=rng.choice([0, 1, 70])))
        texts.append(text)
    return list(zip(rng.sample(range(-50, 500), n_texts), texts, strict=True))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(0, 3)] * 3)))
def test_multikey_quicksort_ranks_rows(rows):
    ranks = multikey_ranks(np.array(rows, np.uint64).reshape(-1, 3))
    assert ranks.tolist() == [sorted(rows).index(row) for row in rows]


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 2, 9, 26, 50, 64]),
    st.sampled_from(["a", "ab"]),
)
def test_duplicate_spans_are_independent_of_splitters(seed, min_length, alphabet):
    texts = [*generate_overlapping_texts(seed, 12, alphabet), (600, "a" * 64)]
    doc_ids, data = zip(*texts, strict=True)
    batch = pa.record_batch({"doc_key": doc_ids, "content_key": doc_ids, "text": data})
    suffixes = Suffixes.concat(list(Suffixes.of_texts(batch, min_length)))
    keys = _window_keys(suffixes.narrowed(*suffixes.windows(), 1)).tolist()
    splitter_keys = sorted(random.Random(seed).choices(keys, k=4) * 2)
    blocks, spans = zip(
        *_Splitters(np.uint8(splitter_keys), min_length).deal(suffixes), strict=True
    )
    all_blocks = pa.concat_batches(blocks)
    for bucket in all_blocks["bucket"].unique():
        bucket_blocks = all_blocks.filter(pc.equal(all_blocks["bucket"], bucket))
        spans += tuple(
            _find_duplicates_in_bucket(
                Suffixes.from_blocks([bucket_blocks], min_length)
            )
        )
    actual_masks = {doc_id: np.zeros(len(text), bool) for doc_id, text in texts}
    for span in pa.concat_batches(spans).to_pylist():
        actual_masks[span["doc_key"]][span["start"] : span["end"]] = True
    for doc_id, _, expected_mask in expected_removal_masks(texts, min_length):
        assert np.array_equal(actual_masks[doc_id], expected_mask)


def test_report_matches_brute_force(spark, corpus):
    def summarize(doc_id, data, mask):
        n_spans = np.count_nonzero(np.diff(np.int8(mask), prepend=0) > 0)
        return doc_id, len(data), mask.sum(), n_spans, sha256(data[~mask].tobytes())

    expected = Counter(
        summarize(*row) for row in expected_removal_masks(corpus.texts(), 50)
    )
    assert as_multiset(repeated_spans(spark, corpus.folder)) == expected


def test_multi_pass_dedup_with_small_buckets_and_skewed_input(spark_without_broadcast):
    texts = generate_overlapping_texts(1, 60, "abé ")
    texts += [(1000 + i, f"{i} {'all of these share it, ' * 4}{i}") for i in range(150)]
    docs = documents(spark_without_broadcast, texts).repartition(4)
    result_df = remove_duplicate_substrings(
        docs, bucket_bytes=1500, max_buckets=9
    ).select("doc_id", "kept")
    expected = {
        doc_id: data[~mask].tobytes()
        for doc_id, data, mask in expected_removal_masks(texts, 50)
    }
    assert dict(result_df.collect()) == expected


def test_additional_passes_do_not_rescan_corpus(spark):
    texts = [
        *generate_overlapping_texts(2, 30, "abc"),
        (None, "x" * 80),
        (7000, "x" * 60),
        (7000, "x" * 60),
    ]
    expected = Counter(
        (doc_id, data[~mask].tobytes())
        for doc_id, data, mask in expected_removal_masks(texts, 50)
    )

    def count_text_reads(**limits):
        read_count = spark.sparkContext.accumulator(0)

        def track_read(text):
            read_count.add(1)
            return text

        docs = documents(spark, texts).withColumn("text", F.udf(track_read)("text"))
        assert (
            as_multiset(
                remove_duplicate_substrings(docs, **limits).select("doc_id", "kept")
            )
            == expected
        )
        return read_count.value

    n_bytes = sum(len(text) for _, text in texts)
    assert (
        count_text_reads(bucket_bytes=n_bytes // 8, max_buckets=3) <= count_text_reads()
    )


def test_anchor_hashes_are_evenly_distributed_across_passes():
    text = "".join(random.Random(0).choices("abcdefgh ", k=200_000))
    batch = pa.record_batch({"doc_key": [1], "content_key": [1], "text": [text]})
    suffixes = Suffixes.concat(list(Suffixes.of_texts(batch, 50)))
    sizes = np.bincount(suffixes.anchor_hashes() % 16, minlength=16)
    assert sizes.max() < 1.3 * sizes.min()


def test_rejects_zero_min_length(spark):
    with pytest.raises(ValueError, match="min_length"):
        remove_duplicate_substrings(documents(spark, []), min_length=0)
