"""Tests for the operators that let jobs handle large and skewed data."""

from itertools import accumulate, groupby
from types import SimpleNamespace
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import as_tuples, assert_same_rows, make_corpus, get_executed_plan
from twintext.functions.arrays import to_numpy
from twintext.functions.scores import parse_double
from twintext.operators import shards, sparse_logistic
from twintext.operators.folds import assign_folds
from twintext.operators.joins import lookup_join, salted_join
from twintext.operators.logistic import FitSpec, fit_dense
from twintext.operators.metrics import roc_auc, summarize_folds
from twintext.operators.ordering import number_rows, running_maxima, running_sums
from twintext.operators.shards import reduce_vectors, sum_over_batches
from twintext.operators.sparse_logistic import fit_sparse
from twintext.runtime import (
    create_local_dataframe,
    materialize,
    scratch_folder,
    shared_folder,
)
from twintext.settings import FoldSettings


def test_rows_are_numbered_across_partitions(spark):
    numbers = np.random.default_rng(0).permutation(500) * 3
    df = create_local_dataframe(spark, zip(numbers), "value bigint")
    numbered_df = number_rows(df, [F.desc("value")], "place", start=7)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered_df, [(value, i) for i, value in enumerate(range(1497, -1, -3), 7)]
    )


def test_running_aggregates_handle_group_spanning_partitions(spark):
    rows = [
        ("hot" if i % 3 else f"g{i % 7}", i, i if i % 50 == 7 else None)
        for i in range(600)
    ]
    df = create_local_dataframe(spark, rows, "group string, at int, value bigint")
    sums, maxima = [], []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        _, positions, values = zip(*group_rows, strict=True)
        values = [value or 0 for value in values]
        sums += zip(
            positions,
            accumulate(values, initial=0),
            [sum(values)] * len(values),
            strict=False,
        )
        maxima += zip(
            positions,
            (maximum or None for maximum in accumulate(values, max, initial=0)),
            strict=False,
        )
    args = (df, ["group"], ["at"], ["value"])
    assert_same_rows(
        running_sums(*args).select("at", "value_before", "value_total"), sums
    )
    assert_same_rows(running_maxima(*args).select("at", "value_before"), maxima)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_without_broadcast, how):
    join_key = F.expr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END"
    )
    skewed_df = spark_without_broadcast.range(6000).withColumn("key", join_key)
    lookup_df = spark_without_broadcast.range(3000).selectExpr(
        "id AS key", "id * 2 AS value"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how, rows_per_salt=100)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark_without_broadcast):
    skewed_df = spark_without_broadcast.range(30_000).withColumn("key", F.lit(1))
    lookup_df = spark_without_broadcast.range(5).withColumnRenamed("id", "key")
    joined_df = salted_join(
        materialize(skewed_df), lookup_df, ["key"], rows_per_salt=500
    )
    sizes_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(size for _, size in sizes_df.collect()) < 20_000


def test_lookup_join_broadcasts_only_small_tables(spark, spark_without_broadcast):
    for session, expected_join in (
        (spark, "BroadcastHashJoin [id"),
        (spark_without_broadcast, "SortMergeJoin [id"),
    ):
        assert expected_join in get_executed_plan(
            lookup_join(session.range(9), session.range(3), ["id"])
        )


@pytest.mark.parametrize(("mean", "per_branch"), [(False, 60), (True, 60), (True, 7)])
def test_vectors_are_reduced_across_batches_and_branches(
    spark, monkeypatch, mean, per_branch
):
    monkeypatch.setattr(shards, "SHARDS_PER_BRANCH", per_branch)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    rows = [(i, i % 2, min(i % 9, 3), [float(i), 1.0], i / 2) for i in range(60)]
    schema = "shard int, model int, row_id bigint, vector array<float>, loss double"
    df = create_local_dataframe(session, rows, schema)
    agg_fn = F.avg if mean else F.sum
    vector = F.array(*(agg_fn(F.col("vector")[i]) for i in (0, 1)))
    expected = df.groupBy("model", "row_id").agg(agg_fn("loss"), vector)
    assert_same_rows(
        reduce_vectors(df, ["model", "row_id"], 60, mean), expected, tolerance=1e-6
    )


def test_vector_requested_by_all_shards_is_distributed_via_branches(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARDS_PER_BRANCH", 3)
    rows = [(shard, key) for shard in range(10) for key in (-1, shard)]
    requests_df = create_local_dataframe(spark, rows, "shard int, key bigint")
    vectors_df = spark.range(-1, 10).select(
        F.col("id").alias("key"), (2 * F.col("id")).alias("twice")
    )
    received_df = shards.map_shards_with_vectors(
        requests_df,
        requests_df,
        vectors_df,
        10,
        lambda _, vectors: vectors,
        "shard int, key bigint, twice bigint",
    )
    assert get_executed_plan(received_df).count("SortMergeJoin") == 3
    assert_same_rows(received_df, [(shard, key, 2 * key) for shard, key in rows])


def test_tree_aggregation_sums_many_partitions(spark):
    def count_and_sum(batch):
        return np.array([[len(batch)], [to_numpy(batch["id"]).sum()]])

    total = sum_over_batches(spark.range(100, numPartitions=20), count_and_sum, (2, 1))
    assert total.tolist() == [[100], [4950]]


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 3000)
    scores = rng.normal(labels).round(2)
    rows = [("tied", *row) for row in zip(scores, labels, strict=True)]
    rows += [
        ("constant", 0.0, 0),
        ("constant", -0.0, 1),
        ("one class", 0.1, 1),
        ("one class", 0.2, 1),
    ]
    auc_df = roc_auc(
        create_local_dataframe(spark, rows, "group string, score double, label int"),
        ["group"],
    )
    expected = [
        ("tied", brute_force.auc(scores, labels)),
        ("constant", 0.5),
        ("one class", None),
    ]
    assert_same_rows(auc_df.select("group", "auc"), expected)


def test_identical_fold_aucs_have_exactly_zero_stddev(spark):
    auc_df = create_local_dataframe(spark, [(1, 0.1)] * 7, "run int, auc double")
    assert summarize_folds(auc_df, ["run"]).first().std_auc == 0


def test_parse_double_accepts_only_decimal_numbers(spark):
    expected = {"2e-5": 2e-5, "2.0E-5": 2e-5, "0.00002": 2e-5, ".5": 0.5}
    expected |= dict.fromkeys(
        ["auto", "NaN", "Infinity", "1d", "0x1p3", " 1", "", None]
    )
    df = create_local_dataframe(spark, zip(expected), "text string")
    assert dict(as_tuples(df.select("text", parse_double(F.col("text"))))) == expected


def test_folds_are_stratified_shuffled_and_independent_of_partitioning(spark):
    corpus = make_corpus(
        spark, [("a", "b", int(i % 3 == 0)) for i in range(3302)], [("a", "b")]
    )
    folds = assign_folds(corpus)
    assert (folds.n_positive, folds.n_negative, folds.n_unlabelled) == (1101, 2201, 1)
    rows = sorted(folds.assignment.collect())
    assert rows[0] == ("test", 0, None, None)
    for label in (0, 1):
        fold_ids = np.array([row.fold for row in rows if row.label == label])
        assert np.ptp(np.bincount(fold_ids)[1:]) <= 1 and set(fold_ids) == {
            1,
            2,
            3,
            4,
            5,
        }
        assert 0.15 < np.mean(fold_ids[1:] == fold_ids[:-1]) < 0.25
    assert sorted(assign_folds(corpus.repartition(11)).assignment.collect()) == rows
    assert (
        sorted(assign_folds(corpus, FoldSettings(seed=0)).assignment.collect()) != rows
    )


def test_unshuffled_folds_are_contiguous(spark):
    corpus = make_corpus(spark, [("a", "b", i % 2) for i in range(12)])
    folds = assign_folds(corpus, FoldSettings(n_folds=3, shuffle=False))
    assert [row.fold for row in sorted(folds.assignment.collect())] == [1] * 4 + [
        2
    ] * 4 + [3] * 4


def test_dense_regression_converges_regardless_of_feature_scale(spark):
    rng = np.random.default_rng(4)
    features = rng.normal(size=(400, 3)) * [0.01, 1, 100] + [0, 5, 0]
    labels = (features @ [50, 1, 0.01] - 5 + rng.logistic(size=400) > 0).astype(int)
    folds = np.arange(400) % 2 + 1
    rows = [
        *zip(features.tolist(), labels, folds, strict=True),
        ([1e9] * 3, None, None),
    ]
    examples_df = create_local_dataframe(
        spark, rows, "features array<double>, label int, fold int"
    )
    specs = [FitSpec(), FitSpec(held_out=1, c=0.1), FitSpec(held_out=2, c=100)]
    for spec, actual in zip(specs, fit_dense(examples_df, 3, specs), strict=True):
        train_mask = folds != spec.held_out
        expected = brute_force.logistic_regression(
            features[train_mask], labels[train_mask], spec.c
        )
        np.testing.assert_allclose(actual, expected, atol=1e-7)


@pytest.mark.parametrize("n_heavy", [8, 1024])
def test_sparse_regression_matches_dense_optimum(spark, monkeypatch, caplog, n_heavy):
    monkeypatch.setattr(sparse_logistic, "_HEAVY_FEATURES", n_heavy)
    rng = np.random.default_rng(4)
    indices = rng.zipf(1.4, (600, 4)) % 50
    weights = rng.random((600, 4))
    indices[:200], weights[:200] = [10, 20, 30, 40], 0.5
    dense = np.zeros((600, 50))
    np.add.at(dense, (np.arange(600)[:, None], indices), weights)
    labels = (dense @ rng.normal(size=50) + rng.logistic(size=600) > 0).astype(int)
    folds = np.arange(600) % 2 + 1
    rows = zip(indices.tolist(), weights.tolist(), labels, folds, strict=True)
    examples_df = create_local_dataframe(
        spark, rows, "indices array<int>, weights array<double>, label int, fold int"
    )
    specs = [FitSpec(held_out=1), FitSpec(held_out=2, c=10)]
    for spec, actual in zip(specs, fit_sparse(examples_df, 50, specs), strict=True):
        train_mask = folds != spec.held_out
        expected = brute_force.logistic_regression(
            dense[train_mask], labels[train_mask], spec.c
        )
        predictions = (
            brute_force.predict(dense, model) for model in (actual, expected)
        )
        np.testing.assert_allclose(*predictions, atol=2e-3)
    assert "did not converge" not in caplog.text


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    assert first != second and first.startswith(shared_folder(spark))
    assert urlsplit(spark.conf.get("spark.checkpoint.dir", "")).path in first


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
