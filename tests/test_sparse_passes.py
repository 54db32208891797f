"""Tests for the input read by each pass of sparse logistic regression."""

from twintext.operators import sparse_logistic
from twintext.operators.logistic import FitSpec
from twintext.runtime import create_local_dataframe


def test_passes_read_blocks_rather_than_examples(spark, monkeypatch):
    rows = [([i % 5][: i % 3], [1.0][: i % 3], i % 2, None) for i in range(90)]
    schema = "indices array<int>, weights array<double>, label int, fold int"
    scanned_dfs = []
    original_sum = sparse_logistic.sum_over_batches

    def sum_spy(df, *args):
        scanned_dfs.append(df)
        return original_sum(df, *args)

    monkeypatch.setattr(sparse_logistic, "sum_over_batches", sum_spy)
    weights = sparse_logistic.fit_sparse(
        create_local_dataframe(spark, rows, schema).coalesce(1), 5, [FitSpec()]
    )
    assert not weights.any()
    assert {df.count() for df in scanned_dfs} == {1}
