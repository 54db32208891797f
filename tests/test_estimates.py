"""Test that approximate results match exact results within their documented error bounds."""

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, runs
from twintext.operators.sketches import approximate_auc
from twintext.queries import ensembles, ensembles_sql
from twintext.queries.runs_sql import auc_by_ranks
from twintext.runtime import create_local_dataframe


@runs(ensembles.approx_rank_ensemble)
def test_approx_rank_ensemble_is_within_tolerance(answer, tables):
    assert_same_rows(answer, tables.sql(ensembles_sql.ENSEMBLE_RANK), tolerance=0.002)


@runs(ensembles.approx_member_auc)
def test_approx_member_auc_is_within_tolerance(answer, tables):
    exact_sql = (
        f"WITH {ensembles_sql.MEMBERS_CTE} FROM {auc_by_ranks('held_out', 'model')}"
    )
    assert_same_rows(answer, tables.sql(exact_sql), tolerance=0.002)


def test_approximate_auc_handles_tightly_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 6000)
    clustered_scores = 0.5 + 1e-9 * rng.normal(labels)
    tied_scores = rng.normal(labels).clip(0, 1).round(1)
    rows = zip(clustered_scores, tied_scores, [None] * len(labels), labels, strict=True)
    held_out_df = create_local_dataframe(
        spark, rows, "tfidf_lr double, lstm double, bert double, label int"
    )
    expected = [
        ("tfidf_lr", brute_force.auc(clustered_scores, labels)),
        ("lstm", brute_force.auc(tied_scores, labels)),
    ]
    assert_same_rows(
        approximate_auc(held_out_df).select("model", "auc"), expected, tolerance=0.002
    )
