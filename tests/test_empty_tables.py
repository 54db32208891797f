"""Test that reports on empty or single-class tables return their fixed rows without errors."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.helpers import ReferenceTables, as_tuples, assert_same_rows, runs
from twintext.queries import deliveries, ensembles, pairs, streams, tokens, training
from twintext.queries import runs as past_runs
from twintext.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def tables(tables, tmp_path_factory):
    """Return tables that are empty except for the transformer data and five negative train pairs."""
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        table = tables.arrow(name)
        if name == "train_pairs":
            table = table.filter(pc.field("label") == 0)[:5]
        elif name not in ("subword_vocab", "encoder_weights"):
            table = table[:0]
        pq.write_table(table, folder / f"{name}.parquet")
    return ReferenceTables(str(folder))


@pytest.mark.parametrize(
    "n_rows",
    [
        pytest.param(n_rows, marks=runs(query), id=query.__name__)
        for query, n_rows in {
            training.lr_coefficients: 0,
            training.lr_test_probabilities: 0,
            training.precomputed_vector_cv: 0,
            training.frozen_encoder_cv: 5,
            deliveries.load_test_files: 0,
            deliveries.pair_file_replace: 0,
            tokens.token_ids_with_unknowns: 0,
            past_runs.best_epoch_oof_scores: 0,
            past_runs.run_metrics_table: 0,
            ensembles.score_file_export: 0,
            ensembles.ensemble_rank: 0,
            ensembles.ensemble_from_score_files: 0,
            ensembles.approx_member_auc: 0,
            ensembles.member_agreement: 3,
            ensembles.ensemble_method_auc: 6,
            streams.stream_run_status: 0,
        }.items()
    ],
)
def test_row_count(answer, n_rows):
    assert len(answer) == n_rows


@runs(pairs.split_sizes)
def test_split_sizes_includes_empty_split(answer):
    assert_same_rows(answer, [("train", 5, 0, 5), ("test", 0, None, None)])


@runs(tokens.min_count_coverage)
def test_counts_are_zero_rather_than_null(answer):
    assert [row[2:] for row in as_tuples(answer)] == [(0, 0, 0)] * 4


@runs(ensembles.ensemble_weight_search)
def test_weight_search_selects_no_best_weights_when_auc_is_null(answer):
    assert as_tuples(answer.select(["auc", "best"])) == [(None, False)] * 66
