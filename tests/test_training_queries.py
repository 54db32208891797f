"""Tests for the training queries, run with default settings on the test tables."""

import json
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, index_by_key, runs
from twintext.queries import (
    deliveries,
    deliveries_sql,
    ensembles,
    ensembles_sql,
    streams,
    training,
)
from twintext.settings import MODELS


def assert_balanced_folds(rows, label_col="label"):
    sizes = Counter((row[label_col], row["fold"]) for row in rows)
    assert all((label is None) == (fold is None) for label, fold in sizes)
    for label in (0, 1):
        assert np.ptp([sizes[label, fold] for fold in range(1, 6)]) <= 1


def assert_equal_within_groups(scores, groups, tolerance=1e-5):
    by_group = defaultdict(list)
    for score, group in zip(scores, groups, strict=True):
        by_group[group].append(score)
    assert (
        max(map(len, by_group.values())) > 1
        and max(map(np.ptp, by_group.values())) < tolerance
    )


def assert_cross_validated(answer, tables):
    rows = index_by_key(answer)
    assert rows.keys() == tables.texts.keys()
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    assert {
        key[1]: row["label"] for key, row in rows.items() if key[0] == "train"
    } == tables.labels
    assert_balanced_folds(rows.values())
    test_keys = [key for key in rows if key[0] == "test"]
    assert_equal_within_groups(
        [rows[key]["score"] for key in test_keys], map(tables.texts.get, test_keys)
    )
    if "fold_auc" in answer.column_names:
        assert {rows[key]["fold_auc"] for key in test_keys} == {None}
        for fold in range(1, 6):
            held_out = [row for row in rows.values() if row["fold"] == fold]
            auc = brute_force.auc(
                *([row[name] for row in held_out] for name in ("score", "label"))
            )
            assert list({row["fold_auc"] for row in held_out}) == [pytest.approx(auc)]


def assert_optimal_scores(rows, features, label_col="label"):
    labels, folds = ([row[name] for row in rows] for name in (label_col, "fold"))
    expected = brute_force.cross_validated_scores(features, labels, folds)
    np.testing.assert_allclose([row["score"] for row in rows], expected, atol=1e-6)


def fit_overlap_model(tables):
    counts = {}
    for key, questions in tables.questions.items():
        q1_words, q2_words = (
            set(brute_force.words(question)) for question in questions
        )
        counts[key] = (
            len(q1_words & q2_words),
            len(q1_words - q2_words),
            len(q2_words - q1_words),
        )
    features = np.log1p([counts["train", pair_id] for pair_id in tables.labels])
    return counts, brute_force.logistic_regression(
        features, list(tables.labels.values())
    )


@pytest.mark.parametrize(
    (),
    [
        pytest.param(marks=runs(query), id=query.__name__)
        for query in (
            training.tfidf_lr_job,
            training.word2vec_lstm_job,
            training.bert_finetune_job,
            training.lstm_front_padded_cv,
            training.pooled_sequence_cv,
            training.hashed_tfidf_lr_cv,
        )
    ],
)
def test_scores_every_pair_with_consistent_fold_aucs(answer, tables):
    assert_cross_validated(answer, tables)


@runs(training.epoch_metrics_after_stop)
@runs(training.lstm_front_padded_cv)
def test_interrupted_run_retains_completed_epochs(running_queries, tables):
    metrics = index_by_key(
        running_queries[training.epoch_metrics_after_stop].result(), "epoch", "pair_id"
    )
    assert metrics.keys() == set(product((1, 2), tables.labels))
    for epoch, fold in product((1, 2), range(1, 6)):
        rows = [
            row
            for row in metrics.values()
            if (row["epoch"], row["fold"]) == (epoch, fold)
        ]
        auc = brute_force.auc(
            *([row[name] for row in rows] for name in ("score", "label"))
        )
        assert all(
            row["val_auc"] == pytest.approx(auc) and row["train_loss"] > 0
            for row in rows
        )
    for row in running_queries[training.lstm_front_padded_cv].result().to_pylist():
        if row["best_epoch"] in (1, 2):
            epoch_row = metrics[row["best_epoch"], row["pair_id"]]
            assert epoch_row["score"] == pytest.approx(row["score"], abs=1e-5)


@runs(training.best_epoch_test_scores)
def test_each_fold_scores_test_pairs_at_best_epoch(answer, tables):
    rows = index_by_key(answer, "model", "split", "pair_id")
    assert rows.keys() == {
        (model, *key) for model in ("lstm", "bert") for key in tables.texts
    }
    test_key_by_text = {
        text: key for key, text in tables.texts.items() if key[0] == "test"
    }
    for (model, *key), row in rows.items():
        if row["split"] == "test":
            assert row["score"] == pytest.approx(sum(row["fold_scores"]) / 5)
            continue
        assert row["best_epoch"] == 1 + np.argmax(row["epoch_aucs"])
        if test_key := test_key_by_text.get(tables.texts[tuple(key)]):
            fold_score = rows[model, *test_key]["fold_scores"][row["fold"] - 1]
            assert fold_score == pytest.approx(row["score"], abs=1e-5)


@runs(training.all_models_job)
def test_all_models_score_and_blend_every_test_pair(answer, tables):
    rows = answer.to_pandas()
    assert sorted(rows["pair_id"]) == sorted(
        row["pair_id"] for row in tables.rows("test_pairs")
    )
    member_scores = rows[list(MODELS)]
    assert member_scores.notna().all(axis=None)
    np.testing.assert_allclose(rows["simple"], member_scores.mean(axis=1))
    np.testing.assert_allclose(rows["weighted"], member_scores @ [0.2, 0.3, 0.5])
    np.testing.assert_allclose(
        rows["rank_mean"], member_scores.rank(pct=True).mean(axis=1)
    )


@runs(training.neural_settings_search)
def test_hyperparameter_search_starts_from_defaults_and_reports_overrides(answer):
    for row in answer.to_pylist():
        overrides = json.loads(row["changes"])
        is_front_padded = overrides.pop("pad_front", False)
        assert is_front_padded == (row["model"] == "lstm" and row["candidate"] > 1)
        expected_count = int(row["candidate"] > 1 + is_front_padded)
        assert len(overrides.pop("training", {})) + len(overrides) == expected_count
    assert sorted(answer.filter(answer["best"])["model"].to_pylist()) == [
        "bert",
        "lstm",
    ]


def test_search_candidates_vary_one_hyperparameter_at_a_time():
    lstm = training.LSTM_CANDIDATES
    bert = training.BERT_CANDIDATES
    assert lstm[:2] == [{}, {"pad_front": True}]
    assert all(candidate["pad_front"] for candidate in lstm[2:])
    for candidate in lstm[2:] + bert[1:]:
        assert (
            len({*candidate, *candidate["training"]} - {"pad_front", "training"}) == 1
        )


@runs(training.cv_resume_after_stop)
def test_resumed_run_records_attempt_per_fold(answer, tables):
    assert_cross_validated(answer, tables)
    attempts = {(row["fold"], row["attempt"]) for row in answer.to_pylist()}
    assert attempts == {(None, None), (1, 1), (2, 1), (3, 2), (4, 2), (5, 2)}


@runs(training.frozen_encoder_cv)
def test_classifier_head_on_frozen_embeddings_is_optimal(answer, tables):
    assert_cross_validated(answer, tables)
    rows = index_by_key(answer)
    assert_optimal_scores(
        rows.values(), [tables.encoder_outputs[key][0] for key in rows]
    )


@runs(training.precomputed_vector_cv)
def test_classifier_head_on_precomputed_embeddings_is_optimal(answer, tables):
    valid_rows = {
        row["vec_id"]: row
        for row in tables.rows("embeddings")
        if np.isfinite(np.array(row["embedding"] or [], float)).sum()
        == 64
        == len(row["embedding"])
    }
    rows = index_by_key(answer, "vec_id")
    targets = {
        key: None if row["label"] is None else row["label"] % 2
        for key, row in valid_rows.items()
    }
    assert {key: row["target"] for key, row in rows.items()} == targets
    assert_balanced_folds(rows.values(), "target")
    assert_optimal_scores(
        rows.values(), [valid_rows[key]["embedding"] for key in rows], "target"
    )


@runs(ensembles.stacking_cv)
def test_stacking_ensemble_is_optimal(answer, tables):
    complete_rows = index_by_key(
        tables.sql(f"WITH {ensembles_sql.MEMBERS_CTE} FROM wide WHERE n_members = 3"),
        "pair_id",
    )
    rows = index_by_key(answer)
    assert rows.keys() == {key for key in tables.texts if key[1] in complete_rows}
    assert_balanced_folds(rows.values())
    assert_optimal_scores(
        rows.values(),
        [[complete_rows[key[1]][model] for model in MODELS] for key in rows],
    )


@runs(training.lr_coefficients)
def test_overlap_coefficients(answer, tables):
    _, weights = fit_overlap_model(tables)
    names = ("shared", "only_q1", "only_q2", "intercept")
    assert_same_rows(answer, zip(names, weights, strict=True), tolerance=1e-7)


@runs(training.lr_test_probabilities)
def test_overlap_probabilities(answer, tables):
    counts, weights = fit_overlap_model(tables)
    scores = {
        key: brute_force.predict(np.log1p(counts[key]), weights)
        for key in counts
        if key[0] == "test"
    }
    expected = [
        (key[1], *counts[key], 1 - score, score) for key, score in scores.items()
    ]
    assert_same_rows(answer, expected, tolerance=1e-7)


@runs(training.score_later_test_set)
def test_saved_model_scores_unseen_test_sets(answer, tables):
    test_sets = {row["pair_id"]: row["test_set"] for row in tables.rows("test_pairs")}
    fit_texts = [
        text
        for key, text in tables.texts.items()
        if key[0] == "train" or test_sets[key[1]] == "a"
    ]
    rows = index_by_key(answer, "pair_id")
    assert {pair_id: row["test_set"] for pair_id, row in rows.items()} == test_sets
    tfidf = brute_force.tfidf_rows(
        [tables.texts["test", pair_id] for pair_id in rows], fit_texts
    )
    assert answer["n_known_terms"].to_pylist() == list(map(len, tfidf))
    assert_equal_within_groups(
        answer["score"].to_pylist(), (frozenset(row.items()) for row in tfidf)
    )


@runs(training.skip_models_job)
def test_skipped_models_reuse_saved_scores(answer, tables):
    saved_scores_sql = (
        f"SELECT pair_id, lstm, bert FROM ({ensembles_sql.ALIGN_MEMBER_SCORES})"
    )
    expected = tables.sql(f"{saved_scores_sql} WHERE status <> 'unknown_pair'")
    assert_same_rows(answer.select(["pair_id", "lstm", "bert"]), expected)
    for row in answer.to_pylist():
        scores = [row[model] for model in MODELS if row[model] is not None]
        assert 0 < row["tfidf_lr"] < 1
        assert (row["n_members"], row["score"]) == (
            len(scores),
            pytest.approx(np.mean(scores)),
        )


@runs(deliveries.files_to_scores_job)
def test_output_covers_every_line_of_latest_test_files(answer, tables):
    latest_lines_sql = f"""
        WITH {deliveries_sql.PARSED_CTE} SELECT file_name, line_no, status FROM parsed
        QUALIFY split = 'test' AND status <> 'empty' AND rank() OVER (
            PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) = 1"""
    assert_same_rows(answer.drop("score"), tables.sql(latest_lines_sql))
    assert all(
        (row["score"] is not None) == (row["status"] == "ok")
        for row in answer.to_pylist()
    )


@runs(streams.stream_continued_training)
def test_continued_training_starts_from_saved_transformer(answer, tables):
    (version,) = answer.to_pylist()
    scores = [tables.encoder_outputs["train", pair_id][1] for pair_id in tables.labels]
    auc = brute_force.auc(scores, list(tables.labels.values()))
    assert (version["n_pairs"], version["auc_before"]) == pytest.approx(
        (len(scores), auc), abs=1e-3
    )
    assert version["loss_after"] < version["loss_before"]


@runs(training.tfidf_lr_grid_search)
def test_grid_search_flags_best_hyperparameters(answer):
    rows = index_by_key(answer, "max_n", "c")
    assert rows.keys() == {(max_n, c) for max_n in (1, 2, 5) for c in (0.1, 1, 10)}
    assert len({row["mean_auc"] for row in rows.values()}) == 9
    for row in rows.values():
        aucs = row["fold_aucs"]
        assert (len(aucs), row["mean_auc"], row["std_auc"]) == pytest.approx(
            (5, np.mean(aucs), np.std(aucs))
        )
        assert row["best"] == (row["mean_auc"] == max(answer["mean_auc"].to_pylist()))
