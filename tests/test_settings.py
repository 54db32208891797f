"""Tests for loading and validating settings."""

import pytest

from twintext.settings import Settings, load_settings, apply_overrides


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.yaml"
    path.write_text(
        "bert: {training: {learning_rate: 5e-5}}\n"
        "tfidf_lr: {ngram_range: [1, 3]}\n"
        "folds: {seed: 0}\n"
        "ensemble: {weights: {bert: 1}}\n"
    )
    settings = load_settings(str(path))
    assert (
        settings.bert.training.learning_rate,
        settings.bert.training.batch_size,
    ) == (5e-5, 16)
    assert (settings.tfidf_lr.ngram_range, settings.folds.seed) == ((1, 3), 0)
    assert settings.ensemble.weights == {"tfidf_lr": 0.2, "lstm": 0.3, "bert": 1.0}
    assert settings.lstm == Settings().lstm


@pytest.mark.parametrize(
    "changes",
    [
        {"svm": {}},
        {"lstm": {"hiden_dim": 3}},
        {"folds": {"n_folds": 1}},
        {"folds": {"shuffle": "no"}},
        {"tfidf_lr": {"ngram_range": [3, 2]}},
        {"bert": {"training": {"epochs": 0}}},
        {"ensemble": {"method": "vote"}},
        {"ensemble": {"weights": {"svm": 1}}},
    ],
)
def test_invalid_overrides_are_rejected(changes):
    with pytest.raises(ValueError):
        apply_overrides(Settings(), changes)
