"""End-to-end training tests on a small task that every model can learn."""

import json
from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_corpus,
    local_path,
    read_score_file,
)
from twintext import cli
from twintext.neural import training
from twintext.operators.folds import assign_folds
from twintext.plans.results import Results
from twintext.settings import Settings, apply_overrides
from twintext.sources.tables import read_table

SMALL_RUN_OVERRIDES = {
    "folds": {"n_folds": 3},
    "tfidf_lr": {"ngram_range": [1, 1], "n_components": 12},
    "word2vec": {"vector_size": 8, "epochs": 1},
    "lstm": {
        "embedding_dim": 8,
        "hidden_dim": 8,
        "max_len": 8,
        "training": {
            "batch_size": 8,
            "epochs": 2,
            "learning_rate": 0.03,
            "shard_batches": 25,
        },
    },
    "bert": {
        "training": {
            "batch_size": 8,
            "epochs": 1,
            "learning_rate": 0.003,
            "portions": 2,
        }
    },
}
SETTINGS = apply_overrides(Settings(), SMALL_RUN_OVERRIDES)


def generate_pairs(count, seed):
    """Yield random pairs labelled 1 if and only if the second question ends in 77."""
    rng = np.random.default_rng(seed)
    for label in rng.integers(0, 2, count).tolist():
        first, second, third = rng.integers(10, 20, 3)
        yield f"{first} {second}", f"{third} {77 if label else 88}", label


TRAIN_PAIRS = list(generate_pairs(600, seed=1))
TEST_PAIRS = list(generate_pairs(40, seed=2))
TEST_QUESTIONS = [pair[:2] for pair in TEST_PAIRS]
TEST_LABELS = [pair[2] for pair in TEST_PAIRS]


def read_result_scores(results, name):
    return read_score_file(results.output(f"{name}_result").current())


def write_tsv(path, rows):
    path.write_text("".join("\t".join(map(str, row)) + "\n" for row in rows))
    return str(path)


@pytest.fixture(scope="module")
def corpus(spark):
    return make_corpus(spark, TRAIN_PAIRS, TEST_QUESTIONS)


@pytest.fixture(scope="module")
def folds(corpus):
    return assign_folds(corpus, SETTINGS.folds)


@pytest.fixture
def options(tmp_path):
    (tmp_path / "settings.json").write_text(json.dumps(SMALL_RUN_OVERRIDES))
    return [
        "--results",
        str(tmp_path / "results"),
        "--settings",
        str(tmp_path / "settings.json"),
    ]


def test_cli_trains_from_pair_files(spark, tmp_path, options):
    train_path = write_tsv(
        tmp_path / "train.tsv", [("q1", "q2", "label"), *TRAIN_PAIRS]
    )
    test_path = write_tsv(tmp_path / "test.tsv", TEST_QUESTIONS)
    cli.main(
        [
            "train",
            "--pair-files",
            train_path,
            test_path,
            "--skip",
            "lstm",
            "bert",
            *options,
        ]
    )
    results = Results(spark, options[1])
    assert brute_force.auc(read_result_scores(results, "final"), TEST_LABELS) > 0.95
    assert_same_rows(
        results.read_table("quarantine").select("line_no", "status"), [(1, "bad_label")]
    )
    assert results.read_table("incomplete_pairs").count() == len(TEST_PAIRS)

    with pytest.raises(ValueError, match="unreadable test lines"):
        cli.main(["train", "--pair-files", train_path, train_path, *options])


def test_cli_scores_each_test_file(spark, tmp_path, options):
    write_tsv(tmp_path / "train.tsv", TRAIN_PAIRS)
    write_tsv(tmp_path / "test_a.tsv", TEST_QUESTIONS)
    write_tsv(
        tmp_path / "test_b.tsv",
        [("too", "many", "fields"), [f'"{text}"' for text in TEST_QUESTIONS[5]]],
    )
    cli.main(["score-files", "--input", str(tmp_path), *options])
    output_dir = local_path(Results(spark, options[1]).output("file_scores").current())
    scores_a, scores_b = (
        read_score_file(str(output_dir / f"file_name=test_{name}.tsv")) for name in "ab"
    )
    assert brute_force.auc(scores_a, TEST_LABELS) > 0.95
    assert scores_b == [None, pytest.approx(scores_a[5])]


def test_cli_lists_and_runs_queries(spark, tables, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.QUERIES)
    cli.main(
        [
            "query",
            "split_sizes",
            "--data",
            tables.folder,
            "--save",
            str(tmp_path / "sizes"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "sizes")).count() == 2
