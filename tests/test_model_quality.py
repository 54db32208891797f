"""Test model quality with default settings on 5,000 labelled pairs."""

import os

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import ReferenceTables, runs
from twintext.queries import training


@pytest.fixture(scope="module")
def tables():
    return ReferenceTables(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.mark.parametrize(
    "floor",
    [
        pytest.param(min_auc, marks=runs(query), id=query.__name__)
        for query, min_auc in {
            training.lstm_front_padded_cv: 0.55,
            training.tfidf_lr_job: 0.58,
            training.pooled_sequence_cv: 0.6,
            training.frozen_encoder_cv: 0.65,
        }.items()
    ],
)
def test_held_out_auc_exceeds_threshold(answer, floor):
    folds = answer.to_pandas().groupby("fold")
    mean_auc = np.mean(
        [brute_force.auc(fold["score"], fold["label"]) for _, fold in folds]
    )
    assert mean_auc > floor
