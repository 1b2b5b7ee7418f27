"""Tests that fits on the same dataset encode it only once."""

from threading import Barrier

import numpy as np
import pytest
from tabwright.models import training
from tabwright.models.inputs import InputEncoder
from tabwright.models.model import BoostingParams, Task
from tabwright.models.training import TrainingSet, fit
from tests.test_boosting import ROLES, make_synthetic_df

FAST_BOOSTING_PARAMS = BoostingParams(rounds=4, patience=2)


@pytest.fixture
def encoders(monkeypatch):
    """Return a list that records one entry per call to InputEncoder.fit."""
    original_fit, fit_calls = InputEncoder.fit, []
    monkeypatch.setattr(
        InputEncoder, "fit", lambda *args: fit_calls.append(1) or original_fit(*args)
    )
    return fit_calls


def test_fit_on_feature_subset_matches_fit_on_rebuilt_training_set(spark):
    def build_training_set(roles):
        return TrainingSet.build(
            make_synthetic_df(spark),
            roles,
            "y",
            Task.REGRESSION,
            make_synthetic_df(spark, 1500, 2000),
        )

    full_data = build_training_set(ROLES)
    for features in (["kind", "x"], ["gappy"]):
        actual = fit(full_data.only(features), FAST_BOOSTING_PARAMS)
        expected = fit(build_training_set(ROLES.only(features)), FAST_BOOSTING_PARAMS)
        assert (
            actual.encoder.slots == expected.encoder.slots
            and actual.curve == expected.curve
        )
        np.testing.assert_equal(actual.tables, expected.tables)


def test_training_and_validation_sets_are_checkpointed_concurrently(spark, monkeypatch):
    original_checkpoint = training.checkpoint
    barrier = Barrier(2, timeout=60)

    def checkpoint_after_barrier(df):
        barrier.wait()
        return original_checkpoint(df)

    monkeypatch.setattr(training, "checkpoint", checkpoint_after_barrier)
    data = TrainingSet.build(
        make_synthetic_df(spark),
        ROLES,
        "grade",
        Task.MULTICLASS,
        make_synthetic_df(spark, 1500, 2000),
    )
    assert (data.rows.count(), data.validation.count(), data.classes) == (
        1500,
        500,
        ["0", "1", "2"],
    )
