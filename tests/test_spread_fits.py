"""Tests for the boosting rounds and Spark stages used by distributed (multi-block) training."""

import numpy as np
import pytest

from tabwright.models import boosting, training
from tabwright.models.model import BoostedModel, BoostingParams, Task
from tests.test_boosting import make_training_set


@pytest.fixture
def exchanges(monkeypatch):
    """Return a list that records one entry per stage in which blocks exchange partial sums."""
    original_exchange, calls = boosting._exchange, []
    monkeypatch.setattr(
        boosting, "_exchange", lambda *args: calls.append(1) or original_exchange(*args)
    )
    return calls


def test_distributed_fit_stops_soon_after_patience_is_exhausted(spark, monkeypatch):
    data = make_training_set(spark, monkeypatch, Task.REGRESSION, "blocks")
    requested_rounds = []

    def fake_fit_rounds(data, params, rounds):
        requested_rounds.append(rounds)
        return BoostedModel(spark, data.task, data.encoder, [[]], params), []

    monkeypatch.setattr(training, "_fit_rounds", fake_fit_rounds)
    # Synthetic metric curve: decreases linearly until round 200, then increases.
    monkeypatch.setattr(
        training,
        "_metric_curve",
        lambda *_: [100 + abs(200 - i) for i in range(requested_rounds[-1])],
    )
    _, early_stop = training.fit_with_early_stopping(
        data, BoostingParams(rounds=1000, patience=100)
    )
    assert early_stop == (200, 300, True) and requested_rounds[-1] < 350


def test_batched_fits_match_individual_fits_with_subsampling_and_early_stopping(
    spark, monkeypatch
):
    data = make_training_set(spark, monkeypatch, Task.REGRESSION, "blocks")
    param_sets = [
        BoostingParams(rounds=3, max_depth=3, subsample=0.8, feature_fraction=0.7),
        BoostingParams(
            rounds=12, max_depth=1, learning_rate=1.9, max_bins=64, patience=2
        ),
    ]
    individual = [
        training.fit_with_early_stopping(data, params) for params in param_sets
    ]
    batched = training.fit_many_with_early_stopping(data, param_sets)
    assert [(model.curve, stop) for model, stop in batched] == [
        (model.curve, stop) for model, stop in individual
    ]


def test_speculative_root_splits_reduce_stages_without_changing_trees(
    spark, monkeypatch, exchanges
):
    binned = make_training_set(spark, monkeypatch, Task.REGRESSION, "blocks").binned(8)
    params = BoostingParams(max_depth=2, learning_rate=0.1)
    speculative_result = binned.grow(params, [None], (), 10)
    assert len(exchanges) <= 16
    # One round per job disables speculative splits: a job's first tree has no earlier sums to predict its root split.
    monkeypatch.setattr(boosting, "_ROUNDS_PER_JOB", 1)
    np.testing.assert_equal(speculative_result, binned.grow(params, [None], (), 10))
