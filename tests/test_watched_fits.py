"""Tests that single-block regression stops early at the round implied by its full metric curve."""

from dataclasses import replace

import numpy as np

from tabwright.models.model import BoostingParams, Task
from tabwright.models.training import fit_with_early_stopping, find_early_stop
from tests.test_boosting import make_training_set


def test_training_stops_as_soon_as_patience_is_exhausted(spark, monkeypatch):
    data = make_training_set(spark, monkeypatch, Task.REGRESSION, "one block")
    params = BoostingParams(rounds=80, max_depth=5, min_leaf_rows=3)
    full_model, _ = fit_with_early_stopping(data, params)
    model, early_stop = fit_with_early_stopping(data, replace(params, patience=5))
    assert early_stop == find_early_stop(full_model.curve, 5) and early_stop.final
    assert (
        model.rounds_fitted == early_stop.stop_round + 1
        and model.curve == full_model.curve[: model.rounds]
    )
    np.testing.assert_equal(model.tables, full_model.truncated(model.rounds).tables)
