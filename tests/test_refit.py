"""Tests that the full-data refit is pipelined with the holdout fit that selects its round count."""

from dataclasses import replace
from threading import Event

import numpy as np

from tabwright.models import training
from tabwright.models.boosting import BinnedRows
from tabwright.models.model import BoostingParams, Task
from tabwright.operators.splits import holdout_parts, holdout_split
from tests.test_boosting import ROLES, make_synthetic_df


def test_refit_overlaps_holdout_fit_and_matches_sequential_refit(spark, monkeypatch):
    monkeypatch.setattr(training, "_FIRST_ALLOWANCE", 0.3)
    df = make_synthetic_df(spark)
    params = BoostingParams(rounds=200, patience=3)
    train_df, holdout_df = holdout_parts(holdout_split(df, "x"))
    holdout_model = training.fit_regressor(train_df, ROLES, "y", params, holdout_df)
    expected = training.fit_regressor(
        df, ROLES, "y", replace(params, rounds=holdout_model.rounds, patience=None)
    )
    original_grow = BinnedRows.grow
    refit_started = Event()
    overlaps = []

    def grow_spy(binned, params, positives, existing_trees, *args):
        if binned.row_count == 1500:
            refit_started.set()
        elif existing_trees:
            overlaps.append(refit_started.wait(60))
        return original_grow(binned, params, positives, existing_trees, *args)

    monkeypatch.setattr(BinnedRows, "grow", grow_spy)
    model = training.fit_all_rows(df, "x", ROLES, "y", Task.REGRESSION, params)
    assert overlaps and all(overlaps)
    assert model.rounds_fitted == holdout_model.rounds_fitted + holdout_model.rounds
    np.testing.assert_equal(model.tables, expected.tables)
