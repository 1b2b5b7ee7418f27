"""Tests that the best-round hint affects training cost but never the resulting model."""

import random

from tabwright.models.model import BoostingParams, Task
from tabwright.models.training import TrainingSet, fit_with_early_stopping
from tabwright.operators.columns import infer_column_roles


def test_accurate_best_round_hint_avoids_retries_without_changing_model(table):
    rng = random.Random(0)
    train_df, holdout_df = (
        table(
            "x double, y double", [(float(x), x + rng.gauss(0, 8)) for x in range(80)]
        )
        for _ in range(2)
    )
    data = TrainingSet.build(
        train_df,
        infer_column_roles(train_df, targets=["y"]),
        "y",
        Task.REGRESSION,
        holdout_df.coalesce(1),
    )
    params = BoostingParams(rounds=60, max_depth=1, learning_rate=0.8, patience=2)

    retried_model, retried_stop = fit_with_early_stopping(data, params, likely_best=1)
    direct_model, direct_stop = fit_with_early_stopping(
        data, params, likely_best=retried_stop.best_round + 1
    )
    assert (
        retried_stop.final
        and direct_stop == retried_stop
        and direct_model.curve == retried_model.curve
    )
    assert (
        direct_model.rounds_fitted
        == retried_stop.stop_round + 1
        < retried_model.rounds_fitted
    )
