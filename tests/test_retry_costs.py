"""Tests for the cost of early stopping retries, using a synthetic learning curve."""

from dataclasses import replace

from tabwright.models import training
from tabwright.models.model import BoostedModel, BoostingParams, Task
from tabwright.operators.columns import ColumnRoles


def test_large_dataset_with_improving_loss_is_not_refitted_in_small_increments(
    table, monkeypatch
):
    df = table("x double, y double", [(0.0, 0.0), (1.0, 1.0)])
    data = training.TrainingSet.build(df, ColumnRoles(("x",)), "y", Task.REGRESSION, df)
    model = training.fit(data, BoostingParams(rounds=1))
    rounds_per_attempt = []

    def fake_fit_rounds(data, params, rounds):
        rounds_per_attempt.append(rounds)
        return model, []

    monkeypatch.setattr(training, "_fit_rounds", fake_fit_rounds)
    monkeypatch.setattr(
        training,
        "_metric_curve",
        lambda *_: [1 + 1 / (i + 1) for i in range(rounds_per_attempt[-1])],
    )
    monkeypatch.setattr(BoostedModel, "truncated", lambda model, rounds: model)
    _, stop = training.fit_with_early_stopping(
        replace(data, row_count=1_000_000), BoostingParams(rounds=1000, patience=20)
    )
    assert stop.best_round == 999 and sum(rounds_per_attempt) < 1100
