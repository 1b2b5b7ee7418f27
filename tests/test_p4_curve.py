"""Tests for the per-round P4 curve computed from task-level confusion counts."""

from dataclasses import replace

import pytest

from tabwright.functions.metrics import P4
from tabwright.models import training
from tabwright.models.model import BoostingParams
from tests.test_boosting import ROLES, make_synthetic_df


def test_p4_curve_matches_aggregate_without_exploding_rounds(spark, monkeypatch):
    model = training.fit_binary(
        make_synthetic_df(spark), ROLES, "early", BoostingParams(rounds=6, max_depth=2)
    )
    holdout_df = make_synthetic_df(spark, 1500, 2000)
    subsets = [
        holdout_df,
        holdout_df.filter("early = 1 AND y > 2.8"),
        holdout_df.filter("y > 99"),
    ]
    expected = [
        training.compute_learning_curve(model, df, "early", replace(P4, of_counts=None))
        for df in subsets
    ]
    monkeypatch.setattr(
        training,
        "metric_by_round",
        lambda *_: pytest.fail("Every round's scores became rows."),
    )
    assert [
        training.compute_learning_curve(model, df, "early", P4) for df in subsets
    ] == expected
    assert min(expected[0]) > 0.5 and expected[2] == [None] * 6
