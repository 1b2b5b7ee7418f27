"""Tests for the modelling jobs' default hyperparameters. Round limits must not preempt early stopping."""

import inspect

import pytest

from tabwright.plans import classification, screening
from tabwright.streaming.scoring import score_car_stream
from tests.support import read_pandas, to_pandas

TREE_SHAPE_GRID = {"max_depth": [4, 5, 6], "min_leaf_rows": [3, 5, 7, 11]}
LEARNING_RATE_GRID = {
    "max_depth": [3, 5, 6],
    "min_leaf_rows": [12, 14, 16, 18],
    "learning_rate": [0.1, 0.15, 0.2, 0.25],
}
SAMPLING_GRID = {
    "subsample": [0.8, 0.9, 1],
    "feature_fraction": [0.8, 0.9, 1],
    "max_bins": [256, 512, 1024],
    "min_gain": [0, 0.1],
    "learning_rate": [0.05, 0.1, 0.2],
    "max_depth": [3, 5, 6, 7],
    "min_leaf_rows": [1, 5, 10],
}


def default(job, param_name):
    return inspect.signature(job).parameters[param_name].default


@pytest.mark.parametrize(
    ("job", "limit", "patience"),
    [
        (classification.breakdown_baseline_submission, 1000, 20),
        (classification.breakdown_summary_submission, 1000, 20),
        (classification.breakdown_full_submission, 1000, 20),
        (classification.binary_p4_training, 1000, 100),
        (screening.mixed_noise_feature_screen, 1000, 100),
        (screening.wide_feature_screen, 1000, 100),
        (screening.permutation_importance_ranking, 1000, 100),
        (screening.shapley_attributions, 1000, 100),
        (screening.shapley_feature_ranking, 1000, 100),
        (score_car_stream, 1000, 20),
    ],
)
def test_default_round_limit_and_patience(job, limit, patience):
    assert (default(job, "params").rounds, default(job, "params").patience) == (
        limit,
        patience,
    )


def test_default_breakdown_classifier_stops_early_on_holdout_set(
    spark, data_dir, outputs
):
    classification.breakdown_baseline_submission(spark, data_dir, outputs.folder)
    summary = outputs.read_summary()
    classes = read_pandas(data_dir, "car_train").target_class
    assert summary["rounds_kept"] + 20 <= summary["rounds_fitted"]
    assert (
        summary["holdout_accuracy"] >= classes.value_counts(normalize=True).max() + 0.15
    )
