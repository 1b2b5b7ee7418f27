"""Training cost tests: Spark job counts, data exchanged between tasks, and results collected to the driver."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql.functions import udf

from tabwright.functions.metrics import P4
from tabwright.kernels.tree_growth import Residuals, TreeParams, PartialTree
from tabwright.models import boosting
from tabwright.models.model import BoostingParams, Task
from tabwright.models.training import fit_with_early_stopping, fit
from tests.test_boosting import counted_jobs, make_training_set


@pytest.fixture(scope="module")
def prepared(spark):
    cache = {}

    def get_training_set(task, layout):
        if (task, layout) not in cache:
            with pytest.MonkeyPatch.context() as patch:
                cache[task, layout] = make_training_set(spark, patch, task, layout)
        return cache[task, layout]

    return get_training_set


def test_multiclass_fit_runs_no_extra_jobs_per_class(spark, prepared):
    data = prepared(Task.MULTICLASS, "one block")
    with counted_jobs(spark) as jobs:
        model, _ = fit_with_early_stopping(data, BoostingParams(rounds=10))
    assert [len(trees) for trees in model.trees] == [10] * 3 and 0 < len(jobs) < 8


def test_refit_without_validation_runs_at_most_two_jobs(spark, prepared):
    data = replace(prepared(Task.MULTICLASS, "one block"), validation=None)
    with counted_jobs(spark) as jobs:
        assert fit(data, BoostingParams(rounds=10)).rounds == 10
    assert 0 < len(jobs) <= 2


def test_underestimated_best_round_does_not_repeat_rounds(prepared):
    params = BoostingParams(rounds=20, max_depth=1, learning_rate=0.1, patience=3)
    model, _ = fit_with_early_stopping(
        prepared(Task.REGRESSION, "one block"), params, likely_best=1
    )
    assert model.rounds_fitted == model.rounds == 20


def test_candidates_in_same_fold_reuse_binned_rows(spark, prepared):
    data = replace(prepared(Task.REGRESSION, "one block"), validation=None)
    fit(data, BoostingParams(rounds=2))
    with counted_jobs(spark) as jobs:
        fit(data, BoostingParams(rounds=2, max_depth=5, min_leaf_rows=12))
    assert len(jobs) == 1


def test_trial_evaluation_does_not_build_scoring_model(prepared, monkeypatch):
    data = prepared(Task.REGRESSION, "one block")
    monkeypatch.setattr(
        GBTRegressionModel,
        "__init__",
        lambda *_: pytest.fail("A scoring model was built."),
    )
    assert len(fit_with_early_stopping(data, BoostingParams(rounds=3))[0].curve) == 3


def test_job_count_does_not_grow_with_tree_depth(spark, prepared):
    data = replace(prepared(Task.REGRESSION, "one block"), validation=None)
    with counted_jobs(spark) as shallow_jobs:
        fit(data, BoostingParams(rounds=3, max_depth=1))
    with counted_jobs(spark) as deep_jobs:
        fit(data, BoostingParams(rounds=3, max_depth=6, min_leaf_rows=3))
    assert 0 < len(deep_jobs) <= len(shallow_jobs)


def test_joint_histograms_of_narrow_slots_match_per_slot_histograms():
    rng = np.random.default_rng(0)
    widths = [32] * 20 + [2] * 20 + [1, 7, 255]
    bins = np.array([rng.integers(0, width, 9000) for width in widths], np.uint8)
    labels = rng.normal(size=9000)
    tree_params = TreeParams(
        np.cumsum([0, *widths]),
        [False] * len(widths),
        False,
        3,
        0.1,
        1,
        1.0,
        1.0,
        0.0,
        0,
        shortcuts=True,
    )
    counts, sums = Residuals(0, bins, labels, np.zeros(9000), 0, tree_params).sums(
        PartialTree(0)
    )[:, 0]
    np.testing.assert_array_equal(
        counts, np.concatenate([np.bincount(column) for column in bins])
    )
    np.testing.assert_allclose(
        sums,
        np.concatenate([np.bincount(column, labels) for column in bins]),
        atol=1e-10,
    )


def test_only_finished_trees_are_collected_to_driver(prepared, monkeypatch):
    binned = prepared(Task.BINARY, "blocks").binned(32)
    original_collect = RDD.collect
    results = []

    def collect_spy(rdd):
        results.append(original_collect(rdd))
        return results[-1]

    monkeypatch.setattr(RDD, "collect", collect_spy)
    trees = binned.grow(BoostingParams(max_depth=2), [1], (), 2)
    np.testing.assert_equal(results, [[trees]])


def test_multi_block_fit_shares_jobs_across_classes(spark, prepared):
    data = replace(prepared(Task.MULTICLASS, "blocks"), validation=None)
    with counted_jobs(spark) as jobs:
        assert len(fit(data, BoostingParams(rounds=2, max_depth=2)).trees) == 3
    assert 0 < len(jobs) <= 2


def test_multi_block_p4_curve_runs_fewer_jobs_than_tree_levels(spark, prepared):
    data = prepared(Task.BINARY, "blocks")
    with counted_jobs(spark) as jobs:
        model, _ = fit_with_early_stopping(
            data, BoostingParams(rounds=4, max_depth=2), P4
        )
    assert len(model.curve) == 4 and max(model.curve) > 0.65 and 0 < len(jobs) < 8


def test_multi_block_fit_batches_rounds_into_one_job(spark, prepared):
    data = replace(prepared(Task.REGRESSION, "blocks"), validation=None)
    with counted_jobs(spark) as jobs:
        assert fit(data, BoostingParams(rounds=3, max_depth=1)).rounds == 3
    assert 0 < len(jobs) <= 2


def test_truncating_model_and_reading_trees_runs_no_jobs(spark, prepared):
    model, _ = fit_with_early_stopping(
        prepared(Task.REGRESSION, "one block"), BoostingParams(rounds=3)
    )
    with counted_jobs(spark) as jobs:
        assert model.truncated(2).trees == [model.trees[0][:2]]
    assert not jobs


def test_multiclass_loss_scans_validation_set_once(spark, prepared):
    data = prepared(Task.MULTICLASS, "one block")
    rows_scanned = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_row(label):
        rows_scanned.add(1)
        return label

    instrumented_df = data.validation.withColumn(
        "label", count_row.asNondeterministic()("label")
    )
    fit_with_early_stopping(
        replace(data, validation=instrumented_df), BoostingParams(rounds=2)
    )
    assert rows_scanned.value == data.validation.count()


def test_grouped_aggregation_of_large_histograms_gives_same_fit(prepared, monkeypatch):
    data = prepared(Task.REGRESSION, "blocks")
    params = BoostingParams(
        rounds=2, max_depth=2, max_bins=256, subsample=0.8, feature_fraction=0.7
    )
    expected_curve = fit_with_early_stopping(data, params)[0].curve
    monkeypatch.setattr(boosting, "_MOST_BYTES_RECEIVED", 1)
    assert fit_with_early_stopping(data, params)[0].curve == pytest.approx(
        expected_curve, rel=1e-12
    )
