"""Test that boosting over blocks of binned rows matches MLlib under any partitioning, with far fewer Spark jobs."""

import uuid
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col

from tabwright.kernels.tree_tables import leaf_outputs
from tabwright.models import boosting, training
from tabwright.models.model import BoostingParams, Task
from tabwright.models.training import TrainingSet, fit_with_early_stopping, fit
from tabwright.models.trees import read_ensemble
from tabwright.operators.columns import ColumnRoles
from tabwright.operators.encoding import feature_vector

ROLES = ColumnRoles(("kind", "x", "gappy"), categorical=("kind",))
LABELS = {Task.REGRESSION: "y", Task.BINARY: "early", Task.MULTICLASS: "grade"}
LAYOUTS = {
    "few rows": [],
    "one block": [(boosting, "_FEW_ROWS", 0)],
    "blocks": [(boosting, "_FEW_ROWS", 0), (training, "_FEWEST_VALUES_PER_TASK", 600)],
}


def make_synthetic_df(spark, start=0, end=1500):
    return spark.range(start, end, numPartitions=2).selectExpr(
        "nullif(string(id % 7), '4') AS kind",
        "sin(id) AS x",
        "if(id % 11 = 0, NULL, cos(3.3 * id)) AS gappy",
        "x + coalesce(gappy, 1) / 2 + if(kind IN ('1', '3'), 0.7, 0) + sin(id * id) AS y",
        "int(y > 0.5) AS early",
        "string(int(y > 0) + int(y > 1)) AS grade",
    )


def make_training_set(spark, monkeypatch, task, layout):
    for setting in LAYOUTS[layout]:
        monkeypatch.setattr(*setting)
    data = TrainingSet.build(
        make_synthetic_df(spark),
        ROLES,
        LABELS[task],
        task,
        make_synthetic_df(spark, 1500, 2000),
    )
    assert data.rows.rdd.getNumPartitions() == (3 if layout == "blocks" else 1)
    return data


def vectors(data, label):
    slots = [(slot.name, slot.codes) for slot in data.encoder.slots]
    return data.rows.select(
        feature_vector(col("features"), slots), label.cast("double").alias("label")
    )


def assert_same_margins(trees, scored_df, margin_col):
    inputs, expected = zip(
        *scored_df.select(vector_to_array(col("features")), margin_col).collect()
    )
    np.testing.assert_allclose(
        sum(leaf_outputs(tree, np.array(inputs).T) for tree in trees),
        expected,
        atol=1e-10,
    )


@contextmanager
def counted_jobs(spark):
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_regression_trees_match_mllib(spark, monkeypatch, layout):
    data = make_training_set(spark, monkeypatch, Task.REGRESSION, layout)
    model = fit(data, BoostingParams(rounds=7, min_gain=0.01))
    train_df = vectors(data, col("label"))
    mllib_model = GBTRegressor(
        maxIter=7, maxDepth=3, minInstancesPerNode=10, stepSize=0.15, minInfoGain=0.01
    ).fit(train_df)
    assert_same_margins(model.tables[0], mllib_model.transform(train_df), "prediction")


@pytest.mark.parametrize("layout", ["few rows", "blocks"])
def test_one_vs_rest_trees_match_mllib(spark, monkeypatch, layout):
    data = make_training_set(spark, monkeypatch, Task.MULTICLASS, layout)
    model = fit(data, BoostingParams(rounds=4))
    train_df = vectors(data, col("label") == data.classes[2])
    mllib_model = GBTClassifier(
        maxIter=4, maxDepth=3, minInstancesPerNode=10, stepSize=0.3
    ).fit(train_df)
    assert_same_margins(
        model.tables[2],
        mllib_model.transform(train_df),
        2 * vector_to_array(col("rawPrediction"))[1],
    )


def test_reads_saved_mllib_ensemble_with_tree_weights(spark, monkeypatch, tmp_path):
    train_df = vectors(
        make_training_set(spark, monkeypatch, Task.REGRESSION, "few rows"), col("label")
    )
    mllib_model = GBTRegressor(maxIter=2, maxDepth=3).fit(train_df)
    mllib_model.save(str(tmp_path / "model"))
    assert_same_margins(
        read_ensemble(spark, str(tmp_path / "model")),
        mllib_model.transform(train_df),
        "prediction",
    )


@pytest.mark.parametrize("layout", ["one block", "blocks"])
def test_resumed_fit_matches_direct_fit_without_repeating_rounds(
    spark, monkeypatch, layout
):
    monkeypatch.setattr(boosting, "_ROUNDS_PER_JOB", 2)
    monkeypatch.setattr(boosting, "_JOBS_PER_LINEAGE", 2)
    data = make_training_set(spark, monkeypatch, Task.REGRESSION, layout)
    params = BoostingParams(
        rounds=7, max_depth=2, patience=2, subsample=0.8, feature_fraction=0.7
    )
    resumed, direct = (
        fit_with_early_stopping(data, params, likely_best=estimate)[0]
        for estimate in (1, 7)
    )
    assert resumed.curve == pytest.approx(direct.curve, rel=1e-12)
    assert resumed.rounds_fitted == direct.rounds_fitted == 7


def test_training_does_not_launch_one_job_per_tree_level(spark, monkeypatch):
    data = make_training_set(spark, monkeypatch, Task.REGRESSION, "one block")
    with counted_jobs(spark) as job_ids:
        assert (
            fit_with_early_stopping(data, BoostingParams(rounds=20, max_depth=5))[
                0
            ].rounds
            == 20
        )
    assert 0 < len(job_ids) < 10
