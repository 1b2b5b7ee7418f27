"""Tests for training, early stopping and explainability on small synthetic datasets with a known signal."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql.functions import col

from tabwright.functions.metrics import P4, p4_score, rmse
from tabwright.models import training
from tabwright.models.evaluator import P4Evaluator
from tabwright.models.model import BoostedModel, BoostingParams, Task
from tabwright.models.training import (
    TrainingSet,
    fit_with_early_stopping,
    find_early_stop,
    fit_binary,
    fit_multiclass,
    fit_regressor,
    compute_learning_curve,
)
from tabwright.operators.columns import ColumnRoles
from tabwright.session import BROADCAST_BYTES, GROUP_ROWS
from tests.support import to_pandas, collect_sorted_rows

COLUMN_ROLES = ColumnRoles(
    ("kind", "x", "gappy", "noise", "constant"), categorical=("kind",)
)
SCHEMA = "id bigint, kind string, x double, gappy double, noise double, constant int, y double, early int, grade string"
FAST_BOOSTING_PARAMS = BoostingParams(rounds=4, max_depth=4)


@pytest.fixture(scope="module")
def planted(table):
    rng = np.random.default_rng(3)

    def make_row(row_id):
        kind, (x, nullable_feature, noise, error) = str(
            rng.choice(list("abcd"))
        ), rng.normal(size=4)
        nullable_feature = None if rng.random() < 0.3 else nullable_feature
        y = (
            2 * x
            + 3 * (kind in "ac") * (x > -0.5)
            + (4 if nullable_feature is None else 2 * nullable_feature)
            + error
        )
        return (
            row_id,
            kind,
            x,
            nullable_feature,
            noise,
            1,
            y,
            int(y > 2),
            "low" if y < 0.5 else "mid" if y < 4 else "high",
        )

    return table(SCHEMA, map(make_row, range(600)))


@pytest.fixture(scope="module")
def regressor(planted):
    return fit_regressor(planted, COLUMN_ROLES, "y", FAST_BOOSTING_PARAMS)


def compute_expected_tree_output(node, inputs, known_features, slots):
    """Return a tree's expected output given the known features, marginalizing the rest by training row counts."""
    if not node.children:
        return node.value
    if slots[node.split.slot].feature not in known_features:
        return (
            sum(
                child.rows
                * compute_expected_tree_output(child, inputs, known_features, slots)
                for child in node.children
            )
            / node.rows
        )
    value = inputs[node.split.slot]
    goes_left = (
        value in node.split.left
        if node.split.categorical
        else value <= node.split.left[0]
    )
    return compute_expected_tree_output(
        node.children[0 if goes_left else 1], inputs, known_features, slots
    )


def compute_brute_force_shapley_value(model, inputs, feature):
    def evaluate_coalition(coalition):
        return sum(
            compute_expected_tree_output(tree, inputs, coalition, model.encoder.slots)
            for tree in model.trees[0]
        )

    other_features = [name for name in model.encoder.features if name != feature]
    return sum(
        (evaluate_coalition({*coalition, feature}) - evaluate_coalition(coalition))
        / math.comb(len(other_features), size)
        / (len(other_features) + 1)
        for size in range(len(other_features) + 1)
        for coalition in combinations(other_features, size)
    )


def test_truncated_model_rmse_matches_learning_curve(planted, regressor):
    curve = compute_learning_curve(regressor, planted, "y")
    assert curve == sorted(curve, reverse=True)
    assert regressor.truncated(2).predict(planted).agg(rmse("y", "prediction")).first()[
        0
    ] == pytest.approx(curve[1])


def test_retry_with_more_rounds_stops_at_same_round_as_single_fit(planted, monkeypatch):
    data = TrainingSet.build(
        planted.where("id < 60"),
        COLUMN_ROLES,
        "y",
        Task.REGRESSION,
        planted.where("id >= 60"),
    )
    params = BoostingParams(rounds=30, max_depth=1, learning_rate=1.0)
    expected = find_early_stop(
        fit_with_early_stopping(data, params)[0].curve, patience=2
    )
    monkeypatch.setattr(training, "_FIRST_ALLOWANCE", 1)
    model, stop = fit_with_early_stopping(data, replace(params, patience=2))
    assert stop == expected and stop.final and stop.best_round > 1
    assert model.rounds_fitted > model.rounds == len(model.curve) == stop.stop_round + 1


@pytest.mark.parametrize(
    ("levels", "rows_each", "broadcast"),
    [(50, 40, "1000000"), (300, 4, "0"), (8, 1, "1000000")],
)
def test_learns_label_determined_by_categorical_feature(
    spark, configure, tmp_path, levels, rows_each, broadcast
):
    configure({BROADCAST_BYTES: broadcast})
    df = spark.range(levels * rows_each).selectExpr(
        f"'level ' || id % {levels} AS kind", "xxhash64(kind) & 1 AS y"
    )
    params = BoostingParams(rounds=1, max_depth=7, min_leaf_rows=1)
    fit_binary(df, ColumnRoles(("kind",), ("kind",)), "y", params).save(
        str(tmp_path / "model")
    )
    loaded_model = BoostedModel.load(spark, str(tmp_path / "model"))
    assert loaded_model.encoder.slots[0].codes == levels + 1
    assert collect_sorted_rows(
        loaded_model.predict(df).groupBy(col("y") == col("prediction")).count()
    ) == [(True, df.count())]


def test_model_is_independent_of_input_partitioning(spark, configure, monkeypatch):
    monkeypatch.setattr(training, "_FEWEST_VALUES_PER_TASK", 10_000)
    df = spark.range(15_000).selectExpr(
        "id", "sin(id) AS a", "if(id % 9 = 0, NULL, cos(7 * id)) AS b", "a * a AS y"
    )
    params = BoostingParams(rounds=2, subsample=0.8)
    roles = ColumnRoles(("a", "b"))
    first_model = fit_regressor(df.coalesce(1), roles, "y", params)
    configure({GROUP_ROWS: "20", "spark.sql.shuffle.partitions": "3"})
    second_model = fit_regressor(df.repartition(7), roles, "y", params)
    predictions = to_pandas(
        second_model.predict(first_model.predict(df, "first"), "second")
    )
    np.testing.assert_allclose(predictions["first"], predictions["second"], rtol=1e-9)


def test_training_set_accepts_any_number_of_classes(planted):
    assert (
        len(
            TrainingSet.build(
                planted, COLUMN_ROLES.only(["x"]), "id", Task.MULTICLASS
            ).classes
        )
        == 600
    )


def test_custom_metric_selects_best_round(planted):
    train_df = planted.where("id < 400")
    validation_df = planted.where("id >= 400")
    model = fit_binary(
        train_df,
        COLUMN_ROLES,
        "early",
        BoostingParams(rounds=8, max_depth=2),
        validation_df,
        P4,
    )
    validation_p4 = (
        model.with_margins(validation_df)
        .agg(p4_score("early", col("margins")[0]))
        .first()[0]
    )
    assert len(model.curve) == 8 and model.best_round == np.argmax(model.curve)
    assert validation_p4 == max(model.curve) > 0.75


def test_p4_evaluator_works_with_mllib_tuning(planted):
    features_df = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        planted
    )
    tree = DecisionTreeClassifier(labelCol="early")
    param_grid = [{tree.maxDepth: depth} for depth in (0, 1)]
    search = TrainValidationSplit(
        estimator=tree,
        estimatorParamMaps=param_grid,
        evaluator=P4Evaluator("early"),
        seed=1,
    )
    tuned_model = search.fit(features_df)
    assert tuned_model.validationMetrics[0] == 0 and tuned_model.bestModel.depth == 1


def test_classifier_save_and_load_preserves_predictions_including_edge_cases(
    spark, table, planted, tmp_path
):
    model = fit_multiclass(planted, COLUMN_ROLES, "grade", FAST_BOOSTING_PARAMS)
    model.save(str(tmp_path / "model"))
    edge_cases_df = table(
        SCHEMA, [(-1, *[None] * 8), (-2, "unseen", math.nan, math.inf, *[None] * 5)]
    )
    df = planted.union(edge_cases_df)
    predictions = collect_sorted_rows(
        model.predict(df).select("id", "grade", "prediction")
    )
    loaded_model = BoostedModel.load(spark, str(tmp_path / "model"))
    assert (
        collect_sorted_rows(
            loaded_model.predict(df).select("id", "grade", "prediction")
        )
        == predictions
    )
    assert {predicted for *_, predicted in predictions} == {"low", "mid", "high"}
    assert np.mean([grade == predicted for _, grade, predicted in predictions]) > 0.7


@pytest.mark.parametrize(
    ("attempt", "message"),
    [
        (
            lambda df: fit_regressor(
                df.limit(0), COLUMN_ROLES, "y", FAST_BOOSTING_PARAMS
            ),
            "No row",
        ),
        (
            lambda df: fit_regressor(df, COLUMN_ROLES, "x", FAST_BOOSTING_PARAMS),
            "must not be a feature",
        ),
        (
            lambda df: fit_regressor(
                df, COLUMN_ROLES, "y", replace(FAST_BOOSTING_PARAMS, patience=2)
            ),
            "validation rows",
        ),
        (
            lambda df: fit_binary(df, COLUMN_ROLES, "grade", FAST_BOOSTING_PARAMS),
            "0 or 1",
        ),
        (
            lambda df: fit_multiclass(
                df, COLUMN_ROLES, "id", FAST_BOOSTING_PARAMS, max_classes=100
            ),
            "classes",
        ),
    ],
)
def test_fit_rejects_invalid_inputs(planted, attempt, message):
    with pytest.raises(ValueError, match=message):
        attempt(planted)
