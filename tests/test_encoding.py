"""Tests for categorical encoding, feature assembly, feature screening and evaluation of logged predictions."""

import math

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.ml.regression import DecisionTreeRegressor

from tabwright.models.inputs import InputEncoder
from tabwright.models.training import find_early_stop, estimate_retry_rounds
from tabwright.operators.columns import ColumnRoles
from tabwright.operators.encoding import (
    assemble_features,
    label_encode,
    nominal,
    replace_unseen,
)
from tabwright.operators.evaluation import blend, compare_models, early_stop
from tabwright.operators.selection import screen_by_probes
from tabwright.plans.preparation import regression_table_preparation
from tabwright.plans.screening import uninformative_column_filter
from tabwright.sources.tables import WIDE_FEATURES
from tests.support import read_pandas, collect_sorted_rows


def test_label_encode_uses_numeric_order_and_maps_unseen_values_to_mode(table):
    train = table(
        "id int, n bigint, never string", [(1, 10, None), (2, 2, None), (3, 10, None)]
    )
    test = table(
        "id int, n bigint, never string", [(4, 2, "x"), (5, 7, None), (6, None, None)]
    )
    encoded_train, encoded_test = label_encode(train, test, ["n", "never"])
    assert collect_sorted_rows(encoded_train) == [
        (1, 1, None),
        (2, 0, None),
        (3, 1, None),
    ]
    assert collect_sorted_rows(encoded_test) == [
        (4, 0, None),
        (5, 1, None),
        (6, 1, None),
    ]
    assert encoded_test.schema["n"].metadata == nominal(2)


def test_replace_unseen_matches_strings_exactly_and_breaks_ties_by_lowest_code_point(
    table,
):
    train = table("kind string", zip(["b", "b", "B", "B", "", "é"]))
    test = table("id int, kind string", enumerate(["", " b", "é", "é", None]))
    assert [
        kind for _, kind in collect_sorted_rows(replace_unseen(train, test, ["kind"]))
    ] == ["", "B", "é", "B", "B"]


def test_assembled_features_are_imputed_and_support_categorical_splits(table):
    schema = "kind string, age int, empty double, label double"
    train = table(
        schema,
        [("a", 2, None, 1), ("b", 2, None, 0), ("c", 2, None, 1), ("b", 6, None, 0)],
    )
    full_df = train.union(table(schema, [("z", None, 5, 1)]))
    assembled = assemble_features(
        train, full_df, ColumnRoles(("kind", "age", "empty"), ("kind",))
    )
    vectors = sorted(list(row.features) for row in assembled.collect())
    assert (vectors[0], vectors[-1]) == ([0, 2, 0, 0, 1], [3, 3, 5, 1, 0])
    assert (
        DecisionTreeRegressor(maxDepth=1)
        .fit(assembled)
        .transform(assembled)
        .where("prediction != label")
        .isEmpty()
    )


def test_input_encoder_encodes_rare_categories_and_imputes_null_and_non_finite_values(
    table,
):
    schema = "kind string, `top speed` double"
    train = table(
        schema,
        [
            ("it's", -1),
            ("it's", -3),
            ("it's", None),
            ("b", math.inf),
            ("b", math.nan),
            ("rare", -2),
        ],
    )
    encoder = InputEncoder.fit(train, ColumnRoles(("kind", "top speed"), ("kind",)))
    test = table(
        schema,
        [("it's", 9.0), ("b", math.nan), ("rare", -math.inf), (None, None), ("new", 1)],
    )
    encoded = dict(
        encoder.with_values(test, "values").select("kind", "values").collect()
    )
    assert encoded == {
        "b": [0, -2, 1],
        "it's": [1, 9, 0],
        "rare": [2, -2, 1],
        None: [3, -2, 1],
        "new": [3, 1, 0],
    }


def test_prepared_tables_have_aligned_columns_and_categorical_metadata(
    spark, data_dir, outputs
):
    regression_table_preparation(spark, data_dir, outputs.folder)
    roles = outputs.read_summary()["roles"]
    assert roles["dropped"] == ["car_id", "deviation_normal_count"]
    for name in ("raw_train", "raw_test", "train", "test"):
        schema = spark.read.parquet(outputs.latest(name)).schema
        assert schema.names[1:16] == roles["features"]
        assert [field.name for field in schema if field.metadata] == (
            [] if "raw" in name else roles["categorical"]
        )


def test_column_filter_preserves_row_count_id_and_target(spark, data_dir, outputs):
    filter_report = uninformative_column_filter(spark, data_dir, outputs.folder)
    selected_columns = {row.column_name for row in filter_report.collect() if row.kept}
    filtered = spark.read.parquet(outputs.latest("kept_features"))
    assert filtered.columns == [
        "row_id",
        *(name for name in WIDE_FEATURES if name in selected_columns),
        "target",
    ]
    assert filtered.count() == len(read_pandas(data_dir, "wide_features"))


def test_feature_score_must_exceed_all_probe_scores(table):
    scores = table(
        "feature string, score double",
        [("a", 3), ("b", 2), ("c", None), ("p", 2), ("q", 1)],
    )
    assert [
        row.feature
        for row in screen_by_probes(scores, "score", ["p", "q"]).collect()
        if row.beats_probes
    ] == ["a"]


def test_models_are_ranked_by_best_fold_then_name(table):
    errors = table(
        "run string, fold int, rmse double",
        [("b", 0, 2), ("b", 1, 1), ("b", 2, 3), ("a", 0, 1)],
    )
    expected = [("a", 0, 1, 1, 0, True), ("b", 1, 1, 2, pytest.approx(0.816497), False)]
    assert collect_sorted_rows(compare_models(errors, ["run"])) == expected


def test_blend_is_null_if_any_prediction_is_missing(table):
    predictions = [(1, 1), (2, 1), (3, 1)], [(1, 2), (2, None)], [(1, 6), (2, 1)]
    prediction_dfs = [table("id int, y double", rows) for rows in predictions]
    assert collect_sorted_rows(blend(prediction_dfs, "id", "y")) == [
        (1, 3),
        (2, None),
        (3, None),
    ]


def test_early_stopping_ignores_improvement_after_patience_is_exhausted():
    assert find_early_stop([5, 4, 4.5, 4.2, 1], patience=2) == (1, 3, True)
    assert find_early_stop([5, 4, 4.5, 4.2, 1], patience=3) == (4, 4, False)
    assert find_early_stop([None, 0.5, 0.5, None], patience=None, maximize=True) == (
        1,
        3,
        False,
    )


def test_retry_rounds_scale_with_improvement_rate():
    flat_curve = [10 - 1e-5 * i for i in range(60)]
    steep_curve = [10 - 0.1 * i for i in range(60)]
    assert (
        estimate_retry_rounds(flat_curve, patience=20)
        == estimate_retry_rounds([None] * 60, 20)
        == 90
    )
    assert (
        estimate_retry_rounds(steep_curve, patience=20)
        == estimate_retry_rounds(steep_curve[::-1], 20, maximize=True)
        == 240 + 20
    )


@given(
    st.lists(st.lists(st.integers(0, 6), min_size=1, max_size=12), min_size=1),
    st.integers(1, 4),
    st.booleans(),
)
@example([[5, 4, 4, 4, 1]], 2, False)
def test_early_stopping_on_logged_curves_matches_training(
    table, curves, patience, maximize
):
    rows = [
        (key, round_index, value)
        for key, curve in enumerate(curves)
        for round_index, value in enumerate(curve)
    ]
    stops = early_stop(
        table("key int, round bigint, value double", rows), ["key"], patience, maximize
    )
    expected = [find_early_stop(curve, patience, maximize)[:2] for curve in curves]
    assert [
        (best_round, stop_round)
        for _, best_round, _, stop_round in collect_sorted_rows(stops)
    ] == expected
