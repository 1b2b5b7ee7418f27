"""Tests for fleet features against hand-computed examples, and for their query plans."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tabwright.features.cars import (
    car_features,
    changepoint_features,
    ride_shift_features,
    ride_summary,
)
from tabwright.features.rides import ride_row_features
from tabwright.features.signals import classify_signals
from tabwright.features.users import car_types
from tabwright.operators.rows import drop_null_rows
from tabwright.plans import cars, preparation, rides, scores, signals
from tabwright.sources.tables import RIDE_RECORD_SCHEMA, SCHEMAS, read_table
from tests.support import physical_plan, read_report, to_pandas, collect_sorted_rows


def make_ride(ride_id, day, deviation, car_id=1):
    ride_date = day and date(2024, 1, day)
    return {
        "ride_id": ride_id,
        "car_id": car_id,
        "ride_date": ride_date,
        "deviation_normal": deviation,
    }


def test_shift_and_changepoint_features_handle_same_day_rides_differently(records):
    rides_df = records(
        RIDE_RECORD_SCHEMA,
        [
            make_ride(4, 2, 19),
            make_ride(3, 2, 1),
            make_ride(9, 1, 0),
            make_ride(9, 1, 0),
            make_ride(1, None, 99),
        ],
    )
    assert collect_sorted_rows(ride_shift_features(rides_df)) == [(1, 10, 1)]
    assert collect_sorted_rows(changepoint_features(rides_df)) == [(1, 0, 2)]


def test_ride_summary_treats_null_dates_as_latest_and_ignores_nulls_outside_window(
    records,
):
    rows = [
        make_ride(1, 1, None),
        *(make_ride(day, day, 0) for day in range(2, 17)),
        *[make_ride(0, None, 8)] * 15,
    ]
    assert (
        ride_summary(records(RIDE_RECORD_SCHEMA, rows)).first().deviation_normal_last_30
        == 4
    )


def test_computes_51_features_only_for_cars_with_dated_rides(records):
    undated_rides = [make_ride(2, None, 4), make_ride(3, None, 0, car_id=2)]
    rides_df = records(
        RIDE_RECORD_SCHEMA,
        [make_ride(1, 1, 2), *undated_rides, make_ride(4, 1, 0, car_id=None)],
    )
    (car,) = car_features(rides_df, records(SCHEMAS["driver_info"], [])).collect()
    assert len(car) == 1 + 51
    assert (
        car.deviation_normal_avg_avg,
        car.deviation_normal_median,
        car.deviation_normal_day_max_shift,
    ) == (2, 3, -1)
    assert (car.distance_sum, car.user_uniq, car.user_rating_avg_avg) == (0, 0, None)


def test_ride_row_features_parses_repair_timestamp(table):
    rides_df = table(
        "speed_avg int, ride_duration int, distance double, fix_date string",
        [(2, 3, 5, "2023-7-4 9:05")],
    )
    assert ride_row_features(rides_df).first()[3:] == (datetime(2023, 7, 4, 9, 5), 1, 0)


def test_training_car_type_takes_precedence_even_when_null(table):
    schema = "car_id int, car_type string"
    types = car_types(
        table(schema, [(1, "a"), (2, None)]),
        table(schema, [(1, "b"), (2, "b"), (3, "b")]),
    )
    assert collect_sorted_rows(types) == [(1, "a"), (2, None), (3, "b")]


def test_signal_job_writes_accuracy_and_test_predictions(spark, data_dir, outputs):
    classified = to_pandas(
        signals.signal_rule_submission(spark, data_dir, outputs.folder)
    ).set_index("signal_id")
    has_label = classified.label.notna()
    assert (
        outputs.read_summary()["accuracy"]
        == (classified.label == classified.predicted_label)[has_label].mean()
    )
    assert (
        dict(read_report(outputs, "predictions").to_numpy())
        == classified.predicted_label[~has_label].to_dict()
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (rides.ride_repricing, 0),
        (rides.ride_group_context, 0),
        (signals.signal_long_differences, 0),
        (preparation.nested_fold_assignment, 0),
        (cars.car_ride_means, 1),
        (cars.approx_car_summary, 1),
        (cars.car_daily_profile, 2),
        (cars.deviation_changepoints, 2),
    ],
)
def test_plan_has_expected_shuffle_count(spark, data_dir, job, shuffles):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", physical_plan(job(spark, data_dir)), re.MULTILINE
            )
        )
        == shuffles
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    assert "ReadSchema: struct<car_id:bigint,rating:double>" in physical_plan(
        cars.lowest_rated_cars(spark, data_dir)
    )
    plan = physical_plan(scores.fold_rmse(spark, data_dir))
    assert "EqualTo(task,regression)" in plan and "round_scores" not in plan


def test_filters_on_hundreds_of_columns_can_be_planned(spark, data_dir):
    assert drop_null_rows(read_table(spark, data_dir, "wide_features")).isEmpty()
    assert (
        not classify_signals(read_table(spark, data_dir, "signals"))
        .where(col("predicted_label") == 1)
        .isEmpty()
    )
