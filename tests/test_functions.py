import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabwright.functions import aggregates, arrays, metrics, randomness, scalar, series
from tabwright.operators.windows import with_series_positions, with_steps


@pytest.fixture
def evaluate(table):
    def run(expression, values, data_type="double"):
        return [
            row[0]
            for row in table(f"x {data_type}", zip(values)).select(expression).collect()
        ]

    return run


@pytest.fixture
def over_series(table):
    """Return a helper that aggregates each list of values as an ordered series with position and step columns."""

    def run(aggregate, *value_lists):
        rows = [
            (key, day, value)
            for key, values in enumerate(value_lists)
            for day, value in enumerate(values)
        ]
        positions_df = with_series_positions(
            table("key int, day int, x double", reversed(rows)), ["key"], ["day"]
        )
        steps_df = with_steps(positions_df, ["key"], ["day"], "x", "step")
        return [
            value
            for _, value in sorted(steps_df.groupBy("key").agg(aggregate).collect())
        ]

    return run


def test_threshold_label_treats_null_as_not_exceeding(evaluate):
    assert evaluate(
        scalar.threshold_label("x", 30, "fast", "slow"), [30, 31, None]
    ) == ["slow", "fast", "slow"]


def test_conditional_scale_truncates_and_treats_null_condition_as_false(table):
    rides_df = table(
        "cost double, rating double",
        [(101, 7), (101, 6), (101, None), (-101, 7), (None, 7), (1e19, 7)],
    )
    prices_df = rides_df.select(
        scalar.conditional_scale("cost", col("rating") > 6, 0.95, 1.05)
    )
    assert [price for (price,) in prices_df.collect()] == [
        95,
        106,
        106,
        -95,
        None,
        None,
    ]


def test_truncate_handles_int64_bounds(evaluate):
    assert evaluate(scalar.truncate("x"), [2.0**63, -(2.0**63), -math.inf]) == [
        None,
        -(2**63),
        None,
    ]


def test_timestamps_parse_with_or_without_padding_in_any_time_zone(evaluate, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    raw_timestamps = ["2023-7-4 9:5", "2023-07-04 09:05", "2023-3-26 2:30"]
    expected = [
        datetime(2023, 7, 4, 9, 5),
        datetime(2023, 7, 4, 9, 5),
        datetime(2023, 3, 26, 2, 30),
    ]
    assert evaluate(scalar.parse_timestamp("x"), raw_timestamps, "string") == expected


def test_malformed_timestamps_parse_to_null(evaluate):
    # Synthetic, intentionally malformed inputs.
    raw_timestamps = [
        None,
        "",
        "junk",
        "2023-2-31 2:14",
        "2023-7-4 24:00",
        "2023-7-4 9:60",
        " 2023-7-4 9:05",
        "2023-7-4 9:05\n",
    ]
    raw_timestamps += [
        "2023-7-4",
        "2023-7-4 9:05:00",
        "4.7.2023 9:05",
        "23-7-4 9:05",
        "٢٠٢٣-7-4 9:05",
        "0000-1-1 0:0",
    ]
    assert evaluate(scalar.parse_timestamp("x"), raw_timestamps, "string") == [
        None
    ] * len(raw_timestamps)


def test_signed_log(evaluate):
    assert evaluate(scalar.signed_log("x"), [0, 1, 0.5, -math.e]) == pytest.approx(
        [None, 0, math.log(0.5), -1]
    )


def test_rounding_matches_numpy(evaluate):
    values = [0.125, 0.135, 1.015, 2.675, -0.125, 2.245]
    assert evaluate(scalar.round_half_even("x", 2), values) == list(np.round(values, 2))


def test_sigmoid_and_sigmoid_label_handle_extreme_margins(evaluate):
    margins = [-5000, -700, 0, 1e-20, 5000, None]
    assert evaluate(scalar.sigmoid("x"), margins) == [0, 0, 0.5, 0.5, 1, None]
    assert evaluate(scalar.sigmoid_label("x"), margins) == [0, 0, 0, 1, 1, None]
    assert evaluate(scalar.sigmoid_label("x", 0.8), [1.3, 1.4]) == [0, 1]


def test_bin_index_includes_upper_bound_and_handles_zero_width_range(evaluate):
    assert evaluate(
        scalar.bin_index("x", lit(0.0), lit(10.0), 2), [0, 5, 10, None]
    ) == [0, 1, 1, None]
    assert evaluate(scalar.bin_index("x", lit(3.0), lit(3.0), 2), [3, None]) == [
        0,
        None,
    ]


def test_array_diffs_do_not_span_nulls(evaluate):
    signals = [[1.0, 2.0, None, 7.0, 7.01, 10.01], [1.0, None, 2.0], [1e9, 1e9 + 1]]
    diffs = arrays.array_diffs("x")
    expected_stds = [np.std([1, 0.01, 3], ddof=1), None, None]
    assert evaluate(arrays.array_std(diffs), signals, "array<double>") == pytest.approx(
        expected_stds
    )
    assert evaluate(
        arrays.array_count_near_zero(diffs, 0.05), signals, "array<double>"
    ) == [1, 0, 0]


@pytest.mark.parametrize(
    ("aggregate", "arguments", "values", "expected"),
    [
        (aggregates.total, (), [None], 0),
        (aggregates.sample_std, (), [4], None),
        (aggregates.sample_std, (), [0.1] * 21, 0),
        (aggregates.min_max_ratio, (), [-1, 0], None),
        (aggregates.relative_range, (), [-1, 1], None),
        (aggregates.relative_range, (), [1, 3, None], 1),
        (aggregates.count_above, (40,), [40, 41, None], 1),
        (aggregates.sum_above, (40,), [40, 10], 0),
        (aggregates.sum_above, (40,), [41, 50], 91),
        (aggregates.count_near_zero, (0.05,), [0.05, -0.04, None], 1),
        (aggregates.exceeds, (100,), [None], 0),
    ],
)
def test_aggregates_on_edge_cases(evaluate, aggregate, arguments, values, expected):
    assert evaluate(aggregate("x", *arguments), values) == [expected]


def test_pearson_is_null_when_column_is_constant_over_non_null_pairs(table):
    df = table("x double, y double", [(0.1, 1), (0.1, 2), (0.1, 4), (9, None)])
    assert df.agg(aggregates.pearson("x", "y")).first()[0] is None


def test_head_and_tail_aggregates_handle_nulls_and_short_series(over_series):
    assert over_series(series.first_in_series("x"), [1, 2, None], [None, 2]) == [
        1,
        None,
    ]
    assert over_series(series.last_in_series("x"), [1, 2, None], [None, 2]) == [None, 2]
    assert over_series(series.head_mean("x", 3), [1, 3], [1, None, 3, 8]) == [2, 2]
    assert over_series(series.tail_mean("x", 3), [1, 3], [1, None, 3, 8]) == [2, 5.5]


def test_max_jump_aggregates(over_series):
    value_lists = [0, 5], [10, 0], [0, 6, 0, 6], [7], [0, None, 9]
    assert over_series(series.max_jump("step", 5), *value_lists) == [5, 0, 6, 0, 0]
    assert over_series(series.max_jump("step", 5, inclusive=False), *value_lists) == [
        0,
        0,
        6,
        0,
        0,
    ]
    assert over_series(series.max_jump_position("step"), *value_lists) == [
        1,
        1,
        1,
        -1,
        -1,
    ]
    assert over_series(
        series.value_at_max_jump("step", col("day") + 10, 5), *value_lists
    ) == [11, 0, 11, 0, 0]


def test_classification_metrics(table):
    scores_df = table(
        "label int, margin double",
        [(1, 2)] * 2 + [(0, 0)] * 3 + [(0, 900), (1, -1), (1, None)],
    )
    predicted = scalar.sigmoid_label("margin")
    assert scores_df.agg(
        *metrics.confusion_counts("label", predicted).values()
    ).first() == (2, 3, 1, 1)
    assert scores_df.agg(metrics.accuracy("label", predicted)).first()[0] == 5 / 7
    assert scores_df.agg(metrics.p4_score("label", "margin")).first()[0] == 24 / 34
    assert (
        scores_df.where("margin = 2")
        .agg(metrics.p4_score("label", "margin"))
        .first()[0]
        is None
    )


def test_random_samples_match_distributions_and_are_uncorrelated(spark):
    samples = spark.range(40_000).select(
        "id",
        randomness.uniform("id", 1, "a").alias("uniform"),
        randomness.uniform("id", 2, "a").alias("reseeded"),
        randomness.normal("id", 1, "b", 4, 1.5).alias("normal"),
        randomness.uniform_integer("id", 1, "c", -2, 3).alias("whole"),
        randomness.weighted_choice("id", 1, "d", {1: 4, 10: 3, 100: 2, 1000: 1}).alias(
            "choice"
        ),
    )
    samples = samples.toArrow().to_pandas()
    assert (samples.normal.mean(), samples.normal.std()) == pytest.approx(
        (4, 1.5), abs=0.03
    )
    assert samples.normal.between(2.5, 5.5).mean() == pytest.approx(0.683, abs=0.01)
    assert set(samples.whole) == {-2, -1, 0, 1, 2}
    frequencies = samples.choice.value_counts(normalize=True).to_dict()
    assert frequencies == pytest.approx(
        {1: 0.4, 10: 0.3, 100: 0.2, 1000: 0.1}, abs=0.01
    )
    assert np.abs(samples.corr().to_numpy() - np.eye(6)).max() < 0.02
