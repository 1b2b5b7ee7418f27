"""Aggregate the ride log into per-car features.

Features that depend on date order are computed from the daily table (one row per car and day), so the only
per-car sort is over calendar days, regardless of how many rides a car has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, min_by

from tabwright.features.rides import ride_row_features
from tabwright.functions.aggregates import total
from tabwright.functions.series import (
    max_jump,
    max_jump_position,
    value_at_max_jump,
    value_at_max_step,
)
from tabwright.operators.daily import (
    daily_means,
    daily_mean_name,
    first_last_daily_aggregates,
    daily_mean_aggregates,
)
from tabwright.operators.groups import (
    aggregate_by_keys,
    group_nunique,
    group_tail_median,
)
from tabwright.operators.joins import left_join_lookup, join_all
from tabwright.operators.quantiles import Quantile
from tabwright.operators.windows import (
    ordered_window,
    with_series_positions,
    with_steps,
)

CAR_KEY = ("car_id",)
DAY_KEY = ("ride_date",)

DAILY_MEASURES = (
    "user_rating",
    "user_time_accident",
    "rating",
    "speed_max",
    "speed_avg",
    "user_ride_quality",
    "deviation_normal",
    "log_distance_delta",
)
SENSORS = ("deviation_normal", "user_ride_quality")

# Day-over-day increase in sensor deviation that marks a changepoint for the car.
JUMP_THRESHOLD = 5.0
RECENT_RIDES = 30


def ride_totals(rides: DataFrame) -> DataFrame:
    """Compute nine order-independent features per car. A speed percentile is NULL if any of its inputs is NULL."""
    stats = aggregate_by_keys(
        rides,
        CAR_KEY,
        mean_rating=avg("rating"),
        rating_min=F.min("rating"),
        distance_sum=total("distance"),
        speed_max=F.max("speed_max"),
        speed_max_p90=Quantile("speed_max", 0.9, skip_nulls=False),
        speed_avg_p90=Quantile("speed_avg", 0.9, skip_nulls=False),
        user_ride_quality_median=Quantile("user_ride_quality", 0.5),
        deviation_normal_median=Quantile("deviation_normal", 0.5),
    )
    return join_all(
        [stats, group_nunique(rides, CAR_KEY, "user_id", "user_uniq")], "car_id"
    )


def ride_summary(rides: DataFrame) -> DataFrame:
    """Compute ten features per car: ``ride_totals`` and the median deviation over its last 30 rides."""
    recent_median = group_tail_median(
        rides,
        CAR_KEY,
        [*DAY_KEY, "ride_id"],
        "deviation_normal",
        RECENT_RIDES,
        f"deviation_normal_last_{RECENT_RIDES}",
    )
    summary = join_all([ride_totals(rides), recent_median], "car_id")
    return summary.select(
        *(name for name in summary.columns if name != "user_uniq"), "user_uniq"
    )


def car_days(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Build the daily table: the means of eight ride and user measures per car and day."""
    return daily_means(
        left_join_lookup(ride_row_features(rides), drivers, "user_id"),
        "car_id",
        "ride_date",
        DAILY_MEASURES,
    )


def _build_daily_series(daily_df: DataFrame) -> DataFrame:
    indexed = with_series_positions(daily_df, CAR_KEY, DAY_KEY)
    return with_steps(
        indexed, CAR_KEY, DAY_KEY, daily_mean_name("deviation_normal"), "deviation_step"
    )


def _profile_aggregates(measures: Sequence[str]) -> dict[str, Column]:
    return daily_mean_aggregates(measures) | first_last_daily_aggregates(SENSORS)


def _shift_aggregates() -> dict[str, Column]:
    return {
        "deviation_normal_max_shift": max_jump("deviation_step", JUMP_THRESHOLD),
        "deviation_normal_day_max_shift": max_jump_position("deviation_step"),
    }


def daily_profile_features(
    daily_df: DataFrame, measures: Sequence[str] = DAILY_MEASURES
) -> DataFrame:
    """Aggregate ``car_days`` into statistics of each daily mean and sensor values on the first and last days."""
    return aggregate_by_keys(
        with_series_positions(daily_df, CAR_KEY, DAY_KEY),
        CAR_KEY,
        **_profile_aggregates(measures),
    )


def ride_shift_features(rides: DataFrame) -> DataFrame:
    """Compute the largest day-over-day increase in mean deviation (0 if below the threshold) and its day index."""
    daily_df = daily_means(rides, "car_id", "ride_date", ["deviation_normal"])
    return aggregate_by_keys(
        _build_daily_series(daily_df), CAR_KEY, **_shift_aggregates()
    )


def max_deviation_step(daily_df: DataFrame) -> DataFrame:
    """Return each car's largest day-over-day difference in mean deviation, ``max_shift``, and its ``shift_date``."""
    return aggregate_by_keys(
        _build_daily_series(daily_df),
        CAR_KEY,
        shift_date=value_at_max_step("deviation_step", "ride_date"),
        max_shift=F.max("deviation_step"),
    )


def car_features(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Compute all 51 features for each car that has a dated ride. The daily table is built and sorted once."""
    shift_aggs = _shift_aggregates()
    daily_features = aggregate_by_keys(
        _build_daily_series(car_days(rides, drivers)),
        CAR_KEY,
        **_profile_aggregates(DAILY_MEASURES),
        **shift_aggs,
    )
    features = join_all([daily_features, ride_totals(rides)], "car_id")
    return features.select(
        *(name for name in features.columns if name not in shift_aggs), *shift_aggs
    )


def first_daily_rides(rides: DataFrame) -> DataFrame:
    """Return the first ride per car and day, with the car's ride count before that day and the day's mean deviation."""
    daily_df = aggregate_by_keys(
        rides,
        [*CAR_KEY, *DAY_KEY],
        first=F.min("ride_id"),
        first_deviation=min_by("deviation_normal", "ride_id"),
        deviation_avg=avg("deviation_normal"),
        rides=count("*"),
    )
    prior_days_window = ordered_window(CAR_KEY, DAY_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return daily_df.select(
        *CAR_KEY,
        *DAY_KEY,
        col("first").alias("ride_id"),
        coalesce(F.sum("rides").over(prior_days_window), lit(0)).alias("ride_number"),
        col("first_deviation").alias("deviation_normal"),
        "deviation_avg",
    )


def changepoint_features(rides: DataFrame) -> DataFrame:
    """Compute the magnitude and ride number of each car's upward changepoint in deviation.

    The magnitude is measured between the first rides of consecutive days and must exceed the threshold. The
    ride number is located using daily means, with an inclusive threshold. Each is 0 if its threshold is not met.
    """
    series = with_series_positions(first_daily_rides(rides), CAR_KEY, DAY_KEY)
    series = with_steps(series, CAR_KEY, DAY_KEY, "deviation_normal", "first_ride_step")
    series = with_steps(series, CAR_KEY, DAY_KEY, "deviation_avg", "mean_step")
    return aggregate_by_keys(
        series,
        CAR_KEY,
        gold_feature_1=max_jump("first_ride_step", JUMP_THRESHOLD, inclusive=False),
        gold_feature_2=value_at_max_jump("mean_step", "ride_number", JUMP_THRESHOLD),
    )
