"""Jobs that aggregate the ride log into per-car and per-car-day features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull

from tabwright.features.cars import (
    CAR_KEY,
    car_days,
    car_features,
    changepoint_features,
    daily_profile_features,
    first_daily_rides,
    ride_shift_features,
    ride_summary,
)
from tabwright.functions.aggregates import min_max_ratio, sample_std
from tabwright.functions.sketches import approx_distinct, approx_quantiles
from tabwright.operators.groups import (
    group_mode,
    aggregate_by_keys,
    group_nth_largest,
    group_stats,
)
from tabwright.operators.joins import join_all
from tabwright.operators.rows import top_k
from tabwright.sources.tables import read_cars, read_table


def car_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the 51 ride features to all training and test cars. Cars with no dated rides get NULL features."""
    features = car_features(
        read_table(spark, data_dir, "rides_info"),
        read_table(spark, data_dir, "driver_info"),
    )
    return join_all([read_cars(spark, data_dir), features], "car_id")


def car_ride_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean ride rating, duration and cost per car, with non-null counts for rating and cost."""
    rides = read_table(spark, data_dir, "rides_info")
    means = group_stats(
        rides, CAR_KEY, ["rating", "ride_duration", "ride_cost"], ["count", "mean"]
    )
    return means.drop("ride_duration_count")


def car_custom_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five aggregates per car, named ``feature_1`` to ``feature_5``.

    In order: distinct count of ``stop_times``, second-highest speed, min/max rating ratio,
    mode of ``stop_times``, and sample standard deviation of ride cost.
    """
    rides = read_table(spark, data_dir, "rides_info")
    aggregate_dfs = [
        group_mode(rides, CAR_KEY, "stop_times"),
        group_nth_largest(rides, CAR_KEY, "speed_max", 2, "second_speed"),
        aggregate_by_keys(
            rides,
            CAR_KEY,
            rating_ratio=min_max_ratio("rating"),
            cost_std=sample_std("ride_cost"),
        ),
    ]
    stat_columns = [
        "stop_times_nunique",
        "second_speed",
        "rating_ratio",
        "stop_times_mode",
        "cost_std",
    ]
    features = (
        col(name).alias(f"feature_{index}")
        for index, name in enumerate(stat_columns, 1)
    )
    return join_all(aggregate_dfs, "car_id").select("car_id", *features)


def car_ride_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten summary features per car: ratings, distance, speed percentiles, sensor medians and distinct users."""
    return ride_summary(read_table(spark, data_dir, "rides_info"))


def approx_car_summary(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Approximate the speed percentiles, sensor medians and distinct users per car in one pass and one shuffle."""
    return aggregate_by_keys(
        read_table(spark, data_dir, "rides_info"),
        CAR_KEY,
        ride_count=F.count("*"),
        user_uniq=approx_distinct("user_id", precision=12),
        speed_max_p90=approx_quantiles("speed_max", 0.9, rank_error),
        speed_avg_p90=approx_quantiles("speed_avg", 0.9, rank_error),
        user_ride_quality_median=approx_quantiles("user_ride_quality", 0.5, rank_error),
        deviation_normal_median=approx_quantiles("deviation_normal", 0.5, rank_error),
    )


def lowest_rated_cars(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the cars with the lowest mean ride rating, breaking ties by ascending ``car_id``."""
    rated_rides = read_table(spark, data_dir, "rides_info").filter(isnotnull("rating"))
    means = aggregate_by_keys(
        rated_rides, CAR_KEY, mean_rating=avg("rating"), rating_count=F.count("*")
    )
    # Round only the sort key, so equal means tie regardless of floating-point summation order.
    return top_k(means, [F.round("mean_rating", 12), "car_id"], count).select(
        "rank", *means.columns
    )


def car_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of eight ride and user measures per car and day."""
    return car_days(
        read_table(spark, data_dir, "rides_info"),
        read_table(spark, data_dir, "driver_info"),
    )


def car_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40 features per car from its daily means, covering their variation and first- and last-day values."""
    return daily_profile_features(car_daily_means(spark, data_dir))


def car_deviation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's largest day-over-day increase in mean sensor deviation and the index of that day."""
    return ride_shift_features(read_table(spark, data_dir, "rides_info"))


def first_ride_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ride per car and day, with its ride sequence number and that day's mean deviation."""
    return first_daily_rides(read_table(spark, data_dir, "rides_info"))


def deviation_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the magnitude of each car's upward changepoint in sensor deviation and the ride where it occurred."""
    return changepoint_features(read_table(spark, data_dir, "rides_info"))
