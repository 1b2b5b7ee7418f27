"""Jobs that enrich or filter ride and repair records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tabwright.features.rides import ride_row_features
from tabwright.functions.aggregates import count_above, relative_range, sum_above
from tabwright.functions.scalar import (
    conditional_scale,
    parse_timestamp,
    threshold_label,
)
from tabwright.operators.groups import with_group_stats
from tabwright.operators.joins import left_join_lookup, inner_join_lookup
from tabwright.operators.profiling import count_value_combinations
from tabwright.operators.quantiles import Quantile
from tabwright.operators.rows import drop_null_rows
from tabwright.operators.sampling import sample_n
from tabwright.operators.windows import with_ordinal
from tabwright.sources.tables import read_table

RIDE_IDS = ("ride_id", "car_id", "user_id")
LONG_RIDE_MINUTES = 40


def ride_distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each ride's expected and recorded distance, and its signed logarithm."""
    rides = ride_row_features(read_table(spark, data_dir, "rides_info"))
    return rides.select("ride_id", "distance_delta", "log_distance_delta")


def repair_time_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each manually entered repair time into a timestamp, or NULL if it cannot be parsed."""
    repairs = read_table(spark, data_dir, "fix_info")
    return repairs.select(
        "car_id", "fix_date", parse_timestamp("fix_date").alias("fixed_at")
    )


def speed_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides in two bands: average speed above 30, and all others."""
    band = threshold_label("speed_avg", 30, above="more_30", other="no_more_30")
    rides = read_table(spark, data_dir, "rides_info").withColumn("speed_band", band)
    return count_value_combinations(rides, ["speed_band"], "ride_count")


def ride_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride's final price: a 5% discount if well rated with no speeding, otherwise a 5% surcharge."""
    is_discount_eligible = (col("rating") > 6) & (col("speed_max") < 120)
    price = conditional_scale("ride_cost", is_discount_eligible, yes=0.95, no=1.05)
    return read_table(spark, data_dir, "rides_info").select(
        "ride_id", "ride_cost", price.alias("final_ride_cost")
    )


def complete_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides with no missing values."""
    return drop_null_rows(read_table(spark, data_dir, "rides_info"))


def rides_with_breakdown_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join rides to the training cars to add each car's next breakdown type."""
    rides = read_table(spark, data_dir, "rides_info")
    cars = read_table(spark, data_dir, "car_train")
    projected_rides = rides.select(
        "ride_id", "car_id", "rating", "ride_duration", "ride_cost"
    )
    return inner_join_lookup(projected_rides, cars, "car_id", ["target_class"])


def rides_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each ride to its user's rating and accident history, which are NULL for unmatched users."""
    rides = read_table(spark, data_dir, "rides_info").select(*RIDE_IDS, "ride_date")
    return left_join_lookup(
        rides, read_table(spark, data_dir, "driver_info"), "user_id"
    )


def ride_random_sample(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Return a reproducible random sample of rides for inspection."""
    return sample_n(read_table(spark, data_dir, "rides_info"), size, "ride_id")


def ride_group_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ride with its car's rated ride count and its user's maximum rating and mean cost."""
    rides = with_group_stats(
        read_table(spark, data_dir, "rides_info"),
        {
            ("car_id",): {"car_ride_count": count("rating")},
            ("user_id",): {
                "user_rating_max": F.max("rating"),
                "user_ride_cost_mean": avg("ride_cost"),
            },
        },
    )
    return rides.select(
        *RIDE_IDS, "car_ride_count", "user_rating_max", "user_ride_cost_mean"
    )


def ride_group_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ride with its user's upper cost quartile and relative rating range, and its car's long-ride totals.

    ``feature_1`` is the quartile (NULL if any of the user's costs is missing) and ``feature_2`` is the range.
    ``feature_3`` counts the car's rides longer than 40 minutes and ``feature_4`` sums their durations.
    """
    user_aggs = {
        "feature_1": Quantile("ride_cost", 0.75, skip_nulls=False),
        "feature_2": relative_range("rating"),
    }
    car_aggs = {
        "feature_3": count_above("ride_duration", LONG_RIDE_MINUTES),
        "feature_4": sum_above("ride_duration", LONG_RIDE_MINUTES),
    }
    rides = with_group_stats(
        read_table(spark, data_dir, "rides_info"),
        {("user_id",): user_aggs, ("car_id",): car_aggs},
    )
    return rides.select(*RIDE_IDS, *user_aggs, *car_aggs)


def ride_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dated ride a 0-based row number per car, ordered by date and then ride ID."""
    rides = drop_null_rows(
        read_table(spark, data_dir, "rides_info").select(
            "car_id", "ride_date", "ride_id"
        )
    )
    return with_ordinal(rides, ["car_id"], ["ride_date", "ride_id"], "ride_number")
