"""Jobs that aggregate the ride log into per-user features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tabwright.features.users import CAR_TYPES, car_types, user_aggregates
from tabwright.operators.groups import aggregate_by_keys
from tabwright.operators.joins import left_join_lookup
from tabwright.operators.reshape import crosstab, pivot_count
from tabwright.sources.tables import read_table
from tabwright.storage import checkpoint


def _rides_with_car_type(spark: SparkSession, data_dir: str) -> DataFrame:
    car_types_df = car_types(
        read_table(spark, data_dir, "car_train"),
        read_table(spark, data_dir, "car_test"),
    )
    return left_join_lookup(
        read_table(spark, data_dir, "rides_info"), checkpoint(car_types_df), "car_id"
    )


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's ride counts by car type, distance and cost statistics, distinct cars and speeding flag."""
    aggregates = user_aggregates(distinct_cars=count_distinct("car_id"))
    return aggregate_by_keys(
        _rides_with_car_type(spark, data_dir), ["user_id"], **aggregates
    )


def user_car_class_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each user's ride counts into one column for each of the four known car types."""
    return pivot_count(
        _rides_with_car_type(spark, data_dir), "user_id", "car_type", CAR_TYPES
    )


def user_car_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's rides for every car type in the data, filling missing combinations with zero."""
    return crosstab(
        _rides_with_car_type(spark, data_dir), "user_id", "car_type", "ride_count"
    )
