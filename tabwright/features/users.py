"""Per-user features derived from rides and car types."""

from pyspark.sql import Column, DataFrame

from tabwright.functions.aggregates import exceeds
from tabwright.operators.groups import build_stat_aggregates
from tabwright.operators.reshape import level_count_aggregates

# Spellings match the source data, including "standart".
CAR_TYPES = ("economy", "standart", "business", "premium")
SPEEDING_KMH = 100


def car_types(train: DataFrame, test: DataFrame) -> DataFrame:
    """Build a ``car_id`` to ``car_type`` lookup from the training table, falling back to the test table."""
    columns = ["car_id", "car_type"]
    return train.select(*columns).unionByName(
        test.join(train, "car_id", "left_anti").select(*columns)
    )


def user_aggregates(distinct_cars: Column) -> dict[str, Column]:
    """Build the user profile aggregates for rides enriched with ``car_type``.

    The caller supplies ``distinct_cars`` because batch and streaming jobs count distinct cars differently.
    """
    return {
        **level_count_aggregates("car_type", CAR_TYPES),
        **build_stat_aggregates(["distance", "ride_cost"], ["min", "max", "mean"]),
        "car_id_nunique": distinct_cars,
        "crazy_driver": exceeds("speed_max", SPEEDING_KMH),
    }
