"""Row-level ride features."""

from pyspark.sql import DataFrame

from tabwright.functions.scalar import parse_timestamp, product_residual, signed_log
from tabwright.operators.columns import text_columns

RIDE_MEASURES = (
    "rating",
    "ride_duration",
    "ride_cost",
    "speed_avg",
    "speed_max",
    "stop_times",
    "distance",
    "user_ride_quality",
    "deviation_normal",
)


def ride_row_features(rides: DataFrame) -> DataFrame:
    """Add ``distance_delta`` (expected minus recorded distance) and its signed logarithm ``log_distance_delta``.

    If the manually entered ``fix_date`` is present as a string column, it is parsed to a timestamp.
    """
    if "fix_date" in text_columns(rides):
        rides = rides.withColumn("fix_date", parse_timestamp("fix_date"))
    delta = product_residual("speed_avg", "ride_duration", "distance")
    return rides.withColumns(
        {"distance_delta": delta, "log_distance_delta": signed_log(delta)}
    )
