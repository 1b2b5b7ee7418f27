"""The fleet's input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.operators.columns import nan_to_null
from tabwright.operators.rows import union_tagged
from tabwright.sources.csv_files import read_csv
from tabwright.storage import exists

SIGNAL_SAMPLES = [f"p{position}" for position in range(1, 129)]
MIXED_FEATURES = [f"feature_{number}" for number in range(20)]
WIDE_FEATURES = [f"feature_{number}" for number in range(310)]

_MIXED_NUMERIC_FEATURES = {
    f"feature_{number}" for number in (1, 4, 5, 6, 7, 11, 13, 15, 19)
}
_MIXED_FEATURES_SCHEMA = ", ".join(
    f"{name} {'double' if name in _MIXED_NUMERIC_FEATURES else 'string'}"
    for name in MIXED_FEATURES
)
_SIGNAL_SAMPLES_SCHEMA = ", ".join(f"{name} double" for name in SIGNAL_SAMPLES)
_WIDE_FEATURES_SCHEMA = ", ".join(f"{name} double" for name in WIDE_FEATURES)

RIDE_RECORD_SCHEMA = (
    "ride_id bigint, car_id bigint, user_id bigint, ride_date date, rating double, ride_duration double, "
    "ride_cost double, speed_avg double, speed_max double, stop_times bigint, distance double, "
    "user_ride_quality double, deviation_normal double"
)
CAR_RECORD_SCHEMA = (
    "car_id bigint, model string, car_type string, fuel_type string, car_rating double, "
    "year_to_start bigint, riders bigint, lease_end_year bigint"
)

SCHEMAS = {
    "rides_info": f"{RIDE_RECORD_SCHEMA}, loaded_at timestamp_ntz",
    "ride_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "driver_info": "user_id bigint, user_rating double, user_time_accident double",
    "car_train": f"{CAR_RECORD_SCHEMA}, target_reg double, target_class string",
    "car_test": CAR_RECORD_SCHEMA,
    "fix_info": "car_id bigint, fix_date string, work_type string, work_hours double, remark string",
    "quickstart_cars": (
        f"{CAR_RECORD_SCHEMA}, user_uniq bigint, rating_min double, mileage double, idle_share double, "
        "city_share double, night_share double, tread_depth double, wash_count bigint, "
        "deviation_normal_count bigint, target_reg double, target_class string, target_bin bigint"
    ),
    "signals": f"signal_id bigint, {_SIGNAL_SAMPLES_SCHEMA}, label bigint",
    "radial_points": "point_id bigint, feature_1 double, feature_2 double, label bigint",
    "mixed_features": f"row_id bigint, {_MIXED_FEATURES_SCHEMA}, target_reg double, target_class string",
    "wide_features": f"row_id bigint, {_WIDE_FEATURES_SCHEMA}, target bigint",
    "prediction_log": (
        "car_id bigint, model_name string, tuning boolean, task string, fold bigint, actual double, "
        "score double, round_scores array<double>"
    ),
}


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return ``<data_dir>/<name>.parquet``, or ``<name>.csv`` if only that exists. Each may be a file or directory."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    return (
        csv_path
        if not exists(spark, parquet_path) and exists(spark, csv_path)
        else parquet_path
    )


def read_location(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read ``location`` as CSV if it ends in ``.csv``, otherwise as Parquet, converting NaN to NULL."""
    if location.rstrip("/").endswith(".csv"):
        return read_csv(spark, location, StructType.fromDDL(schema) if schema else None)
    reader = spark.read.schema(schema) if schema else spark.read
    return nan_to_null(reader.parquet(location))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, converting NaN to NULL."""
    return read_location(spark, table_location(spark, data_dir, name), SCHEMAS[name])


def read_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test car tables, tagging each row with a ``source`` column."""
    return union_tagged(
        {
            source: read_table(spark, data_dir, f"car_{source}")
            for source in ("train", "test")
        }
    )
