"""Jobs that load, export and maintain stored tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when
from pyspark.sql.types import StructType

from tabwright.operators.columns import cast_columns, text_columns
from tabwright.operators.rows import union_all
from tabwright.operators.windows import keep_first
from tabwright.sources.csv_files import CsvLocation, read_csv, read_first_available
from tabwright.sources.csv_records import ParsedLines, parse_records
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.outputs import Outputs
from tabwright.sources.sorted_files import read_sorted, write_sorted
from tabwright.sources.tables import RIDE_RECORD_SCHEMA, SCHEMAS, read_table


def parse_ride_feed(lines: DataFrame, store: bool = False) -> ParsedLines:
    """Parse the feed into valid rides and rejected lines, skipping file headers and empty lines."""
    records = lines.filter((col("line_no") > 1) & (col("line_text") != ""))
    return parse_records(
        records,
        "line_text",
        StructType.fromDDL(RIDE_RECORD_SCHEMA),
        required=["ride_id"],
        store=store,
    )


def ride_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the ride feed into a typed table. Writes the table and the rejected lines with their rejection reasons."""
    valid_df, rejected_df = parse_ride_feed(read_table(spark, data_dir, "ride_lines"))
    return Outputs(spark, out_dir).write_tables(
        {"rides": valid_df.drop("line_id", "line_no"), "bad_lines": rejected_df}
    )["rides"]


def ride_feed_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed of new and corrected rides into the stored ride table and return the result.

    The first run initialises the table from the deduplicated ride log. The latest feed record for a ride replaces
    its entire row; ``origin`` marks rides as unchanged (``log``), ``updated`` or ``inserted``. The upsert writes
    only the rides in the feed. Reruns are idempotent, including after an interrupted run.
    """
    outputs = Outputs(spark, out_dir)
    ride_log = (
        read_table(spark, data_dir, "rides_info")
        .drop("loaded_at")
        .distinct()
        .withColumn("origin", lit("log"))
    )
    rides = KeyedTable(spark, outputs.path("rides"), ["ride_id"], ride_log.schema)
    if not rides.labels():
        rides.upsert(ride_log, "log")

    valid_df, rejected_df = parse_ride_feed(
        read_table(spark, data_dir, "ride_lines"), store=True
    )
    outputs.write_table("bad_lines", rejected_df)
    latest_df = keep_first(valid_df, ["ride_id"], [desc("line_id")])
    existing_df = rides.read(rides.buckets.touched_by(valid_df)).select(
        "ride_id", "origin"
    )
    origin = when(col("origin").isin("log", "updated"), "updated").otherwise("inserted")
    changes = latest_df.join(existing_df, "ride_id", "left").withColumn(
        "origin", origin
    )
    rides.upsert(changes, "feed")
    return rides.read()


def repair_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the repair log to CSV and read it back with schema inference, preserving free-text values."""
    repairs = read_table(spark, data_dir, "fix_info")
    loaded_df = read_csv(spark, Outputs(spark, out_dir).write_csv("repairs", repairs))
    # Schema inference falls back to string for all-null columns, so restore their original types.
    mismatched_types = {
        name: dtype
        for name, dtype in repairs.dtypes
        if dtype != "string" and name in text_columns(loaded_df)
    }
    return cast_columns(
        loaded_df,
        {
            name: dtype
            for name, dtype in mismatched_types.items()
            if loaded_df.dropna(subset=name).isEmpty()
        },
    )


def load_regression_files(
    spark: SparkSession, locations: Mapping[str, Sequence[CsvLocation]]
) -> DataFrame:
    """Load the regression table from one CSV dataset per ``source``, each read from its first existing location.

    ``loaded_from`` records which location was used.
    """
    schema = StructType.fromDDL(SCHEMAS["quickstart_cars"])

    def load_source(source: str) -> DataFrame:
        cars, location = read_first_available(spark, locations[source], schema)
        lineage_columns = lit(source).alias("source"), lit(location.name).alias(
            "loaded_from"
        )
        return cars.select("car_id", *lineage_columns, *cars.columns[1:])

    return union_all(map(load_source, locations))


def rides_sorted_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full ride log sorted by car and date, and return each ride's position in the output files."""
    sort_columns = ["car_id", "ride_date", "ride_id"]
    write_fn = partial(
        write_sorted, read_table(spark, data_dir, "rides_info"), order_by=sort_columns
    )
    return read_sorted(
        spark, Outputs(spark, out_dir).publish("rides", write_fn)
    ).select("position", *sort_columns)
