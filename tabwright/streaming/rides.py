"""Tables maintained incrementally from the ride stream.

Late rides are always counted, so there is no watermark and state is never evicted. Each micro-batch
upserts the full current value of the keys it updated, which makes replays idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tabwright.features.cars import CAR_KEY, DAY_KEY, JUMP_THRESHOLD, max_deviation_step
from tabwright.features.users import user_aggregates
from tabwright.functions.scalar import null_as_false
from tabwright.operators.daily import daily_means
from tabwright.operators.groups import aggregate_by_keys
from tabwright.operators.joins import left_join_lookup, semi_join_lookup
from tabwright.operators.rows import drop_null_rows, union_all
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.outputs import Outputs
from tabwright.sources.tables import RIDE_RECORD_SCHEMA
from tabwright.storage import checkpoint
from tabwright.streaming.feed import Feed
from tabwright.streaming.repeats import deduplicate_stream

STREAMED_MEASURES = (
    "rating",
    "speed_max",
    "speed_avg",
    "user_ride_quality",
    "deviation_normal",
)


def _upsert_streaming_aggregate(
    feed: Feed,
    aggregate_df: DataFrame,
    keys: tuple[str, ...],
    outputs: Outputs,
    table_name: str,
) -> DataFrame:
    """Upsert a streaming aggregate's updated rows into the target table and return its contents."""
    target_table = KeyedTable(
        outputs.spark, outputs.path(table_name), keys, aggregate_df.schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_table.upsert(batch_df, f"batch-{batch_id}")

    feed.run(
        aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        outputs,
    )
    return target_table.read()


def maintain_daily_means(spark: SparkSession, feed: Feed, out_dir: str) -> DataFrame:
    """Maintain daily ride counts and means per car, deduplicating rides over the lifetime of the stream."""
    rides = drop_null_rows(feed.stream(spark, RIDE_RECORD_SCHEMA), [*CAR_KEY, *DAY_KEY])
    unique_rides = deduplicate_stream(
        rides.select("ride_id", *CAR_KEY, *DAY_KEY, *STREAMED_MEASURES), ["ride_id"]
    )
    daily_stats = daily_means(
        unique_rides, "car_id", "ride_date", STREAMED_MEASURES, ride_count=count("*")
    )
    return _upsert_streaming_aggregate(
        feed, daily_stats, (*CAR_KEY, *DAY_KEY), Outputs(spark, out_dir), "daily_means"
    )


def maintain_deviation_alerts(
    spark: SparkSession, feed: Feed, out_dir: str
) -> DataFrame:
    """Maintain alerts for cars whose daily mean deviation has jumped, with the size and date of the shift.

    Only cars with new rides are re-evaluated. A late ride can create, update or delete a car's alert.
    """
    outputs = Outputs(spark, out_dir)
    means = daily_means(
        feed.stream(spark, RIDE_RECORD_SCHEMA),
        "car_id",
        "ride_date",
        ["deviation_normal"],
    )
    daily_table = KeyedTable(
        spark,
        outputs.path("daily_deviation"),
        [*CAR_KEY, *DAY_KEY],
        means.schema,
        bucket_by=CAR_KEY,
    )
    alert_schema = StructType.fromDDL(
        "car_id bigint, shift_date date, max_shift double"
    )
    alerts_table = KeyedTable(spark, outputs.path("alerts"), CAR_KEY, alert_schema)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        updated_rows = daily_table.upsert(batch_df, f"batch-{batch_id}")
        affected_bucket_rows = daily_table.read(
            daily_table.buckets.touched_by(updated_rows), grouped_by=CAR_KEY
        )
        max_shifts = max_deviation_step(
            semi_join_lookup(affected_bucket_rows, updated_rows, "car_id")
        )
        alerts_table.upsert(
            max_shifts,
            f"batch-{batch_id}",
            remove=~null_as_false(col("max_shift") >= JUMP_THRESHOLD),
        )

    feed.run(
        means.writeStream.outputMode("update").foreachBatch(update_alerts), outputs
    )
    return alerts_table.read()


def maintain_user_profiles(
    spark: SparkSession, feed: Feed, car_types: DataFrame, out_dir: str
) -> DataFrame:
    """Maintain each user's profile and speeding flag, given a static lookup with one ``car_type`` per ``car_id``.

    Streaming aggregations do not support distinct counts. Instead, deduplicated (user, car) pairs are
    unioned with the rides as extra rows that contribute only to the car count.
    """
    rides = feed.stream(spark, RIDE_RECORD_SCHEMA)
    static_rides = spark.read.schema(RIDE_RECORD_SCHEMA).parquet(feed.folder)
    enriched_rides = left_join_lookup(
        rides, checkpoint(car_types), "car_id", skewed_like=static_rides
    )
    user_car_pairs = drop_null_rows(rides.selectExpr("user_id", "car_id AS new_car"))
    distinct_pairs = deduplicate_stream(user_car_pairs, user_car_pairs.columns)
    profiles = aggregate_by_keys(
        union_all([enriched_rides, distinct_pairs]),
        ["user_id"],
        **user_aggregates(count("new_car")),
    )
    return _upsert_streaming_aggregate(
        feed, profiles, ("user_id",), Outputs(spark, out_dir), "user_profiles"
    )
