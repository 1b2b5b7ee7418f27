"""Incremental refresh of a per-car ride summary from batches of rides."""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    isnull,
    lit,
    to_date,
    try_divide,
)
from pyspark.sql.types import StructType

from tabwright.concurrency import map_concurrently
from tabwright.features.cars import CAR_KEY
from tabwright.functions.aggregates import total
from tabwright.operators.groups import aggregate_by_keys, group_nunique
from tabwright.operators.joins import fits_broadcast, join_all, join_lookup
from tabwright.operators.quantiles import Quantile
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.outputs import Outputs
from tabwright.sources.tables import read_table
from tabwright.sources.versions import VersionedFolder
from tabwright.storage import checkpoint, new_scratch_path

_RIDE_COLUMNS = [
    "car_id",
    "user_id",
    "rating",
    "speed_max",
    "distance",
    "deviation_normal",
    "loaded_at",
]
_SUMMARY_SCHEMA = (
    "car_id bigint, ride_count bigint, mean_rating double, rating_min double, speed_max double, "
    "deviation_normal_median double, distance_sum double, user_uniq bigint, last_loaded_at timestamp_ntz"
)
_HISTORY_SCHEMAS = {
    "totals": (
        "car_id bigint, ride_count bigint, rating_count bigint, rating_sum double, distance_sum double, "
        "rating_min double, speed_max double, last_loaded_at timestamp_ntz"
    ),
    "users": "car_id bigint, user_id bigint",
    "deviations": "car_id bigint, deviation_normal double",
}


class CarSummaryStore:
    """A persisted per-car ride summary, updated one batch at a time.

    Stores intermediate state for each batch: partial aggregates per car, distinct (car, user) pairs, and all
    deviation values, which the exact median requires. The state uses the same car buckets as the summary, so a
    batch reads and writes only the buckets that contain its cars.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._summary = KeyedTable(
            spark, f"{folder}/cars", CAR_KEY, StructType.fromDDL(_SUMMARY_SCHEMA)
        )
        self._buckets = self._summary.buckets
        self._history = VersionedFolder(spark, f"{folder}/history")

    def applied(self) -> dict[str, int]:
        """Return the row count of each applied batch, keyed by batch ID."""
        parsed_labels = (label.rpartition(".") for label in self._summary.labels())
        return {batch_id: int(row_count) for batch_id, _, row_count in parsed_labels}

    def apply(self, batch_id: str, rides: DataFrame) -> None:
        """Upsert the summaries of a batch's cars. A previously applied batch is replaced if its row count differs.

        The upsert commits the data and batch label atomically, so an interruption cannot lose or duplicate a batch.
        """
        applied_counts = self.applied()
        row_count = rides.count()
        if applied_counts.get(batch_id) == row_count:
            return
        self._history.commit(
            partial(self._write_history, rides.dropna(subset=CAR_KEY)),
            f"{batch_id}.{row_count}",
        )

        affected_batches = {
            (batch_id, row_count),
            (batch_id, applied_counts.get(batch_id, row_count)),
        }
        cars = checkpoint(
            self._read_history("totals", affected_batches).select(*CAR_KEY).distinct()
        )
        buckets = self._buckets.touched_by(cars)
        can_broadcast = fits_broadcast(cars)
        updated_counts = applied_counts | {batch_id: row_count}
        history = [
            self._read_history(table_name, updated_counts.items(), buckets)
            for table_name in _HISTORY_SCHEMAS
        ]
        summary = _summarise(
            cars,
            *(
                join_lookup(df, cars, CAR_KEY, "left_semi", can_broadcast)
                for df in history
            ),
        )
        self._summary.upsert(
            summary, f"{batch_id}.{row_count}", remove=isnull("ride_count")
        )

    def read(self) -> DataFrame:
        """Return one row per car, equivalent to a full recompute over all applied batches."""
        return self._summary.read()

    def _write_history(self, rides: DataFrame, path: str) -> None:
        totals = aggregate_by_keys(
            rides,
            CAR_KEY,
            ride_count=count("*"),
            rating_count=count("rating"),
            rating_sum=total("rating"),
            distance_sum=total("distance"),
            rating_min=F.min("rating"),
            speed_max=F.max("speed_max"),
            last_loaded_at=F.max("loaded_at"),
        )
        tables = {
            "totals": totals,
            "users": rides.select(*CAR_KEY, "user_id").distinct(),
            "deviations": rides.select(*CAR_KEY, "deviation_normal").dropna(),
        }
        map_concurrently(
            self.spark,
            lambda name: self._buckets.write(tables[name], f"{path}/{name}"),
            tables,
        )

    def _read_history(
        self,
        table_name: str,
        batches: Iterable[tuple[str, int]],
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read one history table for the given batches, ignoring data left by interrupted attempts."""
        latest_paths = {
            version.label: version.path
            for version in sorted(self._history.newest_first())
        }
        batch_folders = (
            self._buckets.folders(
                f"{latest_paths[f'{batch_id}.{row_count}']}/{table_name}"
            )
            for batch_id, row_count in batches
        )
        paths = (
            folder
            for folders in batch_folders
            for bucket, folder in folders.items()
            if buckets is None or bucket in buckets
        )
        return self._buckets.read(
            paths, StructType.fromDDL(_HISTORY_SCHEMAS[table_name])
        )


def _summarise(
    cars: DataFrame, totals: DataFrame, users: DataFrame, deviations: DataFrame
) -> DataFrame:
    merged_totals = aggregate_by_keys(
        totals,
        CAR_KEY,
        ride_count=F.sum("ride_count"),
        mean_rating=try_divide(F.sum("rating_sum"), F.sum("rating_count")),
        rating_min=F.min("rating_min"),
        speed_max=F.max("speed_max"),
        distance_sum=F.sum("distance_sum"),
        last_loaded_at=F.max("last_loaded_at"),
    )
    group_sizes = merged_totals.select(*CAR_KEY, col("ride_count").alias("row_count"))
    medians = aggregate_by_keys(
        deviations,
        CAR_KEY,
        group_sizes,
        deviation_normal_median=Quantile("deviation_normal", 0.5),
    )
    return join_all(
        [
            cars,
            merged_totals,
            medians,
            group_nunique(users, CAR_KEY, "user_id", "user_uniq"),
        ],
        "car_id",
    )


def car_summary_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh and return the per-car summary, applying one batch per calendar month of ``loaded_at``, oldest first.

    A rerun on the same ``out_dir`` reprocesses only months whose row count changed, so late-arriving rides are
    included regardless of load time. Each month present in the input must contain all of its rows to date.
    """
    store = CarSummaryStore(spark, Outputs(spark, out_dir).folder)
    month = coalesce(date_format(to_date("loaded_at"), "yyyy-MM"), lit("undated"))
    rides = read_table(spark, data_dir, "rides_info").select(
        *_RIDE_COLUMNS, month.alias("month")
    )
    applied_counts = store.applied()
    pending_months = sorted(
        batch_id
        for batch_id, row_count in rides.groupBy("month").count().collect()
        if applied_counts.get(batch_id) != row_count
    )
    if pending_months:
        staging_path = new_scratch_path(spark, "deliveries")
        rides.filter(col("month").isin(pending_months)).write.partitionBy(
            "month"
        ).parquet(staging_path)
        for batch_id in pending_months:
            store.apply(
                batch_id,
                spark.read.schema(rides.drop("month").schema).parquet(
                    f"{staging_path}/month={batch_id}"
                ),
            )
    return store.read()
