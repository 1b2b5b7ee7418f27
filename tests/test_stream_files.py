"""Tests for the files written per micro-batch and the shuffle cost of reading them back."""

from datetime import date
from pathlib import Path

from pyspark.sql.functions import isnull

from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.tables import RIDE_RECORD_SCHEMA
from tabwright.streaming.feed import Feed
from tabwright.streaming.rides import maintain_deviation_alerts
from tests.support import collect_sorted_rows


def test_micro_batch_writes_one_file_per_bucket(
    spark, records, configure, outputs, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "3"})
    feed = Feed(str(tmp_path / "landing"))
    rides = [
        {
            "car_id": car_id,
            "ride_date": date(2024, 1, day),
            "deviation_normal": 6.0 * day,
        }
        for car_id in range(50)
        for day in (1, 2)
    ]
    records(RIDE_RECORD_SCHEMA, rides).write.parquet(feed.folder)
    assert maintain_deviation_alerts(spark, feed, outputs.folder).count() == 50
    assert [
        len(list(bucket.glob("*.parquet")))
        for bucket in Path(outputs.folder).rglob("_bucket=*")
    ] == [1] * 6


def test_deduplication_and_aggregation_share_one_shuffle(
    spark, table, configure, tmp_path, capsys
):
    configure({"spark.sql.shuffle.partitions": "2"})
    schema = "car bigint, day bigint, value bigint"
    initial_df = table(schema, [(1, 1, 10), (1, 2, 20), (1, 3, 30), (2, 1, 5)])
    daily_table = KeyedTable(
        spark,
        str(tmp_path / "days"),
        ["car", "day"],
        initial_df.schema,
        bucket_by=["car"],
    )
    daily_table.upsert(initial_df, "first")
    daily_table.upsert(
        table(schema, [(1, 2, 200), (1, 3, None), (3, 1, 7)]),
        "second",
        remove=isnull("value"),
    )
    totals_df = daily_table.read(grouped_by=["car"]).groupBy("car").sum("value")
    totals_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted_rows(totals_df) == [(1, 210), (2, 5), (3, 7)]
