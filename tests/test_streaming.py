"""Tests for streaming restarts: run each job, add input files, then rerun it with the same output directory."""

import math
from datetime import date
from pathlib import Path

import pytest

from tabwright.models.model import BoostingParams
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.tables import (
    CAR_RECORD_SCHEMA,
    RIDE_RECORD_SCHEMA,
    SCHEMAS,
    SIGNAL_SAMPLES,
)
from tabwright.streaming.feed import Feed
from tabwright.streaming.rides import (
    maintain_daily_means,
    maintain_deviation_alerts,
    maintain_user_profiles,
)
from tabwright.streaming.scoring import label_signal_stream, score_car_stream
from tests.support import collect_sorted_rows


@pytest.fixture
def feed(tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return Feed(str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def deliver(records, feed):
    return (
        lambda *rows, schema=RIDE_RECORD_SCHEMA: records(schema, rows)
        .coalesce(1)
        .write.mode("append")
        .parquet(feed.folder)
    )


def day(day_of_month):
    return date(2024, 1, day_of_month)


def make_ride(ride_id, car_id, day_of_month, **measures):
    return {
        "ride_id": ride_id,
        "car_id": car_id,
        "ride_date": day(day_of_month),
        **measures,
    }


def test_daily_means_deduplicate_rides_and_aggregate_late_data_by_event_date(
    spark, feed, deliver, outputs
):
    deliver(
        make_ride(1, 7, 1, rating=4.0),
        make_ride(2, 7, 30, rating=math.nan),
        make_ride(3, None, 1),
    )
    maintain_daily_means(spark, feed, outputs.folder)
    deliver(make_ride(1, 7, 1, rating=4.0), make_ride(4, 7, 1, rating=8.0))
    means_df = maintain_daily_means(spark, feed, outputs.folder)
    assert collect_sorted_rows(
        means_df.select("ride_date", "ride_count", "rating_avg_1d")
    ) == [(day(1), 2, 6), (day(30), 1, None)]


def test_late_rides_insert_update_and_delete_alerts(spark, feed, deliver, outputs):
    def make_rides(*readings):
        return [
            make_ride(0, car_id, day_of_month, deviation_normal=float(value))
            for car_id, day_of_month, value in readings
        ]

    deliver(
        *make_rides(
            (1, 1, 0), (1, 3, 6), (2, 1, 0), (2, 3, 6), (3, 3, 9), (4, 1, 0), (4, 2, 5)
        )
    )
    alerts_df = maintain_deviation_alerts(spark, feed, outputs.folder)
    assert collect_sorted_rows(alerts_df) == [
        (1, day(3), 6),
        (2, day(3), 6),
        (4, day(2), 5),
    ]
    deliver(*make_rides((1, 2, 3), (2, 2, 8), (3, 1, 2)))
    alerts_df = maintain_deviation_alerts(spark, feed, outputs.folder)
    assert collect_sorted_rows(alerts_df) == [
        (2, day(2), 8),
        (3, day(3), 7),
        (4, day(2), 5),
    ]


@pytest.mark.usefixtures("cluster_limits")
def test_batch_replay_after_crash_is_idempotent(
    spark, table, feed, deliver, outputs, monkeypatch
):
    car_types_df = table(
        "car_id bigint, car_type string", [(1, "economy"), (2, "Economy")]
    )
    deliver(
        *[make_ride(1, 1, 1, user_id=5, distance=2.0)] * 30,
        make_ride(2, None, 1, user_id=5),
    )
    maintain_user_profiles(spark, feed, car_types_df, outputs.folder)
    deliver(
        make_ride(3, 1, 2, user_id=5, speed_max=101.0),
        make_ride(4, 2, 2, user_id=5, distance=33.0),
        make_ride(5, 1, 2),
    )

    original_upsert = KeyedTable.upsert

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise InterruptedError("crashed after writing")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed after writing"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        maintain_user_profiles(spark, feed, car_types_df, outputs.folder)
    profiles_df = maintain_user_profiles(spark, feed, car_types_df, outputs.folder)
    assert collect_sorted_rows(profiles_df) == [
        (5, 31, 0, 0, 0, 2, 33, 3, None, None, None, 2, 1)
    ]


def test_each_unlabelled_signal_is_labelled_once(spark, feed, deliver, outputs):
    def make_signal(signal_id, slope, label=None):
        return {"signal_id": signal_id, "label": label} | {
            name: i * slope for i, name in enumerate(SIGNAL_SAMPLES)
        }

    deliver(
        make_signal(1, 0.1), make_signal(2, 0.1, label=1), schema=SCHEMAS["signals"]
    )
    label_signal_stream(spark, feed, outputs.folder)
    deliver(make_signal(3, 0.0), {"signal_id": 4}, schema=SCHEMAS["signals"])
    assert collect_sorted_rows(label_signal_stream(spark, feed, outputs.folder)) == [
        (1, 1),
        (3, 0),
        (4, 0),
    ]
    headers = {
        file.read_text().splitlines()[0]
        for file in Path(outputs.path("labels")).glob("*.csv")
    }
    assert headers == {"signal_id,label"}


def test_resumed_scoring_uses_saved_model(spark, records, feed, deliver, outputs):
    cars = [{"model": model, "target_class": model.upper()} for model in "aab" * 20]
    train_df = records(f"{CAR_RECORD_SCHEMA}, target_class string", cars)
    params = BoostingParams(rounds=2, max_depth=1)
    input_schema = f"source string, {CAR_RECORD_SCHEMA}"
    deliver({"source": "test", "car_id": 1, "model": "a"}, schema=input_schema)
    score_car_stream(spark, feed, train_df, outputs.folder, params)
    deliver(
        {"source": "test", "car_id": 2, "model": "b", "car_rating": math.nan},
        schema=input_schema,
    )
    predictions_df = score_car_stream(
        spark, feed, train_df.limit(0), outputs.folder, params
    )
    assert collect_sorted_rows(predictions_df) == [("test", 1, "A"), ("test", 2, "B")]
