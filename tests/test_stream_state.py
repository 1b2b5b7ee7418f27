"""Tests for streaming state store provider selection."""

from datetime import date
from pathlib import Path

import pytest

from tabwright.sources.tables import RIDE_RECORD_SCHEMA
from tabwright.streaming.feed import Feed
from tabwright.streaming.rides import maintain_daily_means

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.mark.parametrize(
    ("chosen", "used"),
    [
        (None, "RocksDBStateStoreProvider"),
        (HDFS_STATE_STORE_PROVIDER, HDFS_STATE_STORE_PROVIDER),
    ],
)
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, records, configure, outputs, tmp_path, chosen, used
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            STATE_STORE_PROVIDER_KEY: HDFS_STATE_STORE_PROVIDER,
        }
    )
    if chosen is None:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)
    feed = Feed(str(tmp_path / "landing"))
    records(
        RIDE_RECORD_SCHEMA, [{"ride_id": 1, "car_id": 7, "ride_date": date(2024, 1, 1)}]
    ).write.parquet(feed.folder)
    assert maintain_daily_means(spark, feed, outputs.folder).count() == 1
    assert used in Path(outputs.path("progress"), "offsets", "0").read_text()
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) == chosen
