"""Recommended Spark session configuration, and the broadcast and group size limits used by the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tabwright.broadcastBytes"
GROUP_ROWS = "spark.tabwright.groupRows"

STATE_SETTINGS = {
    # Streaming state grows with the number of keys, so it is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **STATE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile larger methods, so wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Every stage allocates a full block to broadcast its small task binary, and boosting runs thousands of stages.
    "spark.broadcast.blockSize": "512k",
    # Recording a Python call site for every expression dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tabwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast rather than shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task; larger groups are split across tasks."""
    return int(spark.conf.get(GROUP_ROWS, "250000"))
