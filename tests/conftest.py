import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.operators.rows import create_small_df
from tabwright.session import BROADCAST_BYTES, GROUP_ROWS, build_session
from tabwright.sources.outputs import Outputs

pytest.register_assert_rewrite("tests.support")

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Low thresholds force small test inputs through the code paths meant for very large tables.
CLUSTER_LIMITS = {
    BROADCAST_BYTES: "0",
    GROUP_ROWS: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(data_root, data_dir) -> str:
    """Return the directory of tables with extra nulls and duplicates, falling back to ``data_dir``."""
    return str(data_root / "odd") if (data_root / "odd").is_dir() else data_dir


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    return lambda schema, rows: create_small_df(spark, rows, schema)


@pytest.fixture
def records(table) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from dictionaries, filling missing columns with NULL."""
    return lambda schema, rows: table(
        schema, [list(map(row.get, StructType.fromDDL(schema).names)) for row in rows]
    )


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "out"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def cluster_limits(configure) -> None:
    configure(
        CLUSTER_LIMITS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
