"""Test helpers for comparing Spark results with DuckDB and pandas."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabwright.sources.outputs import Outputs
from tabwright.sources.tables import SCHEMAS


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def read_pandas(data_dir: str | Path, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring order, with a float tolerance of 1e-9."""
    actual_table = actual.toArrow()
    assert {field.name: field.type for field in actual_table.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual_table.num_rows == expected.num_rows
    columns = sorted(
        actual_table.column_names,
        key=lambda name: pa.types.is_floating(actual_table.schema.field(name).type),
    )
    for left, right in zip(
        _ordered_rows(actual_table, columns), _ordered_rows(expected, columns)
    ):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, left, right)
            if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in {dict(zip(columns, right))}"


def _ordered_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    return sorted(zip(*(table[name].to_pylist() for name in columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def physical_plan(df: DataFrame) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def read_report(outputs: Outputs, name: str) -> pd.DataFrame:
    """Read the current version of a CSV output with pandas, as an external consumer would."""
    report_dir = Path(outputs.path(name))
    parts = map(
        pd.read_csv,
        sorted(
            report_dir.glob(f"{(report_dir / 'CURRENT').read_text().strip()}/*.csv")
        ),
    )
    return pd.concat([part for part in parts if not part.empty], ignore_index=True)


def assert_near_quantile(
    estimate: float, values: pd.Series, quantile: float, rank_error: float
) -> None:
    sorted_values = values.dropna().sort_values().to_numpy()
    if not len(sorted_values):
        assert math.isnan(estimate)
        return
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_error) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_survives_lost_shuffles(df: DataFrame) -> None:
    """Assert that rows are unchanged after half of the shuffle map outputs are lost and recomputed."""
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    existing_shuffles = live_shuffles(df.sparkSession)
    expected = collect_sorted_rows(df)
    new_shuffles = {
        shuffle_id: num_tasks
        for shuffle_id, num_tasks in live_shuffles(df.sparkSession).items()
        if shuffle_id not in existing_shuffles
    }
    assert new_shuffles
    for shuffle_id, num_tasks in new_shuffles.items():
        for map_index in range(0, num_tasks, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
        assert tracker.getNumAvailableOutputs(shuffle_id) < num_tasks
    assert collect_sorted_rows(df) == expected


def live_shuffles(spark: SparkSession) -> dict[int, int]:
    """Return the number of map tasks in each registered shuffle, keyed by shuffle ID."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    task_counts = {}
    entries = tracker.shuffleStatuses().iterator()
    while entries.hasNext():
        entry = entries.next()
        task_counts[entry._1()] = len(entry._2().mapStatuses())
    return task_counts
