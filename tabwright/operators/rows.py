"""Operators for creating, filtering, sorting and unioning rows."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tabwright.functions.base import ColumnLike, quoted
from tabwright.functions.scalar import null_as_false


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows (e.g. one per feature or fold) without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def filter_rows(df: DataFrame, condition: Column, negate: bool = False) -> DataFrame:
    """Return rows where ``condition`` is true or, with ``negate``, rows where it is false or NULL."""
    return df.filter(~null_as_false(condition) if negate else condition)


def filter_in(df: DataFrame, column: str, values: Collection) -> DataFrame:
    """Return rows where ``column`` is one of ``values``."""
    return df.filter(col(column).isin(list(values)))


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all columns)."""
    # Per-column predicates are pushed down to the scan and, unlike ``dropna``, are fast to plan on wide tables.
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns or df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with NULL."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str = "source") -> DataFrame:
    """Union DataFrames with ``union_all``, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def sort_order(order_by: Sequence[ColumnLike], ascending: bool = True) -> list[Column]:
    """Build sort expressions. Column names sort nulls last in either direction; expressions are left unchanged."""
    direction = asc_nulls_last if ascending else desc_nulls_last
    return [direction(key) if isinstance(key, str) else key for key in order_by]


def sort_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], ascending: bool = True
) -> DataFrame:
    """Sort rows by ``order_by``, with nulls last."""
    return df.orderBy(*sort_order(order_by, ascending))


def top_k(
    df: DataFrame, order_by: Sequence[ColumnLike], k: int, ascending: bool = True
) -> DataFrame:
    """Return the first ``k`` rows in sort order with a 1-based ``rank``. Each task emits only its local top ``k``."""
    rank = row_number().over(Window.orderBy(*sort_order(order_by, ascending)))
    return (
        sort_rows(df, order_by, ascending)
        .limit(k)
        .withColumn("rank", rank.cast("long"))
    )


def get_best_row(
    df: DataFrame, score: ColumnLike, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest score, using ``tiebreakers`` to order equal scores."""
    return sort_rows(df, [score, *tiebreakers]).limit(1)


def mark_best(scores_df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Flag the first row in sort order as ``is_best``. Runs in a single task, so use it only on small score tables."""
    return scores_df.withColumn(
        "is_best", row_number().over(Window.orderBy(*sort_order(order_by))) == 1
    )


def repartition_by_range(
    df: DataFrame, sort_keys: Sequence[Column], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows by ``sort_keys`` into similarly sized partitions.

    The input partition id is appended as the last range key, so even a heavily skewed sort key is split.
    """
    partition_args = [] if num_partitions is None else [num_partitions]
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.repartitionByRange(*partition_args, *sort_keys, "_origin").drop(
        "_origin"
    )
