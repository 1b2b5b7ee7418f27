"""Window operators that depend on row order within a group.

``with_series_positions``, ``with_diff`` and ``with_steps`` sort each group in a single task. Use them for time series
with one row per period, where the date range bounds the group size. The others are safe on raw logs with hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lag,
    spark_partition_id,
    struct,
    when,
)

from tabwright.functions.base import ColumnLike
from tabwright.functions.series import FROM_END, FROM_START, peak_flag_name
from tabwright.operators.rows import sort_order, repartition_by_range
from tabwright.storage import checkpoint


def ordered_window(keys: Sequence[str], order_by: Sequence[ColumnLike]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``order_by``, with nulls last."""
    return Window.partitionBy(*keys).orderBy(*sort_order(order_by))


def with_series_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Add each row's 0-based offset from the start and from the end of its series."""
    window = ordered_window(keys, order_by)
    series_length = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    row_number = F.row_number().over(window).cast("long")
    return df.withColumns(
        {FROM_START: row_number - 1, FROM_END: series_length - row_number}
    )


def with_diff(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    column: str,
    output_column: str,
    periods: int = 1,
) -> DataFrame:
    """Add the difference from the value ``periods`` rows earlier in the series, or NULL if either value is null."""
    return df.withColumn(
        output_column,
        col(column) - lag(column, periods).over(ordered_window(keys, order_by)),
    )


def with_steps(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    column: str,
    output_column: str,
) -> DataFrame:
    """Add the difference from the previous row and flag its maximum in each series, for use by the jump aggregates."""
    is_max_diff = col(output_column) == F.max(output_column).over(
        Window.partitionBy(*keys)
    )
    return with_diff(df, keys, order_by, column, output_column).withColumn(
        peak_flag_name(output_column), is_max_diff
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], rows: int = 1
) -> DataFrame:
    """Return the first ``rows`` rows of each group.

    Spark also applies limits of up to 1,000 rows before the shuffle, so a hot key shuffles at most ``rows``
    rows from each input partition.
    """
    ranked_df = df.withColumn(
        "_number", F.row_number().over(ordered_window(keys, order_by))
    )
    return ranked_df.filter(col("_number") <= rows).drop("_number")


def with_ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    output_column: str,
) -> DataFrame:
    """Add a 0-based row number within each group, for groups of any size. NULL is treated as a distinct key.

    Rows are range-partitioned by (keys, order) and numbered within each partition. Only the first group in a
    partition can continue from earlier partitions, so the offsets table has at most one row per partition.
    """
    partitioned_df = repartition_by_range(df, sort_order([*keys, *order_by]))
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_range", spark_partition_id())
    )

    group_key = struct(*keys)
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_range", group_key.alias("_group"))
        .count()
        .select(
            "_range", "_group", F.sum("count").over(preceding_window).alias("_offset")
        )
        .filter(isnotnull("_offset"))
    )
    offset = when(group_key == col("_group"), col("_offset")).otherwise(0)
    local_index = F.row_number().over(ordered_window(["_range", *keys], order_by)) - 1
    return partitioned_df.join(broadcast(offsets_df), "_range", "left").select(
        *df.columns, (offset + local_index).alias(output_column)
    )
