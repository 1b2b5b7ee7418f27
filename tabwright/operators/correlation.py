"""Pearson correlation over pairwise-complete rows. A constant column yields NULL instead of an error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    inline,
    sqrt,
    struct,
    try_divide,
    when,
)

from tabwright.functions.aggregates import clip_correlation, pearson
from tabwright.functions.base import constant_array, number, quoted
from tabwright.functions.scalar import round_half_even
from tabwright.kernels.comoments import SCHEMA, partition_moments
from tabwright.operators.groups import aggregate_by_keys
from tabwright.operators.profiling import add_empty_column_stats
from tabwright.operators.reshape import unpivot_numeric
from tabwright.operators.rows import drop_null_rows, top_k


def _upper_triangle(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` for the upper triangle of the matrix, including the diagonal.

    Matrix products reduce each partition to one row of moments per pair, so rows are never
    exploded into pairs and shuffle size is independent of partition size.
    """
    num_columns = len(columns)
    numeric_df = df.selectExpr(
        *(
            f"CAST({quoted(name)} AS DOUBLE) AS c{index}"
            for index, name in enumerate(columns)
        )
    )
    partial_moments = numeric_df.mapInArrow(
        lambda batches: partition_moments(batches, num_columns), SCHEMA
    )

    count = col("rows")
    # Subtract the minimum partition mean so that a constant column has exactly zero variance.
    mean_offsets = {
        f"gap_{side}": col(mean)
        - F.min(when(count > 0, col(mean))).over(Window.partitionBy("a", "b"))
        for side, mean in (("a", "mean_a"), ("b", "mean_b"))
    }

    def merge_moments(within: str, left: str, right: str):
        correction = try_divide(
            F.sum(count * col(left)) * F.sum(count * col(right)), F.sum(count)
        )
        return F.sum(within) + (F.sum(count * col(left) * col(right)) - correction)

    denominator = sqrt(
        merge_moments("squares_a", "gap_a", "gap_a")
        * merge_moments("squares_b", "gap_b", "gap_b")
    )
    correlation = clip_correlation(
        try_divide(merge_moments("products", "gap_a", "gap_b"), denominator)
    )
    names = constant_array(columns)
    return (
        partial_moments.withColumns(mean_offsets)
        .groupBy("a", "b")
        .agg(
            F.sum(count).cast("long").alias("pair_count"),
            correlation.alias("correlation"),
        )
        .select(
            names[col("a")].alias("column_a"),
            names[col("b")].alias("column_b"),
            "pair_count",
            "correlation",
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` for every ordered pair of columns, including the diagonal."""
    swapped_pair = struct(
        col("column_b").alias("column_a"), col("column_a").alias("column_b")
    )
    symmetric_pairs = array_distinct(
        array(struct("column_a", "column_b"), swapped_pair)
    )
    return _upper_triangle(df, columns).select(
        inline(symmetric_pairs), "pair_count", "correlation"
    )


def correlated_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.9
) -> DataFrame:
    """Return the unordered pairs of distinct columns whose absolute correlation is at least ``threshold``."""
    pairs = _upper_triangle(df, columns)
    return pairs.filter(
        (col("column_a") != col("column_b")) & (F.abs("correlation") >= threshold)
    )


def correlation_with(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute each column's ``pair_count`` and ``correlation`` with the target."""
    long_df = unpivot_numeric(
        df.filter(number(target).isNotNull()), columns, [number(target).alias("target")]
    )
    aggregates = {
        "pair_count": F.count("value"),
        "correlation": pearson("value", "target"),
    }
    return add_empty_column_stats(
        aggregate_by_keys(long_df, ["column_name"], **aggregates),
        columns,
        ["pair_count"],
    )


def target_correlation(
    df: DataFrame, columns: Sequence[str], target: str, digits: int = 3
) -> DataFrame:
    """Rank rounded target correlations in ascending order, excluding rows with a NULL in any column of ``df``."""
    rounded = correlation_with(drop_null_rows(df), columns, target).select(
        "column_name",
        col("pair_count").alias("row_count"),
        round_half_even("correlation", digits).alias("correlation"),
    )
    return top_k(rounded, ["correlation", "column_name"], len(columns))
