"""Exact interpolated quantiles for groups of any size.

Group sizes are computed first. Groups within the session's row limit are sorted in memory. Oversized groups
are never collected. Instead, their values are counted in narrow histogram buckets, cumulative counts locate
the buckets containing the target ranks, and only those are subdivided until each has one distinct value.
This usually takes two passes, and only bucket counts are shuffled.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    log,
    posexplode,
    signum,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tabwright.functions.base import alias_columns, constant_array, double_array
from tabwright.operators.joins import join_lookup
from tabwright.session import get_max_group_rows
from tabwright.storage import checkpoint

# The initial buckets are log-scaled, so they handle heavy tails and do not need the value range in advance.
_CELLS_PER_LOG_UNIT = 256
_CELLS_PER_REFINEMENT = 65_536


@dataclass(frozen=True)
class Quantile:
    """An exact quantile: the interpolated value at 0-based position ``fraction * (n - 1)`` of the sorted column.

    With ``skip_nulls=False``, the result is NULL for any group that contains a null value.
    """

    column: str
    fraction: float
    skip_nulls: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1:
            raise ValueError(
                f"A quantile's fraction must lie between 0 and 1, got {self.fraction}."
            )


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    quantiles: Mapping[str, Quantile],
    sizes_df: DataFrame | None = None,
) -> DataFrame:
    """Group by the non-null ``keys`` and compute the named quantiles alongside regular aggregates.

    To skip the counting pass, provide ``sizes_df`` with the keys and an upper bound on each group's ``row_count``.
    """
    has_oversized, has_small, oversized_keys_df = _find_oversized_groups(
        df, keys, sizes_df
    )
    if has_oversized and not keys:
        return aggregate_with_quantiles(
            df.withColumn("_all", lit(0)), ["_all"], aggregates, quantiles
        ).drop("_all")

    oversized_df, should_collect = df, lit(True)
    if has_oversized and has_small:
        df = join_lookup(
            df, oversized_keys_df.withColumn("_oversized", lit(True)), keys, "left"
        )
        # Checkpoint the few oversized groups so the multi-pass search does not rescan the full table.
        columns = dict.fromkeys(
            [*keys, *(quantile.column for quantile in quantiles.values())]
        )
        oversized_df = checkpoint(df.filter("_oversized").select(*columns))
        should_collect = isnull("_oversized")

    agg_exprs = dict(aggregates)
    for quantile in quantiles.values():
        value = col(quantile.column).cast("double")
        if has_small or not has_oversized:
            agg_exprs[f"_sorted_{quantile.column}"] = sort_array(
                collect_list(when(should_collect, value))
            )
        if not quantile.skip_nulls:
            agg_exprs[f"_complete_{quantile.column}"] = count(value) == count("*")
    grouped_df = (
        df.groupBy(*keys).agg(*alias_columns(agg_exprs))
        if agg_exprs
        else oversized_keys_df
    )
    if has_oversized:
        grouped_df = grouped_df.join(
            _search(oversized_df, keys, quantiles.values()), list(keys), "left"
        )

    def build_quantile_expr(index: int, quantile: Quantile) -> Column:
        value = quantile_of_sorted(col(f"_sorted_{quantile.column}"), quantile.fraction)
        if has_oversized:
            value = (
                coalesce(col("_found")[index], value)
                if has_small
                else col("_found")[index]
            )
        return (
            value
            if quantile.skip_nulls
            else when(col(f"_complete_{quantile.column}"), value)
        )

    results = {
        name: build_quantile_expr(index, quantile)
        for index, (name, quantile) in enumerate(quantiles.items())
    }
    return grouped_df.select(*keys, *aggregates, *alias_columns(results))


def quantile_of_sorted(values: Column, fraction: float) -> Column:
    """Return the interpolated quantile of a sorted array of doubles, or NULL if the array is empty."""
    position = float(fraction) * (size(values) - 1)
    return _interpolate(
        get(values, floor(position)), get(values, ceil(position)), position
    )


def _find_oversized_groups(
    df: DataFrame, keys: Sequence[str], sizes_df: DataFrame | None
) -> tuple[bool, bool, DataFrame]:
    """Return whether any group exceeds the row limit, whether any is within it, and the oversized groups' keys."""
    max_rows = get_max_group_rows(df.sparkSession)
    if sizes_df is None:
        flags_df = df.groupBy(*keys).agg((count("*") > max_rows).alias("_large"))
    else:
        flags_df = sizes_df.withColumn("_large", col("row_count") > max_rows)
    # Groups within the limit deduplicate to a single NULL key, which keeps the checkpoint small.
    keys_df = checkpoint(
        flags_df.select(
            when(col("_large"), struct(*keys, "_large")).alias("key")
        ).distinct()
    )
    has_oversized, has_small = keys_df.agg(
        count("key") > 0, count_if(isnull("key")) > 0
    ).first()
    return (
        has_oversized,
        has_small,
        keys_df.select("key.*").filter("_large").drop("_large"),
    )


def _fractions_by_column(quantiles: Collection[Quantile]) -> dict[str, list[float]]:
    """Group the requested quantile fractions by column."""
    column_fractions = {}
    for quantile in quantiles:
        column_fractions.setdefault(quantile.column, []).append(
            float(quantile.fraction)
        )
    return column_fractions


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position % 1)
    )


def _search(
    df: DataFrame, keys: Sequence[str], quantiles: Collection[Quantile]
) -> DataFrame:
    """Compute quantiles by histogram refinement, returning one row per group with the results in array ``_found``."""
    column_fractions = _fractions_by_column(quantiles)
    values_df = df.select(
        *keys, posexplode(double_array(column_fractions)).alias("_column", "_value")
    )
    fractions = constant_array(list(column_fractions.values()), "array<double>")[
        col("_column")
    ]
    buckets_df = _cells_at_ranks(
        values_df.filter(isnotnull("_value")), [*keys, "_column"], fractions
    )

    def build_quantile_expr(quantile: Quantile) -> Column:
        matches_column = col("_column") == list(column_fractions).index(quantile.column)
        position = when(matches_column, float(quantile.fraction) * (col("_total") - 1))
        lower, upper = (
            F.min(when(_contains_rank(rank), col("_low")))
            for rank in (floor(position), ceil(position))
        )
        return _interpolate(lower, upper, F.min(position))

    return buckets_df.groupBy(*keys).agg(
        array(*map(build_quantile_expr, quantiles)).alias("_found")
    )


def _cells_at_ranks(df: DataFrame, keys: Sequence[str], fractions: Column) -> DataFrame:
    """Return the single-valued buckets containing the floor and ceiling rank of each quantile in each group.

    A bucket has ``_rows`` values from ``_low`` to ``_high``. Of the group's ``_total`` values, ``_before`` are smaller.
    """
    value = col("_value")
    low = col("_low")
    high = col("_high")
    positions = transform(fractions, lambda fraction: fraction * (col("_total") - 1))
    has_target_rank = exists(
        positions, lambda pos: _contains_rank(floor(pos)) | _contains_rank(ceil(pos))
    )
    is_small = col("_rows") <= get_max_group_rows(df.sparkSession)
    sub_bucket = when(is_small, value).otherwise(
        floor((value - low) / (high - low) * _CELLS_PER_REFINEMENT)
    )

    buckets_df = _count_cells(
        df, keys, signum(value), floor(log(F.abs(value)) * _CELLS_PER_LOG_UNIT)
    )
    buckets_df = buckets_df.withColumn(
        "_total", F.sum("_rows").over(Window.partitionBy(*keys))
    )
    buckets_df = checkpoint(
        buckets_df.withColumnRenamed("_earlier", "_before").filter(has_target_rank)
    )
    while not buckets_df.filter(low < high).isEmpty():
        candidates_df = join_lookup(
            df, buckets_df.filter(low < high), keys, "inner"
        ).filter(value.between(low, high))
        refined_df = _count_cells(
            candidates_df, [*keys, "_total", "_before"], sub_bucket
        )
        refined_df = refined_df.withColumn(
            "_before", col("_before") + col("_earlier")
        ).drop("_earlier")
        buckets_df = checkpoint(
            buckets_df.filter(low == high).unionByName(
                refined_df.filter(has_target_rank)
            )
        )
    return buckets_df


def _count_cells(
    df: DataFrame, parent_keys: Sequence[str], *bucket_exprs: Column
) -> DataFrame:
    """Compute each bucket's size, range and ``_earlier``, the row count of preceding buckets with the same parent."""
    aggs = {"_rows": count("*"), "_low": F.min("_value"), "_high": F.max("_value")}
    offset = F.sum("_rows").over(
        Window.partitionBy(*parent_keys).orderBy("_low")
    ) - col("_rows")
    return (
        df.groupBy(*parent_keys, *bucket_exprs)
        .agg(*alias_columns(aggs))
        .select(*parent_keys, *aggs, offset.alias("_earlier"))
    )


def _contains_rank(rank: Column) -> Column:
    """Check whether a bucket contains the given 0-based rank of its group."""
    return (rank >= col("_before")) & (rank < col("_before") + col("_rows"))
