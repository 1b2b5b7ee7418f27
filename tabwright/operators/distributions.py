"""Distribution statistics for histograms, box plots, density curves and pair plots."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
    when,
    zip_with,
)

from tabwright.functions.base import (
    all_not_null,
    constant_array,
    number,
    double_array,
    string_array,
)
from tabwright.functions.scalar import bin_index
from tabwright.operators.columns import numeric_columns
from tabwright.operators.groups import aggregate_by_keys
from tabwright.operators.joins import join_lookup
from tabwright.operators.profiling import (
    QUARTILES,
    approx_quartiles,
    column_statistics,
    exact_quartiles,
    add_empty_column_stats,
)
from tabwright.operators.reshape import unpivot_categorical, unpivot_numeric
from tabwright.storage import checkpoint

WHISKER_IQR_MULTIPLIER = 1.5
# Values within this tolerance of an IQR fence are inliers, so rounding error cannot create outliers.
FENCE_TOLERANCE = 1e-9

# In bandwidths: the kernel cutoff beyond a value's nearest grid point, and the distance at which it underflows.
_KERNEL_CUTOFF = 7.0
_KERNEL_UNDERFLOW = 39.0


def _join_column_stats(
    df: DataFrame,
    columns: Sequence[str],
    statistics: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the columns, drop NULL values and broadcast join ``statistics``, which has one row per column."""
    return (
        unpivot_numeric(df, columns, keep)
        .filter(isnotnull("value"))
        .join(broadcast(statistics), "column_name")
    )


def _column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return column_statistics(df, columns, lo=F.min("value"), hi=F.max("value"))


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 10, by: str | None = None
) -> DataFrame:
    """Compute ``value_count`` per equal-width ``bin`` between each column's ``lo`` and ``hi``, including empty bins.

    With ``by``, each non-null group gets a full set of bins with shared edges. Without it, a constant
    column has only bin 0.
    """
    group_keys = [] if by is None else [by]
    series_keys = ["column_name", *group_keys, "lo", "hi"]
    valid_df = df.filter(all_not_null(group_keys))
    counts = (
        _join_column_stats(
            valid_df, columns, _column_ranges(valid_df, columns), group_keys
        )
        .groupBy(*series_keys, bin_index("value", "lo", "hi", bins).alias("bin"))
        .count()
        .groupBy(*series_keys)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )
    last_bin = (
        lit(bins - 1)
        if group_keys
        else when(col("hi") > col("lo"), bins - 1).otherwise(0)
    )
    all_bins = counts.withColumn(
        "bin", explode(sequence(lit(0), last_bin.cast("long")))
    )
    value_count = coalesce(try_element_at("counts", "bin"), lit(0))
    return all_bins.select(
        "column_name", *group_keys, "bin", "lo", "hi", value_count.alias("value_count")
    )


def _aggregate_box_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute whiskers and outlier counts from rows already joined to their group's quartiles."""
    value = col("value")
    margin = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = value.between(
        col("q1") - margin - FENCE_TOLERANCE, col("q3") + margin + FENCE_TOLERANCE
    )
    return aggregate_by_keys(
        df,
        keys,
        value_count=count("*"),
        **{name: F.min(name) for name in QUARTILES},
        whisker_low=F.min(when(is_inlier, value)),
        whisker_high=F.max(when(is_inlier, value)),
        outlier_count=count_if(~is_inlier),
    )


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers (the most extreme values within the 1.5 IQR fences) and outlier counts."""
    quartiles = column_statistics(df, columns, **exact_quartiles("value"))
    return _aggregate_box_stats(
        _join_column_stats(df, columns, quartiles), ["column_name"]
    )


def approx_outliers(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles and the exact count of values outside their fences. Always takes two passes."""
    quartiles = column_statistics(df, columns, **approx_quartiles("value", rank_error))
    stats = _aggregate_box_stats(
        _join_column_stats(df, columns, quartiles), ["column_name"]
    ).drop("whisker_low", "whisker_high")
    return add_empty_column_stats(stats, columns, ["value_count", "outlier_count"])


def box_stats_by_category(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute ``box_stats`` of the target for every non-null ``level`` of each column."""
    keys = ["column_name", "level"]
    long_df = unpivot_categorical(
        df.filter(number(target).isNotNull()), columns, [number(target).alias("value")]
    )
    quartiles = checkpoint(aggregate_by_keys(long_df, keys, **exact_quartiles("value")))
    return _aggregate_box_stats(join_lookup(long_df, quartiles, keys, "inner"), keys)


def density(df: DataFrame, columns: Sequence[str], points: int = 1000) -> DataFrame:
    """Estimate Gaussian kernel ``density`` (Scott's bandwidth) at evenly spaced ``x`` over twice each column's range.

    Values are pre-aggregated into narrow bins that contribute only to nearby grid points, so the cost after
    the scan is nearly independent of row count. A bin width of ``1 / (8 z)`` bandwidths changes the kernel
    ``z`` bandwidths away by under 0.2%, so this accuracy holds even if every grid point lies in a far tail.
    Columns with fewer than two distinct values are omitted.
    """
    value_range = F.max("value") - F.min("value")
    grids = column_statistics(
        df,
        columns,
        rows=count("*"),
        start=F.min("value") - value_range / 2,
        step=2 * value_range / (points - 1),
        bandwidth=stddev_samp("value") * F.pow(count("*"), -0.2),
    )
    start = col("start")
    step = col("step")
    bandwidth = col("bandwidth")
    kernel_radius = least(step / bandwidth / 2 + _KERNEL_CUTOFF, lit(_KERNEL_UNDERFLOW))
    grids = checkpoint(grids.filter((step > 0) & (bandwidth > 0)))

    bin_id = floor((col("value") - start) / bandwidth * 8 * kernel_radius)
    binned_df = (
        _join_column_stats(df, columns, grids)
        .groupBy("column_name", bin_id)
        .agg(count("*").alias("weight"), avg(col("value") - start).alias("centre"))
    )
    first_point = greatest(
        floor((col("centre") - kernel_radius * bandwidth) / step), lit(0)
    )
    last_point = least(
        ceil((col("centre") + kernel_radius * bandwidth) / step), lit(points - 1)
    )
    distance = (col("point") * step - col("centre")) / bandwidth
    kernel_sums = (
        binned_df.join(broadcast(grids), "column_name")
        .withColumn("point", explode(sequence(first_point, last_point)))
        .groupBy("column_name", "point")
        .agg(F.sum(col("weight") * exp(-distance * distance / 2)).alias("mass"))
    )

    grid_points = grids.withColumn(
        "point", explode(sequence(lit(0), lit(points - 1).cast("long")))
    )
    density_estimate = coalesce("mass", lit(0.0)) / (
        col("rows") * bandwidth * math.sqrt(math.tau)
    )
    return grid_points.join(kernel_sums, ["column_name", "point"], "left").select(
        "column_name",
        "point",
        (start + col("point") * step).alias("x"),
        density_estimate.alias("density"),
    )


def _bin_array(df: DataFrame, columns: Sequence[str], bins: int) -> Column:
    """Build an array of equal-width bin indices over each column's full range. Collects one row per column."""
    ranges = {
        name: [low, high] for name, low, high in _column_ranges(df, columns).collect()
    }
    bounds = constant_array([ranges.get(name) for name in columns], "array<double>")
    return zip_with(
        double_array(columns),
        bounds,
        lambda value, limits: bin_index(value, limits[0], limits[1], bins),
    )


def pair_counts(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    bins: int = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a contingency table for each column pair: ``row_count`` by ``level_a``, ``level_b`` and ``by``.

    Levels are strings: the equal-width bin index for numeric columns, otherwise the value itself. Each pair excludes
    empty cells and rows with a NULL in either column or in ``by``. Counts are partially aggregated before the shuffle.
    """
    pair_cols = list(dict.fromkeys(name for pair in pairs for name in pair))
    numeric_cols = [name for name in numeric_columns(df) if name in pair_cols]
    categorical_cols = [name for name in pair_cols if name not in numeric_cols]
    levels = concat(
        _bin_array(df, numeric_cols, bins).cast("array<string>"),
        string_array(categorical_cols),
    )
    index_by_column = {
        name: index for index, name in enumerate(numeric_cols + categorical_cols)
    }
    pair_specs = constant_array(
        [
            {
                "column_a": a,
                "column_b": b,
                "a": index_by_column[a],
                "b": index_by_column[b],
            }
            for a, b in pairs
        ],
        "struct<column_a: string, column_b: string, a: int, b: int>",
    )
    level_pairs = (
        df.select(*by, levels.alias("_levels"))
        .select("*", posexplode(pair_specs).alias("_pair", "_sides"))
        .select(
            *by,
            "_pair",
            *(get("_levels", f"_sides.{side}").alias(f"level_{side}") for side in "ab"),
        )
    )
    counts = aggregate_by_keys(
        level_pairs, ["_pair", "level_a", "level_b", *by], row_count=count("*")
    )
    names = [
        pair_specs[col("_pair")][side].alias(side) for side in ("column_a", "column_b")
    ]
    return counts.select(*names, "level_a", "level_b", *by, "row_count")


def pair_density(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    bins: int = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a 2D histogram for each pair of numeric columns: ``row_count`` by ``bin_a``, ``bin_b`` and ``by``."""
    bin_cols = [col(f"level_{side}").cast("long").alias(f"bin_{side}") for side in "ab"]
    return pair_counts(df, pairs, bins, by).select(
        "column_a", "column_b", *bin_cols, *by, "row_count"
    )
