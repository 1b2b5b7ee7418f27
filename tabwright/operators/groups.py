"""Grouped aggregations. Rows with a NULL key are excluded, and NULL values are ignored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc_nulls_first,
    desc_nulls_last,
    isnotnull,
    min_by,
    sort_array,
    struct,
    when,
)

from tabwright.functions.aggregates import sample_std, total
from tabwright.functions.base import alias_columns, all_not_null
from tabwright.operators.joins import join_lookup
from tabwright.operators.quantiles import (
    Quantile,
    aggregate_with_quantiles,
    quantile_of_sorted,
)
from tabwright.operators.windows import keep_first
from tabwright.storage import checkpoint

STATISTICS = {
    "count": count,
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "sum": total,
    "std": sample_std,
    "nunique": count_distinct,
    "median": lambda column: Quantile(column, 0.5),
}


def aggregate_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    group_sizes: DataFrame | None = None,
    /,
    **named_aggs: Column | Quantile,
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates and exact quantiles in one shared shuffle.

    Quantiles require group sizes up front. Pass ``group_sizes`` (the keys with an upper bound on their
    ``row_count``) if it is cheaper to obtain than a count.
    """
    valid_df = df.filter(all_not_null(keys))
    quantiles = {
        name: statistic
        for name, statistic in named_aggs.items()
        if isinstance(statistic, Quantile)
    }
    if not quantiles:
        return valid_df.groupBy(*keys).agg(*alias_columns(named_aggs))
    aggregates = {
        name: statistic
        for name, statistic in named_aggs.items()
        if name not in quantiles
    }
    return aggregate_with_quantiles(
        valid_df, keys, aggregates, quantiles, group_sizes
    ).select(*keys, *named_aggs)


def build_stat_aggregates(
    columns: Sequence[str], statistics: Sequence[str]
) -> dict[str, Column | Quantile]:
    """Build the requested ``STATISTICS`` per column, keyed by ``<column>_<statistic>``, for ``aggregate_by_keys``."""
    return {
        f"{column}_{statistic}": STATISTICS[statistic](column)
        for column in columns
        for statistic in statistics
    }


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    statistics: Sequence[str],
) -> DataFrame:
    """Compute the requested statistics for each column per key, named ``<column>_<statistic>``."""
    return aggregate_by_keys(df, keys, **build_stat_aggregates(columns, statistics))


def group_nunique(
    df: DataFrame, keys: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Compute the exact distinct count per key. Spark shuffles on (key, value) first, which splits hot keys."""
    return aggregate_by_keys(df, keys, **{alias: count_distinct(column)})


def group_mode(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute ``<column>_mode`` per key (smallest value on ties), plus ``<column>_nunique`` at no extra cost."""
    frequencies = df.groupBy(*keys, column).agg(count("*").alias("_rows"))
    sort_key = when(isnotnull(column), struct(-col("_rows"), column))
    return aggregate_by_keys(
        frequencies,
        keys,
        **{
            f"{column}_mode": min_by(column, sort_key),
            f"{column}_nunique": count(column),
        },
    )


def group_nth_largest(
    df: DataFrame, keys: Sequence[str], column: str, n: int, alias: str
) -> DataFrame:
    """Return the ``n``-th largest value per key, counting duplicates, or NULL if there are fewer than ``n`` values."""
    top_n_df = keep_first(df.select(*keys, column), keys, [desc_nulls_last(column)], n)
    return aggregate_by_keys(
        top_n_df, keys, **{alias: when(count(column) == n, F.min(column))}
    )


def group_tail_median(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    num_rows: int,
    alias: str,
) -> DataFrame:
    """Return the median of each key's last ``num_rows`` rows (all if fewer), or NULL if any of those values is NULL."""
    tail_df = keep_first(
        df, keys, [desc_nulls_first(key) for key in order_by], num_rows
    )
    sorted_values = sort_array(collect_list(col(column).cast("double")))
    values_by_key = aggregate_by_keys(
        tail_df, keys, _values=when(count(column) == count("*"), sorted_values)
    )
    return values_by_key.select(
        *keys, quantile_of_sorted(col("_values"), 0.5).alias(alias)
    )


def with_group_stats(
    df: DataFrame, statistics: Mapping[tuple[str, ...], Mapping[str, Column | Quantile]]
) -> DataFrame:
    """Add group-level statistics to each row. ``statistics`` maps grouping keys to their named aggregates.

    Rows with a NULL key get NULL. Aggregates first and joins the results back, because a window would
    send all rows for a hot key to a single task.
    """
    enriched = df
    for keys, aggs in statistics.items():
        enriched = join_lookup(
            enriched,
            checkpoint(aggregate_by_keys(df, keys, **aggs)),
            keys,
            "left",
            skewed_like=df,
        )
    return enriched
