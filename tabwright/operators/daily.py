"""Aggregate an event log to one row per entity and day, and summarize the daily series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tabwright.functions.aggregates import sample_std
from tabwright.functions.series import (
    first_in_series,
    head_mean,
    last_in_series,
    tail_mean,
)
from tabwright.operators.groups import aggregate_by_keys


def daily_mean_name(column: str) -> str:
    """Return the name of the daily mean column for ``column``."""
    return f"{column}_avg_1d"


def daily_means(
    df: DataFrame, key: str, day: str, columns: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute ``extra_aggs`` followed by ``<column>_avg_1d`` per entity and day. Missing days are not filled in."""
    return aggregate_by_keys(
        df,
        [key, day],
        **extra_aggs,
        **{daily_mean_name(name): avg(name) for name in columns},
    )


def daily_mean_aggregates(columns: Sequence[str]) -> dict[str, Column]:
    """Build ``<column>_avg_{avg,std,min,max}`` aggregates over daily means, weighting each day equally."""
    statistics = {"avg": avg, "std": sample_std, "min": F.min, "max": F.max}
    return {
        f"{column}_avg_{name}": statistic(daily_mean_name(column))
        for name, statistic in statistics.items()
        for column in columns
    }


def first_last_daily_aggregates(
    columns: Sequence[str], days: int = 3
) -> dict[str, Column]:
    """Build aggregates for the last and first daily means, and their averages over the last and first ``days`` days.

    Only days with rows are counted. Apply ``with_series_positions`` to the daily table first.
    """
    agg_fns = {
        "last_1d": last_in_series,
        "first_1d": first_in_series,
        f"last_{days}d": lambda column: tail_mean(column, days),
        f"first_{days}d": lambda column: head_mean(column, days),
    }
    return {
        f"{column}_avg_{name}": fn(daily_mean_name(column))
        for name, fn in agg_fns.items()
        for column in columns
    }
