"""Exploratory data analysis for a single table: per-column profiles and chart data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tabwright.operators.columns import numeric_columns, text_columns
from tabwright.operators.correlation import correlation_matrix, correlation_with
from tabwright.operators.distributions import (
    box_stats,
    box_stats_by_category,
    density,
    histogram,
    pair_density,
)
from tabwright.operators.profiling import (
    QUARTILES,
    column_quality,
    describe,
    add_empty_column_stats,
    target_mean_by_category,
    value_counts,
)
from tabwright.operators.rows import create_small_df


def profile_report(df: DataFrame, target: str) -> DataFrame:
    """Return one row per column with its kind, null and distinct counts and, if numeric, distribution statistics."""
    numeric_cols = numeric_columns(df)
    column_kinds = dict.fromkeys(df.columns, "other")
    column_kinds |= dict.fromkeys(text_columns(df), "text") | dict.fromkeys(
        numeric_cols, "numeric"
    )
    stats_dfs = [
        column_quality(df),
        describe(df, numeric_cols, quartiles=False),
        add_empty_column_stats(
            box_stats(df, numeric_cols), numeric_cols, ["outlier_count"]
        ),
        correlation_with(df, numeric_cols, target).withColumnRenamed(
            "correlation", "target_corr"
        ),
    ]
    report_df = create_small_df(
        df.sparkSession, column_kinds.items(), "column_name string, kind string"
    )
    for stats_df in stats_dfs:
        report_df = report_df.join(broadcast(stats_df), "column_name", "left")
    count_cols = ["row_count", "null_count", "distinct_count", "zero_count"]
    distribution_cols = ["mean", "std", "min", *QUARTILES, "max", "outlier_count"]
    return report_df.select(
        "column_name", "kind", *count_cols, *distribution_cols, "target_corr"
    )


def get_chart_builders(
    df: DataFrame, target: str
) -> dict[str, Callable[[], DataFrame]]:
    """Map each exploratory chart's name to a function that builds its source DataFrame."""
    numeric_cols = numeric_columns(df)
    text_cols = text_columns(df)
    return {
        "correlations": lambda: correlation_matrix(df, numeric_cols),
        "histograms": lambda: histogram(df, numeric_cols),
        "boxes": lambda: box_stats(df, numeric_cols),
        "densities": lambda: density(df, numeric_cols),
        "target_scatter": lambda: pair_density(
            df, [(name, target) for name in numeric_cols]
        ),
        "value_counts": lambda: value_counts(df, text_cols),
        "target_means": lambda: target_mean_by_category(df, text_cols, target),
        "target_boxes": lambda: box_stats_by_category(df, text_cols, target),
    }
