"""Jobs that profile tables and compute chart data for exploratory analysis."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tabwright.features.rides import RIDE_MEASURES
from tabwright.features.roles import REGRESSION_CATEGORIES
from tabwright.functions.scalar import round_half_even
from tabwright.operators.columns import numeric_columns, project, text_columns
from tabwright.operators.distributions import (
    approx_outliers,
    box_stats,
    box_stats_by_category,
    density,
    histogram,
    pair_density,
)
from tabwright.operators.profiling import (
    approx_describe,
    cardinality,
    column_quality,
    describe,
    duplicate_count,
    null_profile,
    table_overview,
    target_mean_by_category,
    value_counts,
)
from tabwright.operators.reports import get_chart_builders, profile_report
from tabwright.operators.rows import union_tagged
from tabwright.sources.csv_files import read_csv
from tabwright.sources.outputs import Outputs
from tabwright.sources.tables import (
    SIGNAL_SAMPLES,
    WIDE_FEATURES,
    read_location,
    read_table,
    table_location,
)


def explore_table(
    spark: SparkSession,
    location: str,
    target: str,
    out_dir: str | None = None,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Profile a Parquet or CSV table against a numeric target, excluding the ``ids`` columns.

    Writes the table's shape, column types and duplicate row count, plus chart data: correlations, histograms,
    box plots, densities, scatter plots against the target, value counts, and target statistics per category.
    """
    outputs = Outputs(spark, out_dir)
    df = read_location(spark, location)
    analysis_df = project(df, drop=ids)
    if target not in numeric_columns(analysis_df):
        raise ValueError(
            f"The target must be a numeric column of the table, and {target!r} is not."
        )
    outputs.write_summary(
        **duplicate_count(df).first().asDict(),
        column_count=len(df.columns),
        column_types=dict(df.dtypes),
    )
    outputs.write_reports(get_chart_builders(analysis_df, target))
    return outputs.write_table("profile", profile_report(analysis_df, target))


def car_profile_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis on the training cars, with days until breakdown as the target."""
    return explore_table(
        spark,
        table_location(spark, data_dir, "car_train"),
        "target_reg",
        out_dir,
        ids=["car_id"],
    )


def regression_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile row per column of the regression table, showing its missing values and constant column."""
    return profile_report(
        read_table(spark, data_dir, "quickstart_cars").drop("car_id"), "target_reg"
    )


def fleet_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and schema of the ride, user, car and repair tables."""
    names = ["rides_info", "driver_info", "car_train", "car_test", "fix_info"]
    return union_tagged(
        {name: table_overview(read_table(spark, data_dir, name)) for name in names},
        "table_name",
    )


def ride_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of each ride measure."""
    return describe(read_table(spark, data_dir, "rides_info"), RIDE_MEASURES)


def approx_ride_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles for each ride measure in a single pass."""
    return approx_describe(read_table(spark, data_dir, "rides_info"), RIDE_MEASURES)


def ride_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct values and zeros in each column of the ride log."""
    return column_quality(read_table(spark, data_dir, "rides_info"))


def wide_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and zeros in each feature of the wide table."""
    return null_profile(
        project(read_table(spark, data_dir, "wide_features"), keep=WIDE_FEATURES)
    )


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rides, repairs and signal recordings. Signals are compared on their sample columns only."""
    dedup_keys = {"rides_info": None, "fix_info": None, "signals": SIGNAL_SAMPLES}
    counts = {
        name: duplicate_count(read_table(spark, data_dir, name), columns)
        for name, columns in dedup_keys.items()
    }
    return union_tagged(counts, "table_name")


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each string column of ``mixed_features``, most frequent first."""
    df = read_table(spark, data_dir, "mixed_features")
    return value_counts(df, text_columns(df))


def ride_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outlier count) for each ride measure."""
    return box_stats(read_table(spark, data_dir, "rides_info"), RIDE_MEASURES)


def ride_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density curve for each ride measure."""
    return density(read_table(spark, data_dir, "rides_info"), RIDE_MEASURES)


def breakdown_days_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean days until breakdown per category for each string column of the training cars."""
    cars = read_table(spark, data_dir, "car_train")
    return target_mean_by_category(
        cars, text_columns(cars), "target_reg"
    ).withColumnRenamed("row_count", "car_count")


def target_box_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of days until breakdown by each categorical column of the regression table."""
    return box_stats_by_category(
        read_table(spark, data_dir, "quickstart_cars"),
        REGRESSION_CATEGORIES,
        "target_reg",
    )


def pair_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair plot data: a 2D histogram per class for each pair of numeric features in ``mixed_features``."""
    df = read_table(spark, data_dir, "mixed_features").drop("row_id")
    return pair_density(
        df, list(combinations(numeric_columns(df), 2)), by=["target_class"]
    )


def wide_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute histograms for all features of the wide table at once."""
    return histogram(read_table(spark, data_dir, "wide_features"), WIDE_FEATURES, bins)


def approx_wide_outlier_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in each feature of the wide table, using IQR fences from approximate quartiles."""
    return approx_outliers(read_table(spark, data_dir, "wide_features"), WIDE_FEATURES)


def write_profile_csv(outputs: Outputs, df: DataFrame) -> DataFrame:
    """Write each numeric column's summary statistics and distinct ratio to CSV, then read the report back."""
    numeric_df = project(df, keep=numeric_columns(df))
    ratios = cardinality(numeric_df).select(
        "column_name", round_half_even("distinct_ratio", 2).alias("distinct_ratio")
    )
    report = describe(numeric_df, numeric_df.columns).join(
        broadcast(ratios), "column_name"
    )
    return read_csv(
        outputs.spark, outputs.write_csv("column_summary", report), report.schema
    )


def wide_profile_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a CSV summary of the wide table's features and target, overwriting any previous export."""
    return write_profile_csv(
        Outputs(spark, out_dir),
        read_table(spark, data_dir, "wide_features").drop("row_id"),
    )
