"""Jobs that measure feature-to-feature and feature-to-target associations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, desc

from tabwright.features.rides import RIDE_MEASURES
from tabwright.operators.association import (
    association_significance,
    phi_k,
    phi_k_matrix,
)
from tabwright.operators.columns import numeric_columns
from tabwright.operators.correlation import (
    correlated_pairs,
    correlation_matrix,
    target_correlation,
)
from tabwright.operators.distributions import pair_density
from tabwright.operators.selection import (
    drop_flagged_columns,
    flag_uninformative_columns,
)
from tabwright.sources.tables import MIXED_FEATURES, WIDE_FEATURES, read_table

# Features whose mean or standard deviation is within this tolerance of a noise filter threshold are kept.
_SCREEN_MARGIN = 1e-9


def ride_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear correlation matrix of the ride measures using pairwise-complete rows."""
    return correlation_matrix(read_table(spark, data_dir, "rides_info"), RIDE_MEASURES)


def wide_correlated_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Find highly correlated pairs of wide features, so that one feature from each pair can be dropped."""
    return correlated_pairs(
        read_table(spark, data_dir, "wide_features"), WIDE_FEATURES, threshold
    )


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric mixed features by correlation with the regression target, using only complete rows."""
    features_df = read_table(spark, data_dir, "mixed_features").drop("row_id")
    return target_correlation(features_df, numeric_columns(features_df), "target_reg")


def mixed_phi_k_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise Phi-K association (0 to 1) across all mixed features and targets."""
    features_df = read_table(spark, data_dir, "mixed_features").drop("row_id")
    return phi_k_matrix(features_df, features_df.columns)


def wide_target_phi_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wide feature's Phi-K association with the target. Phi-K also captures nonlinear dependence."""
    return phi_k(
        read_table(spark, data_dir, "wide_features"),
        [(feature, "target") for feature in WIDE_FEATURES],
    )


def target_association_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank mixed features by significance of association with each target. The lowest ranks are most likely noise."""
    features_df = read_table(spark, data_dir, "mixed_features")
    return association_significance(
        features_df, MIXED_FEATURES, ["target_reg", "target_class"]
    )


def _screen_wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide features and drop those that resemble standard normal noise. The target is the last column."""
    features_df = read_table(spark, data_dir, "wide_features").drop("row_id")
    flags_df = flag_uninformative_columns(
        features_df, WIDE_FEATURES, margin=_SCREEN_MARGIN
    )
    return drop_flagged_columns(features_df, flags_df, col("is_standard_noise"))


def wide_survivor_phi_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Phi-K matrix for the target and the wide features that pass the noise filter."""
    filtered_df = _screen_wide_features(spark, data_dir)
    return phi_k_matrix(filtered_df, filtered_df.columns)


def wide_survivor_significance(
    spark: SparkSession, data_dir: str, max_features: int = 12
) -> DataFrame:
    """Rank noise-filtered wide features by significance of association with the target and flag the top ones.

    Features that cannot be tested, such as constant columns, are never selected.
    """
    filtered_df = _screen_wide_features(spark, data_dir)
    ranked_df = association_significance(
        filtered_df, filtered_df.columns[:-1], ["target"], tie_decimals=6
    )
    is_testable = col("dof") > 0
    testable_rank = count_if(is_testable).over(
        Window.partitionBy("target").orderBy(desc("rank"))
    )
    return ranked_df.withColumn(
        "selected", is_testable & (testable_rank <= max_features)
    ).drop("target")


def wide_selected_pair_density(
    spark: SparkSession, data_dir: str, max_features: int = 12
) -> DataFrame:
    """Compute the binned joint distribution by class for each pair of selected wide features, for a pair plot."""
    selected = {
        row["feature"]
        for row in wide_survivor_significance(spark, data_dir, max_features)
        .filter("selected")
        .collect()
    }
    pairs = list(combinations([name for name in WIDE_FEATURES if name in selected], 2))
    return pair_density(
        read_table(spark, data_dir, "wide_features"), pairs, by=["target"]
    )
