"""Jobs that analyse 2D points whose two classes are separated by distance from the origin."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.scalar import null_as_false, radius, round_half_even
from tabwright.operators.columns import project
from tabwright.operators.correlation import correlation_matrix
from tabwright.operators.distributions import histogram, pair_density
from tabwright.operators.profiling import count_value_combinations
from tabwright.sources.outputs import Outputs
from tabwright.sources.tables import read_table

INNER_RADIUS = 2.25


def _with_radius(points: DataFrame) -> DataFrame:
    distance = radius("feature_1", "feature_2")
    return points.select(
        "point_id",
        distance.alias("radius"),
        null_as_false(distance < INNER_RADIUS).alias("inside"),
        "label",
    )


def radial_labels_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per label inside and outside the radius threshold, to check whether it separates the classes."""
    points = _with_radius(read_table(spark, data_dir, "radial_points"))
    return count_value_combinations(points, ["inside", "label"], "point_count")


def radius_histogram_by_class(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute a histogram of distance from the origin for each class, using shared bins."""
    counts = histogram(
        _with_radius(read_table(spark, data_dir, "radial_points")),
        ["radius"],
        bins,
        by="label",
    )
    return project(counts, drop=["column_name"], rename={"value_count": "point_count"})


def radial_point_density(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute a 2D histogram of the point coordinates for each class."""
    counts = pair_density(
        read_table(spark, data_dir, "radial_points"),
        [("feature_1", "feature_2")],
        bins,
        by=["label"],
    )
    return project(
        counts, drop=["column_a", "column_b"], rename={"row_count": "point_count"}
    )


def radial_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each point's distance from the origin and whether it is inside the radius threshold.

    Writes the label counts on each side, and correlations showing why the raw coordinates are poor predictors.
    """
    points = read_table(spark, data_dir, "radial_points")
    correlations = correlation_matrix(points, ["feature_1", "feature_2", "label"])
    Outputs(spark, out_dir).write_reports(
        {
            "labels_by_side": lambda: radial_labels_by_side(spark, data_dir),
            "correlations": lambda: correlations.withColumn(
                "correlation", round_half_even("correlation", 2)
            ),
        }
    )
    return _with_radius(points)
