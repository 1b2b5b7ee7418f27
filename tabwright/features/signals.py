"""Rule-based binary classification of signals from their first differences."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnull, lit, sequence, size

from tabwright.functions.arrays import array_count_near_zero, array_std, array_diffs
from tabwright.functions.base import prevent_inlining, double_array
from tabwright.functions.scalar import rule_classify
from tabwright.sources.tables import SIGNAL_SAMPLES

# An absolute difference below FLAT_STEP_THRESHOLD counts as near zero. Class 1 signals have few near-zero
# differences, and their differences have a low standard deviation.
FLAT_STEP_THRESHOLD = 0.05
RULE_BOUNDS = {"diff_0": 57, "diff_std": 0.11}
RULE_LIMIT_COLUMNS = ("count_limit", "std_hundredths")


def classify_signals(
    signals: DataFrame,
    sample_cols: Sequence[str] = SIGNAL_SAMPLES,
    tolerance: float = FLAT_STEP_THRESHOLD,
    bounds: Mapping[str, float] = RULE_BOUNDS,
) -> DataFrame:
    """Replace the sample columns with ``diff_std``, ``diff_0`` (near-zero difference count) and ``predicted_label``.

    Differences involving a missing sample are skipped. Rows are processed independently, so this also works on
    streaming DataFrames.
    """
    other_cols = [name for name in signals.columns if name not in sample_cols]
    features = signals.withColumn(
        "_steps", prevent_inlining(array_diffs(double_array(sample_cols)))
    ).select(
        *other_cols,
        array_std("_steps").alias("diff_std"),
        array_count_near_zero("_steps", tolerance).alias("diff_0"),
    )
    return features.withColumn("predicted_label", rule_classify(bounds))


def score_all_rules(
    features: DataFrame,
    max_count_limit: int = len(SIGNAL_SAMPLES),
    max_std_hundredths: int = 100,
) -> DataFrame:
    """Compute the rule's confusion counts and ``accuracy`` over a grid of ``count_limit`` and ``std_hundredths``.

    ``features`` is the output of ``classify_signals``; only rows with a ``label`` of 0 or 1 are scored. The rule is
    monotonic in both thresholds, so each signal is counted once, at the smallest thresholds it satisfies, and
    cumulative sums fill in the rest of the grid. This avoids a cross join of signals and rules.
    """
    std_limits = sequence(lit(1), lit(max_std_hundredths))
    num_failed = size(
        F.filter(
            std_limits,
            lambda limit: isnull("diff_std") | (col("diff_std") >= limit / 100),
        )
    )
    min_limits = [
        (col("diff_0") + 1).alias("count_limit"),
        (num_failed + 1).cast("long").alias("std_hundredths"),
    ]
    class_counts = [
        count_if(col("label") == label).alias(name)
        for label, name in ((1, "tp"), (0, "fp"))
    ]
    counts = features.groupBy(*min_limits).agg(*class_counts)

    # Add a zero-count row per rule, so the grid includes thresholds that are not the minimum for any signal.
    rules = features.sparkSession.range(1, max_count_limit + 1).toDF("count_limit")
    rules = rules.select(
        "*",
        explode(std_limits).alias("std_hundredths"),
        lit(0).alias("tp"),
        lit(0).alias("fp"),
    )
    grid = (
        counts.union(rules)
        .groupBy(*RULE_LIMIT_COLUMNS)
        .agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"))
    )
    grid = grid.withColumns(
        {f"all_{name}": F.sum(name).over(Window.partitionBy()) for name in ("tp", "fp")}
    )
    for partition_col, order_col in (RULE_LIMIT_COLUMNS, RULE_LIMIT_COLUMNS[::-1]):
        window = Window.partitionBy(partition_col).orderBy(order_col)
        grid = grid.withColumns(
            {name: F.sum(name).over(window) for name in ("tp", "fp")}
        )
    return grid.filter(
        (col("count_limit") <= max_count_limit)
        & (col("std_hundredths") <= max_std_hundredths)
    ).selectExpr(
        *RULE_LIMIT_COLUMNS,
        "tp",
        "all_fp - fp AS tn",
        "fp",
        "all_tp - tp AS fn",
        "try_divide(tp + all_fp - fp, all_tp + all_fp) AS accuracy",
    )
