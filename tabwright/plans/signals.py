"""Feature extraction and classification jobs for recorded 128-sample signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnull

from tabwright.features.signals import (
    FLAT_STEP_THRESHOLD,
    RULE_LIMIT_COLUMNS,
    classify_signals,
    score_all_rules,
)
from tabwright.functions.arrays import (
    array_count_near_zero,
    array_mean,
    array_std,
    array_diffs,
)
from tabwright.functions.base import prevent_inlining, double_array
from tabwright.functions.metrics import accuracy, confusion_counts
from tabwright.operators.groups import aggregate_by_keys
from tabwright.operators.reshape import melt
from tabwright.operators.rows import filter_in, mark_best
from tabwright.operators.sampling import sample_entities
from tabwright.sources.outputs import Outputs
from tabwright.sources.tables import SIGNAL_SAMPLES, read_table

PERIODS = (1, 2, 4, 8)
DIFFERENCES = tuple(f"diff_{period}" for period in PERIODS)


def signal_long_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot signals to one row per sample, with the signal's label and the differences at lags 1, 2, 4 and 8."""
    samples_df = melt(
        read_table(spark, data_dir, "signals"),
        ["signal_id", "label"],
        SIGNAL_SAMPLES,
        PERIODS,
    )
    return samples_df.select("signal_id", "position", "value", *DIFFERENCES, "label")


def signal_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and near-zero count of each signal's differences at lags 1, 2, 4 and 8."""
    signals_df = read_table(spark, data_dir, "signals")
    diffs_df = signals_df.select(
        "signal_id",
        "label",
        prevent_inlining(double_array(SIGNAL_SAMPLES)).alias("samples"),
    )
    for period, name in zip(PERIODS, DIFFERENCES):
        diffs_df = diffs_df.withColumn(
            name, prevent_inlining(array_diffs("samples", period))
        )
    statistics = {"mean": array_mean, "std": array_std}
    return diffs_df.select(
        "signal_id",
        *(
            stat_fn(name).alias(f"{name}_{stat}")
            for name in DIFFERENCES
            for stat, stat_fn in statistics.items()
        ),
        *(
            array_count_near_zero(name, FLAT_STEP_THRESHOLD).alias(f"{name}_flat")
            for name in DIFFERENCES
        ),
        "label",
    )


def signal_sample_by_class(
    spark: SparkSession, data_dir: str, per_class: int = 2
) -> DataFrame:
    """Return ``per_class`` random signals from each class in long format for comparison."""
    sampled_df = sample_entities(
        read_table(spark, data_dir, "signals"), "signal_id", "label", per_class
    )
    return melt(sampled_df, ["signal_id", "label"], SIGNAL_SAMPLES).select(
        "signal_id", "position", "value", "label"
    )


def _compute_classification_metrics(classified_df: DataFrame) -> DataFrame:
    return aggregate_by_keys(
        filter_in(classified_df, "label", [0, 1]),
        [],
        signal_count=count("*"),
        **confusion_counts("label", "predicted_label"),
        accuracy=accuracy("label", "predicted_label"),
    )


def signal_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the confusion counts and accuracy of the fixed-threshold rule on labelled signals."""
    return _compute_classification_metrics(
        classify_signals(read_table(spark, data_dir, "signals"))
    )


def signal_rule_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute features for every signal and classify it with the fixed-threshold rule.

    Writes classification metrics for the labelled signals and predictions for the unlabelled ones.
    """
    outputs = Outputs(spark, out_dir)
    classified_df = classify_signals(read_table(spark, data_dir, "signals"))
    columns = ["signal_id", "diff_std", "diff_0", "predicted_label", "label"]
    signals_df = outputs.write_table("signals", classified_df.select(*columns))
    outputs.write_summary(
        **_compute_classification_metrics(signals_df).first().asDict()
    )
    outputs.write_predictions(
        signals_df.filter(isnull("label")), "signal_id", "predicted_label", "label"
    )
    return signals_df


def signal_threshold_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Grid search the rule's thresholds on the labelled signals and flag the most accurate pair.

    Ties go to the lowest thresholds. Writes the best rule's predictions for the unlabelled signals.
    """
    outputs = Outputs(spark, out_dir)
    signals_df = read_table(spark, data_dir, "signals")
    scores_df = score_all_rules(
        classify_signals(filter_in(signals_df, "label", [0, 1]))
    )
    rules_df = outputs.write_table(
        "rules",
        mark_best(scores_df, [desc(col("tp") + col("tn")), *RULE_LIMIT_COLUMNS]),
    )
    best_rule = rules_df.filter("is_best").first()
    thresholds = {
        "diff_0": best_rule["count_limit"],
        "diff_std": best_rule["std_hundredths"] / 100,
    }
    outputs.write_summary(bounds=thresholds, accuracy=best_rule["accuracy"])
    predictions_df = classify_signals(
        signals_df.filter(isnull("label")), bounds=thresholds
    )
    outputs.write_predictions(predictions_df, "signal_id", "predicted_label", "label")
    return rules_df
