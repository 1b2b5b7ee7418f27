"""Jobs that evaluate and blend predictions logged by external models. A run is a (model name, tuning flag) pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, isnotnull, isnull, lit, size

from tabwright.functions.metrics import P4, RMSE, accuracy, confusion_counts, p4_score
from tabwright.functions.scalar import sigmoid, sigmoid_label
from tabwright.operators.evaluation import (
    blend,
    compare_models,
    early_stop,
    fold_errors,
    metric_by_round,
    score_blends,
)
from tabwright.operators.groups import aggregate_by_keys
from tabwright.operators.rows import filter_in, mark_best
from tabwright.sources.csv_files import read_csv
from tabwright.sources.outputs import Outputs
from tabwright.sources.tables import read_table
from tabwright.storage import checkpoint

RUN = ("model_name", "tuning")
BLENDED_RUNS = (("even_trees_selected", False), ("dropout_trees", True))


def _read_task_log(
    spark: SparkSession, data_dir: str, task: str, *columns: str
) -> DataFrame:
    """Read a task's deduplicated predictions, selecting run, car and ``columns`` first so only those are shuffled."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    return (
        prediction_log.filter(col("task") == task)
        .select(*RUN, "car_id", *columns)
        .distinct()
    )


def fold_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE for each regression run and fold."""
    predictions = _read_task_log(
        spark, data_dir, "regression", "fold", "actual", "score"
    )
    return fold_errors(predictions, RUN, "actual", "score").withColumnRenamed(
        "row_count", "car_count"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regression runs by the minimum, mean and spread of their fold errors, and flag the best run."""
    return compare_models(fold_rmse(spark, data_dir), RUN)


def prediction_blend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: Sequence[tuple[str, bool]] = BLENDED_RUNS,
) -> DataFrame:
    """Write the averaged test predictions of ``runs`` to CSV, overwriting any previous file, and read them back."""
    test_df = _read_task_log(spark, data_dir, "regression", "fold", "score").filter(
        isnull("fold")
    )
    run_dfs = [
        test_df.filter((col("model_name") == name) & (col("tuning") == tuning))
        for name, tuning in runs
    ]
    blended_df = blend(run_dfs, "car_id", "score").withColumnRenamed(
        "score", "target_reg"
    )
    return read_csv(
        spark,
        Outputs(spark, out_dir).write_csv("predictions", blended_df),
        blended_df.schema,
        multi_line=False,
    )


def blend_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_runs: int = 3
) -> DataFrame:
    """Score every equal-weight blend of up to ``max_runs`` regression runs by validation RMSE, and flag the best.

    Runs are labelled ``<model_name>:<tuning>``. Ties are broken by fewest runs, then by label order. Writes the best
    blend's test predictions if at least one car could be scored.
    """
    outputs = Outputs(spark, out_dir)
    validation_df = _read_task_log(
        spark, data_dir, "regression", "fold", "actual", "score"
    ).dropna()
    errors = validation_df.selectExpr(
        "car_id",
        "concat(model_name, ':', string(tuning)) AS run",
        "score - actual AS error",
    )
    scores = score_blends(checkpoint(errors), "car_id", max_runs)
    ranked_df = mark_best(
        scores, [F.round("rmse", 9), size("members"), "members"]
    ).select(
        *(
            coalesce(get("members", index), lit("")).alias(f"run_{index + 1}")
            for index in range(max_runs)
        ),
        col("row_count").alias("car_count"),
        "rmse",
        (col("is_best") & isnotnull("rmse")).alias("is_best"),
    )
    blends = outputs.write_table("blends", ranked_df)
    if best_blend := blends.filter("is_best").first():
        parsed_labels = (
            label.rpartition(":") for label in best_blend[:max_runs] if label
        )
        prediction_blend(
            spark,
            data_dir,
            outputs.folder,
            [(name, tuning == "true") for name, _, tuning in parsed_labels],
        )
    return blends


def early_stopping_choice(
    spark: SparkSession, data_dir: str, patience: int = 20
) -> DataFrame:
    """Return the best boosting round and the early stopping round by RMSE for each regression run and fold."""
    scores = _read_task_log(
        spark, data_dir, "regression", "fold", "actual", "round_scores"
    )
    curves = metric_by_round(scores, [*RUN, "fold"], "actual", "round_scores", RMSE)
    return early_stop(curves, [*RUN, "fold"], patience).withColumnRenamed(
        "best_value", "best_rmse"
    )


def p4_stopping_choice(
    spark: SparkSession, data_dir: str, patience: int = 100
) -> DataFrame:
    """Return the best boosting round and the early stopping round by P4 score for each binary classification run."""
    scores = filter_in(
        _read_task_log(spark, data_dir, "binary", "actual", "round_scores"),
        "actual",
        [0, 1],
    )
    curves = metric_by_round(scores, RUN, "actual", "round_scores", P4)
    return early_stop(curves, RUN, patience, P4.maximize).withColumnRenamed(
        "best_value", "best_p4"
    )


def binary_p4_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix counts, accuracy and P4 score for each binary classification run."""
    margins = _read_task_log(spark, data_dir, "binary", "actual", "score").filter(
        isnotnull("score")
    )
    scored_df = filter_in(margins, "actual", [0, 1])
    predicted = sigmoid_label("score")
    return aggregate_by_keys(
        scored_df,
        RUN,
        **confusion_counts("actual", predicted),
        accuracy=accuracy("actual", predicted),
        p4=p4_score("actual", "score"),
    )


def margin_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw margins of binary classification runs to probabilities and predicted labels."""
    return _read_task_log(spark, data_dir, "binary", "score").select(
        *RUN,
        "car_id",
        sigmoid("score").alias("probability"),
        sigmoid_label("score").alias("predicted"),
    )
