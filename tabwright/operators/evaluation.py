"""Model-agnostic evaluation and blending of logged predictions."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    min_by,
    posexplode,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    when,
)

from tabwright.functions.arrays import array_mean
from tabwright.functions.base import constant_array
from tabwright.functions.metrics import Metric, rmse
from tabwright.functions.scalar import null_as_false
from tabwright.operators.groups import aggregate_by_keys
from tabwright.operators.rows import get_best_row, create_small_df, union_all
from tabwright.operators.windows import ordered_window

# Relative tolerance for treating scores as tied, to absorb floating-point differences from summation order.
TIE_TOLERANCE = 1e-13


def fold_errors(
    predictions: DataFrame, run_keys: Sequence[str], label: str, prediction: str
) -> DataFrame:
    """Compute ``row_count`` and ``rmse`` per run and ``fold``, skipping rows with a missing label or prediction."""
    valid_df = predictions.dropna(subset=[label, prediction])
    return aggregate_by_keys(
        valid_df,
        [*run_keys, "fold"],
        row_count=count("*"),
        rmse=rmse(label, prediction),
    )


def fold_summary(errors: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Return each run's ``best_fold`` and the minimum, mean and population standard deviation of its fold errors.

    The minimum is optimistically biased if the number of rounds was tuned on that fold; compare it with the mean.
    """
    return aggregate_by_keys(
        errors,
        run_keys,
        best_fold=min_by("fold", struct("rmse", "fold")),
        kfold_score=F.min("rmse"),
        mean_kfold_score=avg("rmse"),
        std_score=stddev_pop("rmse"),
    )


def compare_models(errors: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Return ``fold_summary`` with ``is_best`` marking the run with the lowest fold error, breaking ties by name."""
    summary = fold_summary(errors, run_keys)
    best_run = get_best_row(summary, "kfold_score", run_keys).select(
        *run_keys, lit(True).alias("is_best")
    )
    return summary.join(broadcast(best_run), list(run_keys), "left").fillna(
        {"is_best": False}
    )


def blend(
    predictions: Sequence[DataFrame], id_column: str, prediction: str
) -> DataFrame:
    """Average predictions across models, returning NULL if any is missing. Each input must have one row per id."""
    all_predictions = union_all(df.select(id_column, prediction) for df in predictions)
    mean = when(count(prediction) == len(predictions), avg(prediction))
    return aggregate_by_keys(all_predictions, [id_column], **{prediction: mean})


def score_blends(errors: DataFrame, id_column: str, max_runs: int) -> DataFrame:
    """Return sorted ``members``, ``row_count`` and ``rmse`` for every equal-weight blend of up to ``max_runs`` runs.

    ``errors`` has one signed ``error`` per id and ``run``. Only ids present in every run are used, so all blends are
    evaluated on the same rows. Run names are collected to the driver.
    """
    runs = sorted(run for (run,) in errors.select("run").distinct().collect())
    blends = [
        members
        for size in range(1, max_runs + 1)
        for members in combinations(range(len(runs)), size)
    ]
    ordered_errors = sort_array(collect_list(struct("run", "error")))["error"]
    errors_by_id = errors.groupBy(id_column).agg(ordered_errors.alias("errors"))
    exploded_blends = posexplode(constant_array(blends, "array<int>")).alias(
        "blend", "members"
    )
    candidates = errors_by_id.filter(F.size("errors") == len(runs)).select(
        "errors", exploded_blends
    )
    error = array_mean(transform("members", lambda member: col("errors")[member]))
    scores = candidates.groupBy("blend").agg(
        count("*").alias("row_count"), sqrt(avg(error**2)).alias("rmse")
    )
    blend_rows = enumerate([runs[member] for member in members] for members in blends)
    all_blends = create_small_df(
        errors.sparkSession, blend_rows, "blend int, members array<string>"
    )
    return (
        all_blends.join(broadcast(scores), "blend", "left")
        .drop("blend")
        .fillna({"row_count": 0})
    )


def metric_by_round(
    df: DataFrame, keys: Sequence[str], label: str, round_scores: str, metric: Metric
) -> DataFrame:
    """Compute the metric ``value`` after each 0-based boosting ``round`` from each row's array of per-round scores."""
    scores = df.select(*keys, label, posexplode(round_scores).alias("round", "_score"))
    valid_df = scores.dropna(subset=[label, "_score"])
    curve = aggregate_by_keys(
        valid_df, [*keys, "round"], value=metric.aggregate(label, "_score")
    )
    return curve.withColumn("round", col("round").cast("long"))


def early_stop(
    curves: DataFrame, keys: Sequence[str], patience: int, maximize: bool = False
) -> DataFrame:
    """Return ``best_round``, ``best_value`` and ``stop_round`` for each curve from ``metric_by_round``.

    Only a strict improvement updates the best value. Stops at the first round at least ``patience`` rounds
    after the running best, or otherwise at the last round. Improvements after stopping are ignored.
    """
    loss = -col("value") if maximize else col("value")
    window = ordered_window(keys, ["round"])
    prev_best_loss = F.min(loss).over(window.rowsBetween(Window.unboundedPreceding, -1))
    improved = ~null_as_false(
        loss >= prev_best_loss - TIE_TOLERANCE * F.abs(prev_best_loss)
    )
    history = curves.dropna(subset=["value"]).withColumn(
        "record", when(improved, struct("round", "value"))
    )
    running_best = history.withColumn(
        "best", F.max("record").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )

    state = struct("round", "best")
    should_stop = col("round") - col("best.round") >= patience
    stop_states = aggregate_by_keys(
        running_best, keys, stop=coalesce(F.min(when(should_stop, state)), F.max(state))
    )
    return stop_states.selectExpr(
        *keys,
        "stop.best.round AS best_round",
        "stop.best.value AS best_value",
        "stop.round AS stop_round"
    )
