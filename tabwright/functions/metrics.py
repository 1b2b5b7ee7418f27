"""Model evaluation metrics as aggregate expressions. Rows with a NULL label or prediction are skipped."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import avg, count_if, sqrt, try_divide

from tabwright.functions.base import ColumnLike, as_column
from tabwright.functions.scalar import sigmoid_label


def rmse(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Return the root mean squared error."""
    error = as_column(label).cast("double") - as_column(prediction)
    return sqrt(avg(error * error))


def accuracy(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Return the fraction of rows where the prediction equals the label."""
    return avg((as_column(label) == as_column(prediction)).cast("double"))


def confusion_counts(label: ColumnLike, prediction: ColumnLike) -> dict[str, Column]:
    """Return the confusion matrix counts ``tp``, ``tn``, ``fp`` and ``fn`` for 0/1 labels and predictions."""
    outcomes = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}
    return {
        name: count_if(
            (as_column(label) == actual) & (as_column(prediction) == predicted)
        )
        for name, (actual, predicted) in outcomes.items()
    }


def p4_score(label: ColumnLike, margin: ColumnLike) -> Column:
    """Return ``4*TP*TN / (4*TP*TN + (TP+TN)*(FP+FN))`` for log-odds margins, or NULL for 0/0. Higher is better."""
    # Cast to double, because the products overflow 64 bits once the counts reach the billions.
    tp, tn, fp, fn = (
        count.cast("double")
        for count in confusion_counts(label, sigmoid_label(margin)).values()
    )
    return try_divide(4 * tp * tn, 4 * tp * tn + (tp + tn) * (fp + fn))


def p4_of_counts(tp: float, tn: float, fp: float, fn: float) -> float | None:
    """Return ``p4_score`` from precomputed confusion counts, or None for 0/0."""
    denominator = 4 * tp * tn + (tp + tn) * (fp + fn)
    return 4 * tp * tn / denominator if denominator else None


@dataclass(frozen=True)
class Metric:
    """An early stopping metric: an aggregate of (label, raw score) and whether to maximize it.

    A metric that depends only on ``confusion_counts`` can set ``of_counts`` to avoid a row per score and round.
    """

    aggregate: Callable[[ColumnLike, ColumnLike], Column]
    maximize: bool = False
    of_counts: Callable[[float, float, float, float], float | None] | None = None


RMSE = Metric(rmse)
P4 = Metric(p4_score, maximize=True, of_counts=p4_of_counts)
