"""Aggregates over an ordered series, such as one entity's daily means.

They use the position columns added by ``operators.windows.with_series_positions`` and the first differences
added by ``operators.windows.with_steps``, so they all share one window sort.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, max_by, min_by, when

from tabwright.functions.base import ColumnLike, as_column

FROM_START = "from_start"
FROM_END = "from_end"


def peak_flag_name(diff_col: str) -> str:
    """Return the name of the column that flags the rows with the largest difference in their series."""
    return f"{diff_col}_is_largest"


def first_in_series(column: ColumnLike) -> Column:
    """Return the value in the first row, even if it is NULL."""
    return min_by(column, FROM_START)


def last_in_series(column: ColumnLike) -> Column:
    """Return the value in the last row, even if it is NULL."""
    return max_by(column, FROM_START)


def head_mean(column: ColumnLike, num_rows: int) -> Column:
    """Return the mean of the non-null values in the first ``num_rows`` rows."""
    return avg(when(col(FROM_START) < num_rows, as_column(column)))


def tail_mean(column: ColumnLike, num_rows: int) -> Column:
    """Return the mean of the non-null values in the last ``num_rows`` rows."""
    return avg(when(col(FROM_END) < num_rows, as_column(column)))


def max_jump(diff_col: str, threshold: float, inclusive: bool = True) -> Column:
    """Return the largest increase if it is above the threshold (or equal to it, when ``inclusive``), else 0."""
    max_diff = F.max(diff_col)
    return when(
        max_diff >= threshold if inclusive else max_diff > threshold, max_diff
    ).otherwise(0.0)


def value_at_max_step(diff_col: str, value_col: ColumnLike) -> Column:
    """Return ``value_col`` from the earliest row with the largest ``diff_col``, or NULL if there are no differences."""
    # Ordering by a struct of difference and position would avoid the flag, but prevents hash aggregation.
    return min_by(value_col, when(col(peak_flag_name(diff_col)), col(FROM_START)))


def max_jump_position(diff_col: str) -> Column:
    """Return the 0-based position of the row with the largest ``diff_col`` (no threshold), or -1 if there is none."""
    return coalesce(value_at_max_step(diff_col, FROM_START), lit(-1))


def value_at_max_jump(diff_col: str, value_col: ColumnLike, threshold: float) -> Column:
    """Return the numeric ``value_col`` at the largest difference if that difference meets the threshold, else 0."""
    return when(
        F.max(diff_col) >= threshold, value_at_max_step(diff_col, value_col)
    ).otherwise(0)
