"""Aggregate expressions with a fixed-size aggregation buffer.

They support map-side partial aggregation, so any number of them share one shuffle and a hot key shuffles one
row per input partition. Use them with ``aggregate_by_keys``, ``with_group_stats`` or a plain ``agg``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count_if,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tabwright.functions.base import ColumnLike, as_column
from tabwright.functions.scalar import flag


def total(column: ColumnLike) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def varies(column: ColumnLike) -> Column:
    """Return whether there are at least two distinct non-null values, or NULL if there are none."""
    return F.min(column) < F.max(column)


def sample_std(column: ColumnLike) -> Column:
    """Return the sample standard deviation: NULL for fewer than two values, and exactly 0 for a constant column."""
    return stddev_samp(column) * varies(column).cast("double")


def min_max_ratio(column: ColumnLike) -> Column:
    """Return ``min / max``, or NULL if the maximum is 0."""
    return try_divide(F.min(column), F.max(column))


def relative_range(column: ColumnLike) -> Column:
    """Return ``(max - min) / mean``, or NULL if the mean is 0."""
    return try_divide(F.max(column) - F.min(column), avg(column))


def count_above(column: ColumnLike, threshold: float) -> Column:
    """Count the values strictly above the threshold."""
    return count_if(as_column(column) > threshold)


def sum_above(column: ColumnLike, threshold: float) -> Column:
    """Return the sum of the values strictly above the threshold, or 0 if there are none."""
    value = as_column(column)
    return total(when(value > threshold, value))


def count_near_zero(column: ColumnLike, tolerance: float) -> Column:
    """Count the values whose magnitude is strictly below the tolerance."""
    return count_if(F.abs(column) < tolerance)


def exceeds(column: ColumnLike, threshold: float) -> Column:
    """Return 1 if any value is strictly above the threshold, else 0."""
    return flag(F.max(column) > threshold)


def pearson(x: ColumnLike, y: ColumnLike) -> Column:
    """Return the Pearson correlation over rows where both values are non-null.

    The result is NULL if either column is constant on those rows, a case in which ``corr`` fails.
    """
    x, y = as_column(x), as_column(y)
    both_vary = varies(when(y.isNotNull(), x)) & varies(when(x.isNotNull(), y))
    correlation = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    return when(both_vary, clip_correlation(correlation))


def clip_correlation(correlation: Column) -> Column:
    """Clip a correlation to [-1, 1] to correct for floating-point rounding error."""
    return when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)
