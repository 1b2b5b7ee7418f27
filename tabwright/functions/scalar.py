"""Row-level feature expressions. None of them fails on NULL or out-of-range input."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    least,
    lit,
    log,
    rint,
    signum,
    sqrt,
    when,
)

from tabwright.functions.base import ColumnLike, all_of, as_column

# Year-month-day, one space, hour:minute; zero padding is optional.
MINUTE_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}"
)

_MIN_PROBABILITY = 1e-300


def null_as_false(condition: Column) -> Column:
    """Coalesce a NULL condition to false, so that its negation keeps rows with missing values."""
    return coalesce(condition, lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or NULL."""
    return null_as_false(condition).cast("long")


def threshold_label(
    column: ColumnLike, threshold: float, above: str, other: str
) -> Column:
    """Return ``above`` for values strictly above the threshold and ``other`` for the rest, including NULLs."""
    return when(as_column(column) > threshold, above).otherwise(other)


def rule_classify(upper_bounds: Mapping[str, float]) -> Column:
    """Return 1 where every named column is strictly below its bound, else 0."""
    return flag(all_of(col(name) < bound for name, bound in upper_bounds.items()))


def truncate(column: ColumnLike) -> Column:
    """Truncate a number toward zero, returning NULL if the result overflows 64 bits."""
    value = as_column(column)
    return when(value < 2.0**63, value.try_cast("long"))


def conditional_scale(
    column: ColumnLike, condition: Column, yes: float, no: float
) -> Column:
    """Multiply by ``yes`` where the condition is true and by ``no`` otherwise, then truncate to an integer."""
    return truncate(as_column(column) * when(condition, yes).otherwise(no))


def parse_timestamp(
    column: ColumnLike, pattern: str = MINUTE_TIMESTAMP_PATTERN
) -> Column:
    """Parse a year-first string to a timestamp without a time zone.

    The result is NULL unless the whole string matches the regular expression ``pattern`` and is a valid timestamp.
    """
    text = as_column(column)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast("timestamp_ntz"))


def product_residual(a: ColumnLike, b: ColumnLike, c: ColumnLike) -> Column:
    """Return ``a * b - c`` in double precision."""
    return as_column(a).cast("double") * as_column(b) - as_column(c)


def signed_log(column: ColumnLike) -> Column:
    """Return ``ln|x| * sign(x)``, or NULL at 0. Between -1 and 1 the result has the opposite sign to x."""
    return log(F.abs(column)) * signum(column)


def round_half_even(column: ColumnLike, decimals: int) -> Column:
    """Round the scaled binary value half to even, like NumPy: to two decimals, 0.125 is 0.12 and 1.015 is 1.01."""
    scale = 10.0**decimals
    return rint(as_column(column) * scale) / scale


def radius(x: ColumnLike, y: ColumnLike, decimals: int = 2) -> Column:
    """Return the rounded Euclidean distance of a point from the origin."""
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    return round_half_even(sqrt(x * x + y * y), decimals)


def sigmoid(margin: ColumnLike) -> Column:
    """Convert log-odds to a probability. Extreme margins give exactly 0 or 1, never NaN."""
    probability = 1 / (1 + exp(-as_column(margin)))
    return when(probability < _MIN_PROBABILITY, 0.0).otherwise(probability)


def sigmoid_label(margin: ColumnLike, threshold: float = 0.5) -> Column:
    """Return 1 where the margin's probability is strictly above the threshold, else 0. A NULL margin gives NULL.

    The comparison is done in log-odds space, so rounding cannot move a tiny margin onto the threshold.
    """
    return (as_column(margin) > math.log(threshold / (1 - threshold))).cast("long")


def bin_index(
    column: ColumnLike, low: ColumnLike, high: ColumnLike, num_bins: int
) -> Column:
    """Return a value's 0-based equal-width bin. The last bin is right-inclusive, and an empty range has only bin 0."""
    value = as_column(column)
    low = as_column(low)
    high = as_column(high)
    index = least(floor(num_bins * (value - low) / (high - low)), lit(num_bins - 1))
    return when(value.isNotNull(), when(high > low, index).otherwise(0))
