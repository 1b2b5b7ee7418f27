"""Expressions over a fixed-length series in an array column. They need no shuffle, so they also run on streams."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from tabwright.functions.base import ColumnLike


def array_diffs(values: ColumnLike, period: int = 1) -> Column:
    """Return the differences between elements ``period`` positions apart, skipping pairs that contain a NULL."""
    shifted = F.slice(values, period + 1, F.size(values))
    return array_compact(zip_with(values, shifted, lambda prev, curr: curr - prev))


def array_mean(values: ColumnLike) -> Column:
    """Return the mean of an array without NULLs, or NULL if it is empty."""
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, value: acc + value), F.size(values)
    )


def array_std(values: ColumnLike) -> Column:
    """Return the sample standard deviation of an array without NULLs, or NULL for fewer than two elements."""
    size, mean = F.size(values), array_mean(values)

    # Store the mean in the accumulator; referencing it inside the lambda would recompute it per element.
    def add_squared_deviation(acc: Column, value: Column) -> Column:
        delta = value - acc["mean"]
        return struct(
            acc["mean"].alias("mean"), (acc["squares"] + delta * delta).alias("squares")
        )

    initial = struct(mean.alias("mean"), lit(0.0).alias("squares"))
    return when(
        size > 1,
        sqrt(aggregate(values, initial, add_squared_deviation)["squares"] / (size - 1)),
    )


def array_count_near_zero(values: ColumnLike, tolerance: float) -> Column:
    """Count the elements whose magnitude is strictly below the tolerance."""
    return F.size(F.filter(values, lambda value: F.abs(value) < tolerance)).cast("long")
