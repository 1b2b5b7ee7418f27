"""Approximate aggregates with a small, mergeable state. They trade accuracy for a single pass over the data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from tabwright.functions.base import ColumnLike


def approx_distinct(column: ColumnLike, precision: int = 14) -> Column:
    """Count distinct non-null values using HyperLogLog, with a standard error of ``1.04 / sqrt(2 ** precision)``.

    Unlike ``approx_count_distinct``, the sketch starts sparse, which keeps state small with millions of small groups.
    """
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, precision))


def approx_quantiles(
    column: ColumnLike, probabilities: float | Sequence[float], relative_error: float
) -> Column:
    """Return an approximate quantile, or an array of them, accurate to within ``relative_error * n`` ranks."""
    return percentile_approx(column, probabilities, math.ceil(2 / relative_error))
