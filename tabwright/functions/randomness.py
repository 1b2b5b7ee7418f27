"""Seeded random values that are a pure function of a row's id.

Unlike Spark's ``rand`` and ``sample``, these do not depend on partitioning. Draws with different
``purpose`` strings are independent, so inner folds do not repeat outer folds under the same seed.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from tabwright.functions.base import ColumnLike

DEFAULT_SEED = 42


def row_hash(row_id: ColumnLike, seed: int, purpose: str) -> Column:
    """Hash the row id, salted with the seed and purpose, to a uniformly distributed signed 64-bit integer."""
    return xxhash64(lit(f"{purpose}:{seed}"), row_id)


def uniform(row_id: ColumnLike, seed: int, purpose: str) -> Column:
    """A uniform draw strictly between 0 and 1."""
    return (shiftrightunsigned(row_hash(row_id, seed, purpose), 12) + 0.5) / 2.0**52


def uniform_integer(
    row_id: ColumnLike, seed: int, purpose: str, low: int, high: int
) -> Column:
    """Sample an integer uniformly from ``low`` (inclusive) to ``high`` (exclusive)."""
    return pmod(row_hash(row_id, seed, purpose), lit(high - low)) + low


def normal(
    row_id: ColumnLike, seed: int, purpose: str, mean: float = 0.0, std: float = 1.0
) -> Column:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(row_id, seed, f"{purpose}/length")))
    angle = math.tau * uniform(row_id, seed, f"{purpose}/angle")
    return mean + std * radius * cos(angle)


def weighted_choice(
    row_id: ColumnLike, seed: int, purpose: str, weights: Mapping[str | int, float]
) -> Column:
    """Sample a key of ``weights`` with probability proportional to its weight."""
    *cum_weights, total_weight = accumulate(weights.values())
    draw = uniform(row_id, seed, purpose) * total_weight
    index = sum(
        ((draw >= cum_weight).cast("int") for cum_weight in cum_weights), lit(0)
    )
    return lit(list(weights))[index]
