"""Skew-resistant equi-joins. NULL join keys never match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tabwright.functions.aggregates import total
from tabwright.functions.base import all_not_null, quoted
from tabwright.operators.columns import columns_of_type
from tabwright.session import get_broadcast_threshold, get_max_group_rows
from tabwright.storage import checkpoint

# Cap the number of salted keys because the list is broadcast. Any key beyond the cap accounts for less
# than 1/50,000 of the rows and is joined without salting.
_MAX_SALTED_KEYS = 50_000
_MAX_SALTS = 100_000
_MIN_SAMPLE_ROWS_PER_KEY = 1000


def stored_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates the size of ``df``: eight bytes per field, plus variable-length content."""
    lengths = [
        octet_length(name) for name in columns_of_type(df, StringType, BinaryType)
    ]
    lengths += [
        octet_length(to_json(name))
        for name in columns_of_type(df, ArrayType, MapType, StructType)
    ]
    return sum(map(total, lengths), count("*") * 8 * (len(df.columns) + 1))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the session's broadcast threshold."""
    return df.agg(stored_bytes(df)).first()[0] <= get_broadcast_threshold(
        df.sparkSession
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the per-task row limit, each with its estimated ``row_count``.

    Samples just enough rows to estimate a key at that limit to within a few percent, avoiding most of
    the shuffle. The estimate only affects how many salts a key gets, never the join result.
    """
    max_rows = get_max_group_rows(df.sparkSession)
    fraction = min(1.0, _MIN_SAMPLE_ROWS_PER_KEY / max_rows)
    sample = df.select(*keys).filter(all_not_null(keys)).sample(fraction, seed=0)
    return (
        sample.groupBy(*keys)
        .agg((count("*") / fraction).alias("row_count"))
        .filter(col("row_count") > max_rows)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left or semi shuffle join, salting the hot keys of ``df`` to distribute them across tasks.

    Lookup rows for hot keys are replicated once per salt; other keys are joined normally. The salt is
    derived from the input partition ID, so it separates even identical rows and is stable across task
    retries. Hot keys are detected on ``skewed_like`` if given, which is required for streaming input.
    """
    salts = least(
        ceil(col("row_count") / get_max_group_rows(df.sparkSession)), lit(_MAX_SALTS)
    ).cast("int")
    ranked_keys = find_hot_keys(
        df if skewed_like is None else skewed_like, keys
    ).orderBy(desc("row_count"))
    hot_keys = broadcast(
        checkpoint(
            ranked_keys.limit(_MAX_SALTED_KEYS).select(*keys, salts.alias("_salts"))
        )
    )

    salt_count = coalesce("_salts", lit(1))
    # NULL keys never match, so those rows do not need to be shuffled to the same partition.
    salt = when(all_not_null(keys), spark_partition_id() % salt_count).otherwise(
        spark_partition_id()
    )
    left = (
        df.join(hot_keys, list(keys), "left").withColumn("_salt", salt).drop("_salts")
    )
    right = lookup.join(hot_keys, list(keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return left.join(right.drop("_salts").hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    small: bool | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup with one or a few rows per key, using a broadcast join if it fits and ``salted_join`` otherwise.

    Unless ``small`` is given, the lookup is first scanned to estimate its size, so checkpoint it if it is
    expensive to compute. The columns of ``df`` come first, in their original order.
    """
    lookup_cols = (
        []
        if how == "left_semi"
        else [name for name in lookup.columns if name not in keys]
    )
    duplicate_cols = [name for name in lookup_cols if name in df.columns]
    if duplicate_cols:
        raise ValueError(
            f"Both tables have the columns {duplicate_cols}; rename or drop them first."
        )
    if fits_broadcast(lookup) if small is None else small:
        joined = df.join(broadcast(lookup), list(keys), how)
    else:
        joined = salted_join(df, lookup, keys, how, skewed_like)
    return joined.selectExpr(*map(quoted, [*df.columns, *lookup_cols]))


def left_join_lookup(
    df: DataFrame, lookup: DataFrame, on: str, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Left join the lookup's columns to ``df``, with NULL for unmatched rows."""
    return join_lookup(df, lookup, [on], "left", skewed_like=skewed_like)


def inner_join_lookup(
    df: DataFrame, lookup: DataFrame, on: str, columns: Sequence[str]
) -> DataFrame:
    """Inner join the selected lookup columns to ``df``, dropping unmatched rows."""
    return join_lookup(df, lookup.select(on, *columns), [on], "inner")


def semi_join_lookup(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Return the rows whose join key exists in ``lookup``."""
    return join_lookup(df, checkpoint(lookup.select(on).distinct()), [on], "left_semi")


def join_all(dfs: Sequence[DataFrame], on: str, how: str = "left") -> DataFrame:
    """Join DataFrames that each have one row per key. Inputs already aggregated on that key need no extra shuffle."""
    return reduce(lambda left, right: left.join(right, on, how), dfs)


def enrich_if_missing(
    entities: DataFrame, features: DataFrame, on: str, marker: str
) -> DataFrame:
    """Join per-entity features, unless the ``marker`` column indicates they are already present."""
    return (
        entities if marker in entities.columns else join_all([entities, features], on)
    )
