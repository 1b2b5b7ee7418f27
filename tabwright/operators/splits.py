"""Random, unstratified splits with exact sizes.

Rows are ordered by a hash of their unique id and split at the required ranks. Only the boundary hashes
are looked up, so assigning a split is a per-row comparison and the table is never shuffled.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, shiftright, struct, when

from tabwright.functions.randomness import DEFAULT_SEED, row_hash

_HASH_BITS = 64
_BITS_PER_PASS = 10


def holdout_split(
    df: DataFrame, id_column: str, share: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``held_out`` flag that is true for exactly ``ceil(share * n)`` of the ``n`` rows."""
    if not 0 < share < 1:
        raise ValueError(
            f"The held-out share must lie strictly between 0 and 1, got {share}."
        )
    split_index = _split_index(
        df,
        row_hash(id_column, seed, "holdout"),
        [Fraction(share).limit_denominator(10**9)],
    )
    return df.withColumn("held_out", split_index == 0)


def holdout_parts(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout sets from a ``holdout_split`` result."""
    return split_df.filter(~col("held_out")), split_df.filter("held_out")


def kfold(
    df: DataFrame,
    id_column: str,
    folds: int = 3,
    seed: int = DEFAULT_SEED,
    output_column: str = "fold",
) -> DataFrame:
    """Add a 0-based fold number. Fold sizes differ by at most one; different column names give independent splits."""
    return df.withColumn(
        output_column, _fold_number(df, id_column, folds, seed, output_column)
    )


def nested_folds(
    df: DataFrame,
    id_column: str,
    n_outer: int = 3,
    n_inner: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per id and ``outer_fold``, with ``is_validation`` and, for training rows, ``inner_fold``.

    The assignments match those used by ``models.search.nested_search`` with the same seed.
    """
    folds_df = kfold(df.select(id_column), id_column, n_outer, seed)

    def build_fold_assignment(outer_fold: int) -> Column:
        is_training = col("fold") != outer_fold
        inner_fold = _fold_number(
            folds_df.filter(is_training), id_column, n_inner, seed, "inner_fold"
        )
        return struct(
            lit(outer_fold).cast("long").alias("outer_fold"),
            (~is_training).alias("is_validation"),
            when(is_training, inner_fold).alias("inner_fold"),
        )

    return folds_df.select(
        id_column, inline(array(*map(build_fold_assignment, range(n_outer))))
    )


def _fold_number(
    df: DataFrame, id_column: str, folds: int, seed: int, salt: str
) -> Column:
    if folds < 2:
        raise ValueError(f"At least two folds are needed, got {folds}.")
    return _split_index(
        df,
        row_hash(id_column, seed, salt),
        [Fraction(fold, folds) for fold in range(1, folds)],
    )


def _split_index(
    df: DataFrame, hash_expr: Column, fractions: Sequence[Fraction]
) -> Column:
    """Return each row's split index: the number of boundaries below its hash, given cumulative ``fractions``."""
    boundaries = _find_boundary_hashes(df.select(hash_expr.alias("hash")), fractions)
    return sum(
        ((hash_expr > boundary).cast("long") for boundary in boundaries),
        lit(0).cast("long"),
    )


def _find_boundary_hashes(
    hashes_df: DataFrame, fractions: Sequence[Fraction]
) -> list[int]:
    """Find the ``ceil(fraction * n)``-th smallest hash for each fraction using radix selection.

    Each pass extends the hash prefix by ten bits and counts rows only in buckets that contain a boundary. It
    collects about a thousand counts per boundary, and a trillion rows take four passes over the id column.
    """
    shift = _HASH_BITS - _BITS_PER_PASS
    counts = _bucket_counts(hashes_df, shift)
    if not counts:
        return []
    boundaries = [
        _find_bucket_for_rank(counts, math.ceil(fraction * sum(counts.values())))
        for fraction in fractions
    ]
    while shift:
        boundary_buckets = [bucket for bucket, _ in boundaries]
        candidates_df = hashes_df.filter(
            shiftright("hash", shift).isin(boundary_buckets)
        )
        can_collect = (
            max(counts[bucket] for bucket in boundary_buckets) <= 2**_BITS_PER_PASS
        )
        step_bits = shift if can_collect else min(shift, _BITS_PER_PASS)
        shift -= step_bits
        counts = _bucket_counts(candidates_df, shift)
        boundaries = [
            _find_bucket_for_rank(
                {
                    child: size
                    for child, size in counts.items()
                    if child >> step_bits == bucket
                },
                rank,
            )
            for bucket, rank in boundaries
        ]
    return [bucket for bucket, _ in boundaries]


def _bucket_counts(hashes_df: DataFrame, shift: int) -> dict[int, int]:
    return dict(hashes_df.groupBy(shiftright("hash", shift)).count().collect())


def _find_bucket_for_rank(counts: dict[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the given 1-based rank, and the relative rank within that bucket."""
    for bucket in sorted(counts):
        if rank <= counts[bucket]:
            return bucket, rank
        rank -= counts[bucket]
    raise RuntimeError("The table changed while it was being split.")
