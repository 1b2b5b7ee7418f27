"""Association measures for columns of any type, using contingency tables. Numeric columns use equal-width bins."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    cbrt,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    pandas_udf,
    row_number,
    sqrt,
    try_divide,
    when,
)

from tabwright.kernels.phi_k import TOLERANCE, solve_correlations
from tabwright.operators.distributions import pair_counts
from tabwright.operators.groups import aggregate_by_keys
from tabwright.operators.joins import fits_broadcast, join_lookup
from tabwright.operators.rows import create_small_df
from tabwright.operators.windows import ordered_window
from tabwright.storage import checkpoint

_PAIR_COLUMNS = ["column_a", "column_b"]


def independence_tests(
    df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 10
) -> DataFrame:
    """Compute ``pair_count``, ``levels_a``, ``levels_b``, ``dof``, ``chi_square`` and ``g_statistic`` per pair.

    Both test statistics are NULL when ``dof`` is 0. Contingency tables stay sparse and distributed: only observed
    cells are stored, and empty cells are accounted for through the known sum of the expected counts.
    """
    cells = checkpoint(pair_counts(df, pairs, bins))
    can_broadcast = fits_broadcast(cells)
    with_marginals = cells
    for side in "ab":
        level_keys = [*_PAIR_COLUMNS, f"level_{side}"]
        marginals = aggregate_by_keys(
            cells, level_keys, **{f"total_{side}": F.sum("row_count").cast("double")}
        )
        with_marginals = join_lookup(
            with_marginals, marginals, level_keys, "inner", small=can_broadcast
        )
    totals = aggregate_by_keys(cells, _PAIR_COLUMNS, total=F.sum("row_count"))

    observed = col("row_count")
    expected = col("total_a") * col("total_b") / col("total")
    tests = aggregate_by_keys(
        with_marginals.join(broadcast(totals), _PAIR_COLUMNS),
        _PAIR_COLUMNS,
        pair_count=F.sum(observed),
        # Observed / marginal sums to 1 within each level, so the overall sum is the number of levels.
        **{
            f"levels_{side}": F.round(F.sum(observed / col(f"total_{side}"))).cast(
                "long"
            )
            for side in "ab"
        },
        chi_square=F.sum(observed * (observed - expected) / expected),
        g_statistic=2 * F.sum(observed * log(observed / expected)),
    )

    all_pairs = create_small_df(
        df.sparkSession, pairs, "column_a string, column_b string"
    )
    tests = all_pairs.join(broadcast(tests), _PAIR_COLUMNS, "left").fillna(
        0, ["pair_count", "levels_a", "levels_b"]
    )
    dof = when(
        col("pair_count") > 0, (col("levels_a") - 1) * (col("levels_b") - 1)
    ).otherwise(0)
    statistics = {
        name: when(dof > 0, greatest(name, lit(0.0)))
        for name in ("chi_square", "g_statistic")
    }
    return tests.withColumns({"dof": dof, **statistics})


def phi_k(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    bins: int = 10,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``pair_count``, ``chi_square`` and ``phi_k`` (from 0 to 1, accurate to ``tolerance``) for each pair."""
    max_chi_square = col("pair_count").cast("double") * (
        least("levels_a", "levels_b") - 1
    )
    chi_square = col("chi_square")
    noise_floor = col("dof")
    scaled_chi_square = (
        when(chi_square <= noise_floor, 0.0)
        .when(chi_square >= max_chi_square, 1.0)
        .otherwise(try_divide(chi_square - noise_floor, max_chi_square - noise_floor))
    )
    solve_udf = pandas_udf(
        lambda ratios, rows, cols: solve_correlations(ratios, rows, cols, tolerance),
        "double",
    )
    correlation = solve_udf(scaled_chi_square, "levels_a", "levels_b")
    return independence_tests(df, pairs, bins).select(
        *_PAIR_COLUMNS, "pair_count", "chi_square", correlation.alias("phi_k")
    )


def phi_k_matrix(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute ``phi_k`` for every unordered pair of columns, with the one listed first as ``column_a``."""
    return phi_k(df, list(combinations(columns, 2)), bins)


def association_significance(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    bins: int = 10,
    tie_decimals: int = 9,
) -> DataFrame:
    """Run a G-test of each feature against each target and rank by ascending Wilson-Hilferty ``z_score``.

    Scores that are equal when rounded to ``tie_decimals`` are ranked by feature name.
    """
    tests = independence_tests(df, list(product(targets, features)), bins)
    dof = col("dof")
    variance = 2 / (9 * dof)
    z_score = (cbrt(col("g_statistic") / dof) - 1 + variance) / sqrt(variance)
    scored = tests.select(
        col("column_a").alias("target"),
        col("column_b").alias("feature"),
        "dof",
        coalesce("g_statistic", lit(0.0)).alias("g_statistic"),
        when(dof > 0, z_score).otherwise(0.0).alias("z_score"),
    )
    rank_window = ordered_window(
        ["target"], [F.round("z_score", tie_decimals), "feature"]
    )
    return scored.withColumn("rank", row_number().over(rank_window).cast("long"))
