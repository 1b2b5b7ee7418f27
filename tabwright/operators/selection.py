"""Feature selection: detect uninformative features from summary statistics or by comparison with random probes."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp, when

from tabwright.functions.aggregates import varies
from tabwright.functions.randomness import DEFAULT_SEED, normal, weighted_choice
from tabwright.functions.scalar import null_as_false
from tabwright.operators.columns import project
from tabwright.operators.profiling import column_statistics, add_empty_column_stats

# A probe is any generator from ``functions.randomness`` with its distribution parameters bound.
DEFAULT_PROBES = {
    "random_norm": partial(normal, mean=4.0, std=1.5),
    "random_cat": partial(
        weighted_choice, weights={"A": 0.2, "B": 0.3, "C": 0.45, "D": 0.05}
    ),
}


def add_random_probes(
    df: DataFrame,
    id_column: str,
    probes: Mapping[str, Callable[[str, int, str], Column]] = DEFAULT_PROBES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add random noise columns to serve as a baseline for feature importance."""
    return df.withColumns(
        {name: generate(id_column, seed, name) for name, generate in probes.items()}
    )


def screen_by_probes(
    df: DataFrame, score_column: str, probes: Collection[str] = tuple(DEFAULT_PROBES)
) -> DataFrame:
    """Add ``is_probe`` and ``beats_probes`` to a feature importance table with one row per ``feature``.

    ``beats_probes`` is true when a feature's score is strictly greater than the highest probe score.
    """
    is_probe = col("feature").isin(list(probes))
    max_probe_score = F.max(when(is_probe, col(score_column))).over(
        Window.partitionBy()
    )
    return df.withColumns(
        {
            "is_probe": is_probe,
            "beats_probes": null_as_false(col(score_column) > max_probe_score),
        }
    )


def flag_uninformative_columns(
    df: DataFrame,
    columns: Sequence[str],
    max_abs_mean: float = 0.09,
    max_std: float = 1.09,
    margin: float = 0.0,
) -> DataFrame:
    """Return ``is_constant``, ``is_standard_noise`` and ``kept`` (true if neither applies) for each column.

    A column is constant if it has at most one distinct value. It is standard noise if its absolute mean and sample
    standard deviation are both more than ``margin`` below their thresholds. The standard deviation has no lower bound.
    """
    flags_df = column_statistics(
        df,
        columns,
        varies=varies("value"),
        noisy=(F.abs(avg("value")) < max_abs_mean - margin)
        & (stddev_samp("value") < max_std - margin),
    )
    is_constant = ~null_as_false(col("varies"))
    is_noise = null_as_false(col("noisy"))
    return add_empty_column_stats(flags_df, columns).select(
        "column_name",
        is_constant.alias("is_constant"),
        is_noise.alias("is_standard_noise"),
        (~is_constant & ~is_noise).alias("kept"),
    )


def drop_flagged_columns(
    df: DataFrame, flags_df: DataFrame, condition: Column
) -> DataFrame:
    """Drop the columns whose row in ``flags_df`` matches ``condition``. Columns not listed there are kept."""
    return project(
        df,
        drop={
            row["column_name"]
            for row in flags_df.filter(condition).select("column_name").collect()
        },
    )
