"""Column profiling. Profiles process all columns together and return one row per column, or per column and level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    try_divide,
    when,
    zeroifnull,
)

from tabwright.functions.aggregates import sample_std, total
from tabwright.functions.base import all_of, constant_array, number, quoted
from tabwright.functions.sketches import approx_distinct, approx_quantiles
from tabwright.operators.columns import numeric_columns
from tabwright.operators.groups import aggregate_by_keys
from tabwright.operators.quantiles import Quantile
from tabwright.operators.reshape import (
    unpivot_categorical,
    unpivot_numeric,
    unpivot_typed,
)
from tabwright.operators.rows import create_small_df
from tabwright.operators.windows import with_ordinal

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def exact_quartiles(column: str) -> dict[str, Quantile]:
    """Return exact ``q1``, ``median`` and ``q3`` aggregates for ``aggregate_by_keys``."""
    return {name: Quantile(column, fraction) for name, fraction in QUARTILES.items()}


def approx_quartiles(column: str, rank_error: float) -> dict[str, Column]:
    """Estimate ``q1``, ``median`` and ``q3`` from a single sketch, each accurate to ``rank_error * n`` ranks."""
    estimates = approx_quantiles(column, list(QUARTILES.values()), rank_error)
    return {name: estimates[index] for index, name in enumerate(QUARTILES)}


def add_empty_column_stats(
    stats_df: DataFrame, columns: Sequence[str], count_columns: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each column missing from ``stats_df``, with 0 in ``count_columns`` and NULL elsewhere."""
    names_df = create_small_df(
        stats_df.sparkSession, zip(columns), "column_name string"
    )
    return names_df.join(broadcast(stats_df), "column_name", "left").fillna(
        0, list(count_columns)
    )


def column_statistics(
    df: DataFrame, columns: Sequence[str], /, **statistics: Column | Quantile
) -> DataFrame:
    """Compute the named statistics for each numeric column over its non-null values, exposed as ``value``."""
    sizes_df = df.agg(count("*").alias("row_count")).withColumn(
        "column_name", explode(constant_array(columns))
    )
    return aggregate_by_keys(
        unpivot_numeric(df, columns).filter(isnotnull("value")),
        ["column_name"],
        sizes_df,
        **statistics,
    )


def table_overview(df: DataFrame) -> DataFrame:
    """Return each column's 1-based ``position`` and ``data_type``, along with the table's ``row_count``."""
    fields = [
        {"column_name": name, "position": i, "data_type": dtype}
        for i, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    field_array = constant_array(
        fields, "struct<column_name: string, position: bigint, data_type: string>"
    )
    return df.agg(count("*").alias("row_count")).select(
        inline(field_array), "row_count"
    )


def describe(
    df: DataFrame, columns: Sequence[str], quartiles: bool = True
) -> DataFrame:
    """Compute exact ``value_count``, ``mean``, sample ``std``, ``min``, quartiles and ``max`` for numeric columns."""
    stats_df = column_statistics(
        df,
        columns,
        value_count=count("*"),
        mean=avg("value"),
        std=sample_std("value"),
        min=F.min("value"),
        **(exact_quartiles("value") if quartiles else {}),
        max=F.max("value"),
    )
    return add_empty_column_stats(stats_df, columns, ["value_count"])


def approx_describe(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute exact ``value_count``, ``min`` and ``max`` plus approximate distinct count and quartiles in one pass."""
    stats_df = column_statistics(
        df,
        columns,
        value_count=count("*"),
        distinct_estimate=approx_distinct("value"),
        min=F.min("value"),
        **approx_quartiles("value", rank_error),
        max=F.max("value"),
    )
    return add_empty_column_stats(
        stats_df, columns, ["value_count", "distinct_estimate"]
    )


def column_quality(df: DataFrame) -> DataFrame:
    """Count nulls, distinct values and zeros for every column, regardless of type, in a single scan.

    The result has ``row_count``, ``null_count``, ``null_percent``, the exact ``distinct_count`` of non-null
    values, ``distinct_ratio`` (distinct count over row count) and, for numeric columns, ``zero_count``.
    """
    long_df, _ = unpivot_typed(df, df.columns)
    return _quality_counts(df, long_df.groupBy(*long_df.columns).count())


def null_profile(df: DataFrame) -> DataFrame:
    """Compute the ``column_quality`` metrics without distinct counts, so only additive aggregates are needed."""
    numeric_cols = numeric_columns(df)
    zero_sql = [
        f"count_if({quoted(name)} = 0)" if name in numeric_cols else "bigint(NULL)"
        for name in df.columns
    ]
    counters = [
        f"struct(count({quoted(name)}) AS filled, {expr} AS zeros)"
        for name, expr in zip(df.columns, zero_sql)
    ]
    totals_df = df.selectExpr(
        "count(*) AS row_count", f"array({', '.join(counters)}) AS counters"
    )
    null_count = col("row_count") - col("col.filled")
    return totals_df.select("row_count", posexplode_outer("counters")).select(
        constant_array(df.columns)[col("pos")].alias("column_name"),
        "row_count",
        null_count.alias("null_count"),
        try_divide(100.0 * null_count, "row_count").alias("null_percent"),
        col("col.zeros").alias("zero_count"),
    )


def cardinality(df: DataFrame) -> DataFrame:
    """Return each column's ``distinct_count`` and ``distinct_ratio``, as computed by ``column_quality``."""
    return column_quality(df).select("column_name", "distinct_count", "distinct_ratio")


def _quality_counts(df: DataFrame, frequency_df: DataFrame) -> DataFrame:
    """Compute quality metrics from the distinct ``unpivot_typed`` rows of ``df``, each weighted by its ``count``."""
    values_df = frequency_df.drop("column_name", "count")
    frequency = col("count")
    is_null = all_of(map(isnull, values_df.columns))
    is_zero = coalesce(
        *(col(value_col) == 0 for value_col in numeric_columns(values_df)), lit(False)
    )
    counts = {
        "row_count": F.sum(frequency),
        "null_count": F.sum(when(is_null, frequency)),
        "distinct_count": count_if(~is_null),
        "zero_count": F.sum(when(is_zero, frequency)),
    }
    is_numeric = array_contains(constant_array(numeric_columns(df)), col("column_name"))
    return add_empty_column_stats(
        aggregate_by_keys(frequency_df, ["column_name"], **counts),
        df.columns,
        list(counts),
    ).select(
        "column_name",
        "row_count",
        "null_count",
        try_divide(100.0 * col("null_count"), "row_count").alias("null_percent"),
        "distinct_count",
        zeroifnull(try_divide("distinct_count", "row_count")).alias("distinct_ratio"),
        when(is_numeric, col("zero_count")).alias("zero_count"),
    )


def duplicate_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row with ``row_count`` and ``duplicate_count``, the redundant rows by ``columns`` (default: all)."""
    counts = df.groupBy(*map(quoted, df.columns if columns is None else columns)).agg(
        count("*").alias("_copies")
    )
    return counts.agg(
        total("_copies").alias("row_count"),
        total(col("_copies") - 1).alias("duplicate_count"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null ``value`` with its ``row_count`` and per-column ``rank`` (count descending, then value)."""
    counts_df = aggregate_by_keys(
        unpivot_categorical(df, columns), ["column_name", "level"], row_count=count("*")
    )
    ranked_df = with_ordinal(
        counts_df, ["column_name"], [desc("row_count"), "level"], "rank"
    )
    return ranked_df.withColumn("rank", col("rank") + 1).withColumnRenamed(
        "level", "value"
    )


def count_value_combinations(
    df: DataFrame, columns: Sequence[str], output_column: str = "row_count"
) -> DataFrame:
    """Count rows for each observed combination of ``columns``, treating NULL as a value."""
    return df.groupBy(*columns).agg(count("*").alias(output_column))


def target_mean_by_category(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute ``row_count`` and ``target_mean`` for every non-null ``level`` of each column."""
    long_df = unpivot_categorical(df, columns, [number(target).alias("target")])
    return aggregate_by_keys(
        long_df,
        ["column_name", "level"],
        row_count=count("*"),
        target_mean=avg("target"),
    )
