"""Reshaping between wide and long formats.

Per-column statistics use the long format, so the query plan stays the same size regardless of the number
of columns, and a single table scan covers all of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    zeroifnull,
)

from tabwright.functions.base import (
    ColumnLike,
    all_not_null,
    constant_array,
    double_array,
    quoted,
    string_array,
)
from tabwright.operators.groups import aggregate_by_keys
from tabwright.operators.joins import join_lookup
from tabwright.operators.windows import with_ordinal
from tabwright.storage import checkpoint


def _unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    values: Column,
    keep_cols: Sequence[ColumnLike],
    value_name: str,
) -> DataFrame:
    exploded_df = df.select(*keep_cols, posexplode(values).alias("_index", value_name))
    return exploded_df.withColumn(
        "column_name", constant_array(columns)[F.col("_index")]
    ).drop("_index")


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``keep_cols``, a double ``value`` and ``column_name``."""
    return _unpivot_columns(df, columns, double_array(columns), keep_cols, "value")


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``keep_cols``, a string ``level`` and ``column_name``."""
    return _unpivot_columns(df, columns, string_array(columns), keep_cols, "level")


def unpivot_typed(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Unpivot to one row per input row and column, preserving data types.

    The result has ``column_name`` and one value column per data type; each row uses only the one for its type.
    Also returns a mapping from each input column to its value column.
    """
    types = list(dict.fromkeys(df.schema[name].dataType for name in columns))
    value_cols = [f"_value_{index}" for index in range(len(types))]
    column_mapping = {
        name: value_cols[types.index(df.schema[name].dataType)] for name in columns
    }

    def build_struct_sql(name: str) -> str:
        fields = ", ".join(
            f"{quoted(name) if col == column_mapping[name] else 'NULL'} AS {col}"
            for col in value_cols
        )
        return f"struct({fields})"

    long_df = _unpivot_columns(
        df,
        columns,
        expr(f"array({', '.join(map(build_struct_sql, columns))})"),
        (),
        "_cell",
    )
    return long_df.select("column_name", "_cell.*"), column_mapping


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    periods: Sequence[int] = (),
) -> DataFrame:
    """Unpivot a series stored across numeric columns into ``id_columns``, a 1-based ``position`` and ``value``.

    Rows with null values are retained. Each period ``k`` adds ``diff_k``, the value minus the one ``k``
    positions earlier, computed within the input row to avoid a shuffle.
    """
    exploded_df = df.select(*id_columns, double_array(columns).alias("_series")).select(
        "*", posexplode_outer("_series").alias("_index", "value")
    )
    index = F.col("_index")
    differences = [
        (F.col("value") - get("_series", index - period)).alias(f"diff_{period}")
        for period in periods
    ]
    return exploded_df.select(
        *id_columns, (index + 1).cast("long").alias("position"), "value", *differences
    )


def level_count_aggregates(column: str, levels: Sequence[str]) -> dict[str, Column]:
    """Build ``<level>_count`` aggregates for ``aggregate_by_keys``, so a pivot can share a shuffle with other stats."""
    return {f"{level}_count": count_if(F.col(column) == level) for level in levels}


def pivot_count(
    df: DataFrame, index: str, column: str, levels: Sequence[str] | None = None
) -> DataFrame:
    """Pivot to one row per ``index``, with a zero-filled ``<level>_count`` column for each level.

    If ``levels`` is omitted, they are inferred from the data, up to ``spark.sql.pivotMaxValues``. Use
    ``crosstab`` when the cardinality may exceed that limit.
    """
    if levels is not None:
        return aggregate_by_keys(df, [index], **level_count_aggregates(column, levels))
    wide_df = (
        df.filter(all_not_null([index, column])).groupBy(index).pivot(column).count()
    )
    # Rename by position because Spark resolves column names case-insensitively.
    level_by_alias = {f"_{i}": level for i, level in enumerate(wide_df.columns[1:])}
    counts = (
        zeroifnull(alias).alias(f"{level}_count")
        for alias, level in level_by_alias.items()
    )
    return wide_df.toDF(index, *level_by_alias).select(index, *counts)


def crosstab(
    df: DataFrame, index: str, column: str, output_column: str = "row_count"
) -> DataFrame:
    """Build a zero-filled contingency table in long format, pairing every observed ``index`` with every observed level.

    Levels get sequential ids that are generated for each ``index``, so they are never collected to the driver.
    """
    counts_df = checkpoint(
        aggregate_by_keys(df, [index, column], **{output_column: count("*")})
    )
    distinct_df = counts_df.select(lit(column).alias("_column"), column).distinct()
    levels_df = checkpoint(
        with_ordinal(distinct_df, ["_column"], [column], "_level").drop("_column")
    )
    level_ids = explode(sequence(lit(0).cast("long"), lit(levels_df.count() - 1)))
    grid_df = join_lookup(
        counts_df.select(index).distinct().withColumn("_level", level_ids),
        levels_df,
        ["_level"],
        "inner",
    )
    return grid_df.join(counts_df, [index, column], "left").select(
        index, column, coalesce(output_column, lit(0)).alias(output_column)
    )
