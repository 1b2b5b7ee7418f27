"""Helpers for writing expressions, including ones over hundreds of columns."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    expr,
    from_json,
    isnotnull,
    lit,
)

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. The result is true if there are none."""
    return reduce(and_, conditions, lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where none of the columns is NULL."""
    return all_of(isnotnull(column) for column in columns)


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expression so that Catalyst cannot inline it. The result must be selected at the top level.

    Otherwise, predicate pushdown copies a derived column's expression into the filter. That repeats expensive
    work, and planning takes exponential time if the expression references many other derived columns.
    """
    return explode_outer(array(expression))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Sequence, element_type: str = "string") -> Column:
    """Build an array literal. It is sent to the JVM as one JSON string, whereas ``lit`` makes a call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def number(column: str) -> Column:
    """Cast a column to double, converting NaN to NULL. The name is treated as a literal identifier."""
    return expr(_cast_double_sql(column))


def double_array(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles, converting NaN to NULL."""
    elements = ", ".join(map(_cast_double_sql, columns))
    return expr(f"CAST(array({elements}) AS ARRAY<DOUBLE>)")


def string_array(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of strings."""
    elements = ", ".join(f"CAST({quoted(column)} AS STRING)" for column in columns)
    return expr(f"CAST(array({elements}) AS ARRAY<STRING>)")


def _cast_double_sql(column: str) -> str:
    return f"nanvl(CAST({quoted(column)} AS DOUBLE), NULL)"
