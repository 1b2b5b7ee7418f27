"""Strict parsing of raw CSV lines against a declared schema of numeric and date columns.

Spark's CSV reader accepts padded numbers, ``Infinity`` and lines truncated inside a quoted field.
Ingestion needs to quarantine those lines with their raw text and a rejection reason.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    isnull,
    regexp_replace,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from tabwright.functions.base import all_of, all_not_null, prevent_inlining
from tabwright.functions.scalar import null_as_false
from tabwright.storage import checkpoint

# The accepted text format for each supported data type.
_VALUE_PATTERNS = {
    LongType(): r"[+-]?[0-9]++",
    DoubleType(): r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    DateType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_QUOTED_FIELD_WITH_COMMA = r'(?<![^,])"[^",]*+,[^"]*+"(?![^,])'


class ParsedLines(NamedTuple):
    """The typed records, and the rejected lines with the rejection reason in a ``problem`` column."""

    good: DataFrame
    bad: DataFrame


def parse_records(
    lines_df: DataFrame,
    text_col: str,
    schema: StructType,
    required: Sequence[str] = (),
    store: bool = False,
) -> ParsedLines:
    """Parse CSV lines into typed records and rejected lines. Both keep the other columns of ``lines_df``.

    Fields may be double-quoted; empty fields and ``NaN`` become NULL. A line is rejected if it has the wrong
    number of fields, a value that is invalid for its column's type, or a NULL in a ``required`` column.
    Set ``store`` to parse eagerly and checkpoint the result when it will be read several times.
    """
    unsupported = [
        field.name for field in schema if field.dataType not in _VALUE_PATTERNS
    ]
    if unsupported:
        raise ValueError(
            f"Only bigint, double and date columns can be parsed strictly, not {unsupported}."
        )

    is_well_formed = col(text_col).rlike(
        _anchor_pattern(",".join(map(_field_pattern, schema)))
    )
    values = when(is_well_formed, split(regexp_replace(text_col, '"|NaN', ""), ","))
    record = struct(
        *(
            _cast_field(get("_values", i), field).alias(field.name)
            for i, field in enumerate(schema)
        )
    )
    parsed_df = lines_df.withColumn("_values", prevent_inlining(values)).withColumn(
        "_record", prevent_inlining(record)
    )
    parsed_df = parsed_df.select(*lines_df.columns, "_values", "_record.*")

    # A value can match the pattern and still fail the cast, e.g. February 30.
    cast_checks = {
        name: isnotnull(name) | (get("_values", i) == "")
        for i, name in enumerate(schema.names)
    }
    is_valid = all_of(cast_checks.values()) & all_not_null(required)
    rejection = when(
        ~null_as_false(is_valid),
        struct(
            text_col,
            _rejection_reason(text_col, schema, cast_checks, required).alias("problem"),
        ),
    )
    validated_df = parsed_df.withColumn("_rejection", prevent_inlining(rejection)).drop(
        text_col, "_values"
    )
    validated_df = checkpoint(validated_df) if store else validated_df
    rejected_df = (
        validated_df.filter(isnotnull("_rejection"))
        .select("*", "_rejection.*")
        .select(*lines_df.columns, "problem")
    )
    return ParsedLines(
        validated_df.filter(isnull("_rejection")).drop("_rejection"), rejected_df
    )


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


def _field_pattern(field: StructField) -> str:
    value_pattern = f"(?:{_VALUE_PATTERNS[field.dataType]}|NaN)?+"
    return f'(?>"{value_pattern}"|{value_pattern})'


def _cast_field(raw_value: Column, field: StructField) -> Column:
    value = when(raw_value != "", raw_value.try_cast(field.dataType))
    return (
        when(F.abs(value) < float("inf"), value)
        if field.dataType == DoubleType()
        else value
    )


def _rejection_reason(
    text_col: str,
    schema: StructType,
    cast_checks: dict[str, Column],
    required: Sequence[str],
) -> Column:
    """Return the first validation error for a line. Only rejected lines are checked field by field."""
    # No valid value contains a comma, so replace such quoted fields with an invalid placeholder before splitting.
    fields = split(regexp_replace(text_col, _QUOTED_FIELD_WITH_COMMA, "?"), ",")
    reason = when(size(fields) != len(schema), "wrong number of fields")
    for i, field in enumerate(schema):
        is_parseable = (
            fields[i].rlike(_anchor_pattern(_field_pattern(field)))
            & cast_checks[field.name]
        )
        reason = reason.when(~is_parseable, f"unreadable {field.name}")
    for name in required:
        reason = reason.when(isnull(name), f"missing {name}")
    return reason
