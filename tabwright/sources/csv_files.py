"""Read and write RFC 4180 CSV with a header: quotes are doubled, and nothing is trimmed or backslash-escaped."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tabwright.operators.columns import nan_to_null
from tabwright.storage import exists

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A multiline CSV file is not splittable and is read by a single task, so cap the size of output files.
_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class CsvLocation:
    """A candidate location for a dataset. ``has_index`` marks a copy saved with a leading index column."""

    name: str
    path: str
    has_index: bool = False


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, with NULLs as empty fields. Fails if the path exists."""
    df.write.options(**CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or directory, converting empty fields and NaN to NULL.

    Without a schema, types are inferred in an extra pass: integers become bigint, other numbers double, and dates
    stay strings. A record or header that does not match the schema raises an error. Pass ``multi_line=False``
    when no field contains a line break, so that large files are split across tasks.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=multi_line, mode="FAILFAST")
    if schema is not None:
        return nan_to_null(reader.csv(path, schema=schema, enforceSchema=False))
    inferred = reader.csv(path, inferSchema=True).schema
    normalized = StructType(
        [
            StructField(field.name, _normalize_inferred_type(field.dataType))
            for field in inferred
        ]
    )
    return nan_to_null(reader.csv(path, schema=normalized))


def read_first_available(
    spark: SparkSession,
    locations: Sequence[CsvLocation],
    schema: StructType | None = None,
) -> tuple[DataFrame, CsvLocation]:
    """Read the first existing location, dropping any index column, and return the DataFrame and that location."""
    for location in locations:
        if not exists(spark, location.path):
            continue
        if schema is None:
            df = read_csv(spark, location.path)
            return (df.drop(df.columns[0]) if location.has_index else df), location
        # Selecting columns by name drops the index column regardless of its header.
        raw_df = spark.read.options(**CSV_DIALECT, multiLine=True, mode="FAILFAST").csv(
            location.path
        )
        return (
            nan_to_null(
                raw_df.select(
                    *(raw_df[field.name].cast(field.dataType) for field in schema)
                )
            ),
            location,
        )
    raise FileNotFoundError(
        "None of these locations exists: "
        + ", ".join(candidate.path for candidate in locations)
    )


def _normalize_inferred_type(data_type: DataType) -> DataType:
    if isinstance(data_type, IntegralType):
        return LongType()
    if isinstance(data_type, NumericType):
        return DoubleType()
    return data_type if isinstance(data_type, BooleanType) else StringType()
