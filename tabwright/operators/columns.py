"""Select, rename and cast columns, and assign their modeling roles."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from tabwright.functions.base import quoted


@dataclass(frozen=True)
class ColumnRoles:
    """Column names by modeling role: features (in schema order), targets and dropped columns."""

    features: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    targets: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()

    @property
    def numeric(self) -> tuple[str, ...]:
        """The non-categorical features."""
        return tuple(name for name in self.features if name not in self.categorical)

    def only(self, features: Collection[str]) -> Self:
        """Return a copy that keeps only the given features and marks the rest as dropped."""
        return replace(
            self,
            features=tuple(name for name in self.features if name in features),
            categorical=tuple(name for name in self.categorical if name in features),
            dropped=self.dropped
            + tuple(name for name in self.features if name not in features),
        )

    def summary(self) -> dict[str, tuple[str, ...]]:
        """Return the column names by role, for reporting."""
        return {**asdict(self), "numeric": self.numeric}


def infer_column_roles(
    df: DataFrame,
    targets: Sequence[str],
    drop: Sequence[str] = (),
    categorical: Sequence[str] = (),
) -> ColumnRoles:
    """Infer column roles, treating every column not in ``targets`` or ``drop`` as a feature.

    String features are always categorical; use ``categorical`` to mark additional ones.
    """
    features = tuple(name for name in df.columns if name not in {*targets, *drop})
    unknown = [name for name in categorical if name not in features]
    if unknown:
        raise ValueError(
            f"These categorical columns are not among the features: {unknown}"
        )
    cat_columns = {*categorical, *text_columns(df)}
    return ColumnRoles(
        features,
        tuple(name for name in features if name in cat_columns),
        tuple(targets),
        tuple(drop),
    )


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns matching any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return columns_of_type(df, NumericType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return columns_of_type(df, StringType)


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Collection[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns in one step. Dropping a missing column is a no-op."""
    names = [
        name for name in (df.columns if keep is None else keep) if name not in drop
    ]
    return df.selectExpr(*map(quoted, names)).withColumnsRenamed(dict(rename or {}))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns, returning NULL on failure. Integer casts truncate toward zero and map booleans to 0 or 1."""
    return df.withColumns(
        {
            name: col(quoted(name)).try_cast(data_type)
            for name, data_type in types.items()
        }
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL. Spark otherwise treats NaN as a non-null value greater than any number."""
    types = {field.name: field.dataType.simpleString() for field in df.schema}
    nanvl_exprs = {
        name: f"nanvl({quoted(name)}, CAST(NULL AS {types[name]})) AS {quoted(name)}"
        for name in columns_of_type(df, DoubleType, FloatType)
    }
    return (
        df.selectExpr(*(nanvl_exprs.get(name, quoted(name)) for name in df.columns))
        if nanvl_exprs
        else df
    )
