"""Column roles and the train/test split for the car tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tabwright.operators.columns import ColumnRoles, infer_column_roles
from tabwright.operators.rows import filter_rows

# ``user_uniq`` is a count, but has low cardinality and is treated as categorical.
REGRESSION_CATEGORIES = ("model", "car_type", "fuel_type", "user_uniq")


def car_roles(cars: DataFrame) -> ColumnRoles:
    """Infer column roles for a table of training and test cars, with or without ride features."""
    return infer_column_roles(
        cars, targets=["target_reg", "target_class"], drop=["source", "car_id"]
    )


def regression_roles(
    cars: DataFrame, categorical: tuple[str, ...] = REGRESSION_CATEGORIES
) -> ColumnRoles:
    """Infer column roles for the regression table. ``deviation_normal_count`` is dropped because it is constant."""
    targets = ["target_reg", "target_class", "target_bin"]
    return infer_column_roles(
        cars,
        targets,
        drop=["car_id", "deviation_normal_count"],
        categorical=categorical,
    )


def split_labelled_and_test(cars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cars into labelled and test sets by whether ``target_reg`` (days until breakdown) is non-null."""
    is_labelled = isnotnull("target_reg")
    return filter_rows(cars, is_labelled), filter_rows(cars, is_labelled, negate=True)
