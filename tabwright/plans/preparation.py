"""Jobs that prepare model input from raw tables: categorical encoding, imputation, splits and folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.features.roles import (
    car_roles,
    split_labelled_and_test,
    regression_roles,
)
from tabwright.operators.columns import ColumnRoles, project, text_columns
from tabwright.operators.encoding import assemble_features, label_encode, replace_unseen
from tabwright.operators.rows import union_tagged
from tabwright.operators.splits import holdout_split, nested_folds
from tabwright.sources.outputs import Outputs
from tabwright.sources.tables import read_cars, read_table


def _code_names(roles: ColumnRoles) -> dict[str, str]:
    return {name: f"{name}_code" for name in roles.categorical}


def regression_table_preparation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode the regression table's categorical columns, fitting the encoding on the training set.

    Writes the column roles and the raw and encoded training and test tables, all with the same feature order.
    """
    outputs = Outputs(spark, out_dir)
    cars = read_table(spark, data_dir, "quickstart_cars")
    roles = regression_roles(cars)
    labelled, unlabelled = split_labelled_and_test(cars)
    train_df = labelled.select("car_id", *roles.features, "target_reg")
    test_df = unlabelled.select("car_id", *roles.features)
    encoded_train, encoded_test = label_encode(train_df, test_df, roles.categorical)

    outputs.write_summary(roles=roles.summary())
    tables = outputs.write_tables(
        {
            "raw_train": train_df,
            "raw_test": test_df,
            "train": encoded_train,
            "test": encoded_test,
        }
    )
    encoded_df = union_tagged({source: tables[source] for source in ("train", "test")})
    columns = ["car_id", "source", *roles.categorical, *roles.numeric, "target_reg"]
    return project(encoded_df, keep=columns, rename=_code_names(roles))


def unseen_level_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test cars' categorical columns, replacing unseen categories with the training set mode."""
    test_df = read_table(spark, data_dir, "car_test")
    categorical_columns = text_columns(test_df)
    return replace_unseen(
        read_table(spark, data_dir, "car_train"),
        test_df.select("car_id", *categorical_columns),
        categorical_columns,
    )


def model_input_assembly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build imputed numeric model input for training and test cars, fitting on the training cars only.

    Writes the same table with the targets and a ``features`` vector suitable for MLlib tree models.
    """
    cars = read_cars(spark, data_dir)
    roles = car_roles(cars)
    assembled_df = assemble_features(cars.filter(col("source") == "train"), cars, roles)
    model_input = Outputs(spark, out_dir).write_table("model_input", assembled_df)
    return project(
        model_input, drop=["features", *roles.targets], rename=_code_names(roles)
    )


def mixed_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible random 20% of the ``mixed_features`` rows as the holdout set."""
    return holdout_split(
        read_table(spark, data_dir, "mixed_features").select("row_id"), "row_id"
    )


def nested_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled cars to three outer cross-validation folds, and each fold's training cars to inner folds."""
    labelled, _ = split_labelled_and_test(
        read_table(spark, data_dir, "quickstart_cars")
    )
    return nested_folds(labelled, "car_id")
