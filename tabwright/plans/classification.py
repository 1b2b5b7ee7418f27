"""Jobs that train classifiers to predict a car's next breakdown type or whether it breaks down early."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, raise_error, size, when

from tabwright.features.cars import car_features, ride_summary
from tabwright.features.roles import car_roles, regression_roles
from tabwright.functions.metrics import P4, accuracy, p4_score
from tabwright.functions.scalar import sigmoid_label
from tabwright.models.importance import split_importance
from tabwright.models.model import BoostingParams
from tabwright.models.training import fit_binary, fit_multiclass
from tabwright.operators.columns import cast_columns
from tabwright.operators.joins import enrich_if_missing
from tabwright.operators.rows import filter_in
from tabwright.operators.splits import holdout_parts, holdout_split
from tabwright.sources.outputs import Outputs
from tabwright.sources.tables import read_cars, read_table

BREAKDOWN_PARAMS = BoostingParams(
    rounds=1000, max_depth=3, learning_rate=0.1, min_leaf_rows=5, patience=20
)
EARLY_BREAKDOWN_PARAMS = BoostingParams(
    rounds=1000, max_depth=2, learning_rate=0.6, patience=100
)


def classify_breakdowns(
    cars: DataFrame, outputs: Outputs, params: BoostingParams, *extra_columns: str
) -> DataFrame:
    """Train a ``target_class`` classifier on all features of ``cars`` and score the labelled and test cars.

    A random 20% holdout of the labelled cars is excluded from fitting and only selects the number of boosting rounds.
    Writes the column roles, holdout accuracy, ranked feature importances and test predictions.
    """
    roles = car_roles(cars)
    split_df = holdout_split(
        cars.filter(isnotnull("target_class")), "car_id", seed=params.seed
    )
    train_df, holdout_df = holdout_parts(split_df)
    model = fit_multiclass(train_df, roles, "target_class", params, holdout_df)

    is_test = col("source") == "test"
    test_df = cars.filter(is_test).withColumn("held_out", lit(False))
    columns = [
        "source",
        "car_id",
        "held_out",
        "target_class",
        "predicted_class",
        *extra_columns,
    ]
    scored_df = outputs.write_table(
        "cars",
        model.predict(split_df.unionByName(test_df), "predicted_class").select(
            *columns
        ),
    )
    outputs.write_summary(
        roles=roles.summary(),
        **model.round_counts(),
        holdout_accuracy=scored_df.filter("held_out")
        .agg(accuracy("target_class", "predicted_class"))
        .first()[0],
    )
    outputs.write_csv("importance", split_importance(model))
    outputs.write_predictions(
        scored_df.filter(is_test), "car_id", "predicted_class", "target_class"
    )
    return scored_df


def breakdown_baseline_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: BoostingParams = BREAKDOWN_PARAMS,
) -> DataFrame:
    """Predict the breakdown type from car attributes only."""
    return classify_breakdowns(
        read_cars(spark, data_dir), Outputs(spark, out_dir), params
    )


def breakdown_summary_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: BoostingParams = BREAKDOWN_PARAMS,
) -> DataFrame:
    """Predict the breakdown type from car attributes and ten ride summary features."""
    outputs = Outputs(spark, out_dir)
    features = ride_summary(read_table(spark, data_dir, "rides_info"))
    cars = enrich_if_missing(
        read_cars(spark, data_dir), features, "car_id", marker="mean_rating"
    )
    return classify_breakdowns(
        outputs.write_table("features", cars), outputs, params, "mean_rating"
    )


def breakdown_full_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: BoostingParams = BREAKDOWN_PARAMS,
) -> DataFrame:
    """Predict the breakdown type from car attributes and all 51 ride and user features."""
    outputs = Outputs(spark, out_dir)
    features = car_features(
        read_table(spark, data_dir, "rides_info"),
        read_table(spark, data_dir, "driver_info"),
    )
    cars = enrich_if_missing(
        read_cars(spark, data_dir), features, "car_id", marker="mean_rating"
    )
    return classify_breakdowns(
        outputs.write_table("features", cars),
        outputs,
        params,
        "deviation_normal_avg_max",
    )


def binary_p4_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: BoostingParams = EARLY_BREAKDOWN_PARAMS,
) -> DataFrame:
    """Train a binary early-breakdown classifier, selecting the number of boosting rounds by P4 on a 20% holdout.

    Writes the holdout P4 score for each boosting round.
    """
    outputs = Outputs(spark, out_dir)
    cars = filter_in(
        read_table(spark, data_dir, "quickstart_cars"), "target_bin", [0, 1]
    )
    split_df = holdout_split(cars, "car_id", seed=params.seed)
    train_df, holdout_df = holdout_parts(split_df)
    model = fit_binary(
        train_df,
        regression_roles(cars, categorical=()),
        "target_bin",
        params,
        holdout_df,
        P4,
    )

    single_margin = when(size("margins") == 1, col("margins")[0])
    margin = coalesce(
        single_margin, raise_error("Each label needs exactly one margin.")
    )
    scored_df = model.with_margins(split_df).select(
        "car_id", "target_bin", "held_out", margin.alias("margin")
    )
    scored_df = outputs.write_table(
        "cars", scored_df.withColumn("predicted", sigmoid_label("margin"))
    )
    p4 = scored_df.filter("held_out").agg(p4_score("target_bin", "margin")).first()[0]
    outputs.write_summary(
        **model.round_counts(), holdout_p4=p4, holdout_p4_by_round=model.curve
    )
    summary_columns = {"best_round": lit(model.best_round), "holdout_p4": lit(p4)}
    return cast_columns(
        scored_df.withColumns(summary_columns),
        {"best_round": "bigint", "holdout_p4": "double"},
    )
