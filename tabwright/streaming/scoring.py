"""Stateless streaming jobs that append labels and predictions. The file sink writes each row exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tabwright.features.roles import car_roles
from tabwright.features.signals import classify_signals
from tabwright.models.model import BoostedModel, BoostingParams, Task
from tabwright.models.training import fit_all_rows
from tabwright.plans.classification import BREAKDOWN_PARAMS
from tabwright.sources.csv_files import CSV_DIALECT, read_csv
from tabwright.sources.outputs import Outputs
from tabwright.sources.tables import CAR_RECORD_SCHEMA, SCHEMAS
from tabwright.streaming.feed import Feed


def label_signal_stream(spark: SparkSession, feed: Feed, out_dir: str) -> DataFrame:
    """Append a rule-based label for each unlabelled signal to a CSV directory and return its contents."""
    outputs = Outputs(spark, out_dir)
    unlabelled = feed.stream(spark, SCHEMAS["signals"]).filter(isnull("label"))
    labels = classify_signals(unlabelled).select(
        "signal_id", col("predicted_label").alias("label")
    )
    feed.run(
        labels.writeStream.format("csv").options(
            **CSV_DIALECT, path=outputs.path("labels")
        ),
        outputs,
    )
    return read_csv(spark, outputs.path("labels"), labels.schema, multi_line=False)


def score_car_stream(
    spark: SparkSession,
    feed: Feed,
    train: DataFrame,
    out_dir: str,
    params: BoostingParams = BREAKDOWN_PARAMS,
) -> DataFrame:
    """Append the predicted breakdown class for each incoming car to a table and return its contents.

    The feed contains a ``source`` column and the car record columns. A classifier is fitted on ``train`` only
    if none has been saved under ``out_dir`` yet, so a resumed run scores with the same model.
    """
    outputs = Outputs(spark, out_dir)
    if not outputs.has("model"):
        fitted_model = fit_all_rows(
            train, "car_id", car_roles(train), "target_class", Task.MULTICLASS, params
        )
        outputs.publish("model", fitted_model.save)
    model = BoostedModel.load(spark, outputs.latest("model"))
    cars = feed.stream(spark, f"source string, {CAR_RECORD_SCHEMA}")
    predictions = model.predict(cars, "predicted_class").select(
        "source", "car_id", "predicted_class"
    )
    feed.run(
        predictions.writeStream.format("parquet").option(
            "path", outputs.path("predictions")
        ),
        outputs,
    )
    return spark.read.schema(predictions.schema).parquet(outputs.path("predictions"))
