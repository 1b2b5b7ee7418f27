"""Feature selection and feature importance jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, row_number

from tabwright.models.importance import (
    permutation_importance,
    split_gains,
    split_importance,
)
from tabwright.models.model import BoostedModel, BoostingParams, Task
from tabwright.models.shapley import shapley_summary, shapley_values
from tabwright.models.training import TrainingSet, fit
from tabwright.operators.association import phi_k
from tabwright.operators.columns import infer_column_roles, numeric_columns
from tabwright.operators.correlation import target_correlation
from tabwright.operators.joins import join_all
from tabwright.operators.profiling import cardinality
from tabwright.operators.rows import filter_in, top_k
from tabwright.operators.selection import (
    DEFAULT_PROBES,
    add_random_probes,
    drop_flagged_columns,
    screen_by_probes,
    flag_uninformative_columns,
)
from tabwright.operators.splits import holdout_parts, holdout_split
from tabwright.operators.windows import ordered_window
from tabwright.plans.exploration import write_profile_csv
from tabwright.sources.outputs import Outputs
from tabwright.sources.tables import MIXED_FEATURES, WIDE_FEATURES, read_table

IMPORTANCES = ("split_importance", "accuracy_drop", "mean_abs_shapley")

RANKING_PARAMS = BoostingParams(rounds=1000, learning_rate=0.2, patience=100)
SCREENING_PARAMS = BoostingParams(rounds=1000, learning_rate=0.5, patience=100)


def _fit_with_holdout(
    df: DataFrame, targets: list[str], task: Task, params: BoostingParams
) -> tuple[BoostedModel, DataFrame]:
    """Fit a model for the first target on the non-target columns, and return it with the 20% holdout set."""
    label = targets[0]
    train_df, holdout_df = holdout_parts(
        holdout_split(df.filter(isnotnull(label)), "row_id", seed=params.seed)
    )
    roles = infer_column_roles(df, targets, drop=["row_id"])
    training_set = TrainingSet.build(
        train_df, roles, label, task, validation=holdout_df if params.patience else None
    )
    return fit(training_set, params), holdout_df


def _fit_mixed(df: DataFrame, params: BoostingParams) -> tuple[BoostedModel, DataFrame]:
    return _fit_with_holdout(
        df, ["target_class", "target_reg"], Task.MULTICLASS, params
    )


def _fit_wide(df: DataFrame, params: BoostingParams) -> tuple[BoostedModel, DataFrame]:
    return _fit_with_holdout(
        filter_in(df, "target", [0, 1]), ["target"], Task.BINARY, params
    )


def _compute_permutation_importance(
    model: BoostedModel, holdout_df: DataFrame, label: str
) -> DataFrame:
    unused_features = [
        feature for feature, gain in split_gains(model).items() if not gain
    ]
    return permutation_importance(
        model,
        holdout_df,
        "row_id",
        model.encoder.features,
        label,
        ignored=unused_features,
    )


def _rank_against_probes(
    model: BoostedModel, holdout_df: DataFrame, label: str, outputs: Outputs
) -> DataFrame:
    """Return three importance scores per feature and whether it outranks the probes. Writes the holdout accuracy."""
    permutation_df = outputs.write_table(
        "shuffles", _compute_permutation_importance(model, holdout_df, label)
    )
    outputs.write_summary(
        holdout_accuracy=permutation_df.first()["base_accuracy"], **model.round_counts()
    )
    importance_dfs = [
        split_importance(model).select(
            "feature", col("importance").alias("split_importance")
        ),
        permutation_df.select(
            "feature", col("mean_drop").alias("accuracy_drop")
        ).distinct(),
        shapley_summary(shapley_values(model, holdout_df)),
    ]
    return screen_by_probes(join_all(importance_dfs, "feature"), "accuracy_drop")


def random_probe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one numeric and one categorical random probe column for the mixed-feature rows."""
    return add_random_probes(
        read_table(spark, data_dir, "mixed_features").select("row_id"), "row_id"
    )


def uninformative_column_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag wide features that are constant or resemble standard normal noise. Writes the table without them."""
    outputs = Outputs(spark, out_dir)
    df = read_table(spark, data_dir, "wide_features")
    flags_df = outputs.write_table(
        "verdicts", flag_uninformative_columns(df, WIDE_FEATURES)
    )
    outputs.write_table(
        "kept_features", drop_flagged_columns(df, flags_df, ~col("kept"))
    )
    return flags_df


def mixed_noise_feature_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: BoostingParams = SCREENING_PARAMS,
) -> DataFrame:
    """Flag mixed features that are no more important to a classifier than two random probe features.

    Writes distinct counts, each feature's linear and Phi-K correlation with ``target_reg``, and the
    holdout accuracy.
    """
    outputs = Outputs(spark, out_dir)
    df = add_random_probes(
        read_table(spark, data_dir, "mixed_features"), "row_id", seed=params.seed
    )
    analysis_df = df.drop("row_id")
    features = [*MIXED_FEATURES, *DEFAULT_PROBES]
    outputs.write_reports(
        {
            "distinct_counts": lambda: cardinality(analysis_df),
            "target_correlation": lambda: target_correlation(
                analysis_df, numeric_columns(analysis_df), "target_reg"
            ),
            "target_phi_k": lambda: phi_k(
                analysis_df, [(name, "target_reg") for name in features]
            ),
        }
    )
    ranked_df = _rank_against_probes(*_fit_mixed(df, params), "target_class", outputs)
    flags_df = ranked_df.select(
        "feature", "is_probe", *IMPORTANCES, (~col("beats_probes")).alias("is_noise")
    )
    return outputs.write_table("verdicts", flags_df)


def wide_feature_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: BoostingParams = SCREENING_PARAMS,
) -> DataFrame:
    """Drop wide features that resemble standard normal noise, then select those that outrank two random probes.

    Writes a CSV profile of every column and the holdout accuracy.
    """
    outputs = Outputs(spark, out_dir)
    df = read_table(spark, data_dir, "wide_features")
    write_profile_csv(outputs, df.drop("row_id"))
    noise_flags_df = outputs.write_table(
        "standard_noise", flag_uninformative_columns(df, WIDE_FEATURES)
    )
    candidates_df = add_random_probes(
        drop_flagged_columns(df, noise_flags_df, col("is_standard_noise")),
        "row_id",
        seed=params.seed,
    )

    ranked_df = _rank_against_probes(
        *_fit_wide(candidates_df, params), "target", outputs
    )
    dropped_df = noise_flags_df.filter("is_standard_noise").selectExpr(
        "column_name AS feature", "true AS standard_noise"
    )
    flags_df = ranked_df.unionByName(dropped_df, allowMissingColumns=True).fillna(False)
    columns = [
        "feature",
        "is_probe",
        "standard_noise",
        *IMPORTANCES,
        col("beats_probes").alias("selected"),
    ]
    return outputs.write_table("verdicts", flags_df.select(*columns))


def permutation_importance_ranking(
    spark: SparkSession, data_dir: str, params: BoostingParams = RANKING_PARAMS
) -> DataFrame:
    """Rank the mixed features by permutation importance: the drop in holdout accuracy over ten repeats."""
    permutation_df = _compute_permutation_importance(
        *_fit_mixed(read_table(spark, data_dir, "mixed_features"), params),
        "target_class"
    )
    rank_window = ordered_window(["repeat"], [desc("mean_drop"), "feature"])
    return permutation_df.withColumn(
        "rank", row_number().over(rank_window).cast("long")
    )


def shapley_attributions(
    spark: SparkSession, data_dir: str, params: BoostingParams = RANKING_PARAMS
) -> DataFrame:
    """Compute each mixed feature's Shapley value for every class and holdout row."""
    return shapley_values(
        *_fit_mixed(read_table(spark, data_dir, "mixed_features"), params),
        keep=["row_id"]
    )


def shapley_feature_ranking(
    spark: SparkSession,
    data_dir: str,
    top: int = 22,
    params: BoostingParams = RANKING_PARAMS,
) -> DataFrame:
    """Return the top wide features by mean absolute Shapley value on the holdout set."""
    summary_df = shapley_summary(
        shapley_values(*_fit_wide(read_table(spark, data_dir, "wide_features"), params))
    )
    return top_k(summary_df, [desc("mean_abs_shapley"), "feature"], top).select(
        "rank", *summary_df.columns
    )
