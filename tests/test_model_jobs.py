"""End-to-end tests for the modelling jobs. Most use few boosting rounds but must still meet quality thresholds."""

import math

import numpy as np
import pytest

from tabwright.models.model import BoostingParams
from tabwright.plans import classification, screening
from tabwright.sources.tables import WIDE_FEATURES
from tests.support import read_pandas, read_report, to_pandas

FAST_PARAMS = BoostingParams(rounds=5, min_leaf_rows=5)
EARLY_STOPPING_PARAMS = BoostingParams(rounds=5, patience=2)


def error(cars, prediction_col="prediction"):
    return math.sqrt(((cars[prediction_col] - cars.target_reg) ** 2).mean())


def assert_predictions_written(
    outputs, test_cars, prediction_col, target_col, report_name="predictions"
):
    report = read_report(outputs, report_name)
    assert list(report.columns) == ["car_id", target_col]
    assert dict(report.to_numpy()) == pytest.approx(
        dict(test_cars[["car_id", prediction_col]].to_numpy())
    )


def assert_cross_validated(cars, outputs):
    labelled_cars = cars[cars.target_reg.notna()]
    test_cars = cars[cars.target_reg.isna()]
    rmse_by_fold = {
        fold: error(fold_cars) for fold, fold_cars in labelled_cars.groupby("fold")
    }
    assert np.isfinite(cars.prediction).all() and test_cars.fold.isna().all()
    assert np.ptp(labelled_cars.fold.value_counts()) <= 1
    assert (labelled_cars.model_fold == labelled_cars.fold).all() and set(
        test_cars.model_fold
    ) == {min(rmse_by_fold, key=rmse_by_fold.get)}
    np.testing.assert_allclose(cars.fold_rmse, cars.model_fold.map(rmse_by_fold))
    assert max(rmse_by_fold.values()) < 0.9 * labelled_cars.target_reg.std()
    summary = outputs.read_summary()
    rmse_values = list(rmse_by_fold.values())
    reported = [summary["best_rmse"], summary["mean_rmse"], summary["std_rmse"]]
    assert reported == pytest.approx(
        [min(rmse_values), np.mean(rmse_values), np.std(rmse_values)]
    )
    assert_predictions_written(outputs, test_cars, "prediction", "target_reg")


@pytest.fixture(scope="module")
def spread(dirty_dir):
    return read_pandas(dirty_dir, "quickstart_cars").target_reg.std()


@pytest.fixture(scope="module")
def by_correlation(dirty_dir):
    """Return the regression table's numeric features, sorted by descending absolute correlation with the target."""
    cars = read_pandas(dirty_dir, "quickstart_cars")
    abs_correlations = (
        cars.loc[:, "car_rating":"wash_count"].corrwith(cars.target_reg).abs()
    )
    return list(abs_correlations.sort_values(ascending=False).index)


@pytest.fixture(scope="module")
def strongest_wide_feature(dirty_dir):
    return (
        read_pandas(dirty_dir, "wide_features")
        .corr()
        .target[WIDE_FEATURES]
        .abs()
        .idxmax()
    )


@pytest.mark.parametrize(
    ("job", "features", "lift"),
    [
        (classification.breakdown_baseline_submission, 7, 0.15),
        (classification.breakdown_summary_submission, 17, 0.25),
        (classification.breakdown_full_submission, 58, 0.3),
    ],
)
def test_breakdown_classifiers_beat_majority_class_baseline(
    spark, dirty_dir, outputs, job, features, lift
):
    cars = to_pandas(job(spark, dirty_dir, outputs.folder, FAST_PARAMS))
    labels = read_pandas(dirty_dir, "car_train").target_class.dropna()
    holdout_cars = cars[cars.held_out]
    test_cars = cars[cars.source == "test"]
    assert len(cars) == len(labels) + len(read_pandas(dirty_dir, "car_test"))
    assert len(holdout_cars) == math.ceil(len(labels) / 5)
    assert cars.predicted_class.isin(labels).all()
    accuracy = (holdout_cars.predicted_class == holdout_cars.target_class).mean()
    assert (
        outputs.read_summary()["holdout_accuracy"]
        == accuracy
        > labels.value_counts(normalize=True).max() + lift
    )
    assert len(read_report(outputs, "importance")) == features
    assert_predictions_written(outputs, test_cars, "predicted_class", "target_class")


def test_binary_job_reports_holdout_p4(spark, dirty_dir, outputs):
    cars = to_pandas(
        classification.binary_p4_training(
            spark, dirty_dir, outputs.folder, EARLY_STOPPING_PARAMS
        )
    )
    tn, fp, fn, tp = cars[cars.held_out].groupby(["target_bin", "predicted"]).size()
    p4 = 4 * tp * tn / (4 * tp * tn + (tp + tn) * (fp + fn))
    curve = outputs.read_summary()["holdout_p4_by_round"]
    assert (cars.predicted == (cars.margin > 0)).all()
    assert set(zip(cars.best_round, cars.holdout_p4)) == {(np.argmax(curve), p4)}
    assert max(curve) == p4 >= 0.65


def test_mixed_screen_keeps_most_discriminative_feature(spark, dirty_dir, outputs):
    screening_df = screening.mixed_noise_feature_screen(
        spark, dirty_dir, outputs.folder, EARLY_STOPPING_PARAMS
    )
    results = to_pandas(screening_df).set_index("feature")
    mixed_features = read_pandas(dirty_dir, "mixed_features")
    numeric_features = mixed_features.filter(like="feature").select_dtypes(float)
    separation = (
        numeric_features.groupby(mixed_features.target_class).mean().apply(np.ptp)
        / numeric_features.std()
    )
    probe_drops = results.accuracy_drop[results.is_probe]
    assert (len(results), len(probe_drops)) == (
        22,
        2,
    ) and probe_drops.abs().max() < 0.05
    assert (results.is_noise == (results.accuracy_drop <= probe_drops.max())).all()
    assert (
        results.split_importance.sum() == pytest.approx(100)
        and not results.is_noise[separation.idxmax()]
    )
    assert (
        len(read_report(outputs, "target_phi_k")) == 22
        and outputs.read_summary()["holdout_accuracy"] > 0.5
    )


def test_wide_screen_skips_scoring_standard_noise_features(
    spark, dirty_dir, outputs, strongest_wide_feature
):
    results = to_pandas(
        screening.wide_feature_screen(
            spark, dirty_dir, outputs.folder, EARLY_STOPPING_PARAMS
        )
    ).set_index("feature")
    features = read_pandas(dirty_dir, "wide_features")[WIDE_FEATURES]
    assert len(results) == 312 and len(read_report(outputs, "column_summary")) == 311
    assert (
        results.standard_noise[WIDE_FEATURES]
        == ((features.mean().abs() < 0.09) & (features.std() < 1.09))
    ).all()
    scores = results[["split_importance", "accuracy_drop", "mean_abs_shapley"]]
    assert scores.isna().eq(results.standard_noise, axis=0).all(axis=None)
    assert not scores.loc[features.columns[features.nunique() <= 1]].any(axis=None)
    assert (
        results.selected[strongest_wide_feature]
        and not results.selected[results.is_probe].any()
    )


def test_permutation_importance_is_ranked_by_mean_drop(spark, dirty_dir):
    permutations = to_pandas(
        screening.permutation_importance_ranking(spark, dirty_dir, FAST_PARAMS)
    )
    ranking = permutations.groupby("feature").mean().sort_values("rank")
    assert len(permutations) == 200 and list(ranking["rank"]) == list(range(1, 21))
    np.testing.assert_allclose(
        ranking.mean_drop, ranking.base_accuracy - ranking.shuffled_accuracy, atol=1e-12
    )
    assert (
        ranking.mean_drop.is_monotonic_decreasing and ranking.mean_drop.iloc[0] > 0.05
    )


def test_shapley_attributions_sum_to_predictive_margins(spark, dirty_dir):
    attributions = to_pandas(
        screening.shapley_attributions(spark, dirty_dir, FAST_PARAMS)
    )
    labels = (
        read_pandas(dirty_dir, "mixed_features")
        .set_index("row_id")
        .target_class.dropna()
    )
    assert len(attributions) == math.ceil(len(labels) / 5) * 3 * 20
    grouped = attributions.groupby(["row_id", "class_name"])
    sums = grouped.agg(
        {"contribution": "sum", "base_value": "first", "margin": "first"}
    )
    np.testing.assert_allclose(
        sums.base_value + sums.contribution, sums.margin, atol=1e-9
    )
    predicted = sums.margin.unstack().idxmax(axis=1)
    assert (predicted == labels[predicted.index]).mean() > labels.value_counts(
        normalize=True
    ).max() + 0.15


def test_shapley_ranking_finds_strongest_wide_feature(
    spark, dirty_dir, strongest_wide_feature
):
    ranking = to_pandas(
        screening.shapley_feature_ranking(spark, dirty_dir, params=FAST_PARAMS)
    ).sort_values("rank")
    assert (
        list(ranking["rank"]) == list(range(1, 23))
        and ranking.mean_abs_shapley.is_monotonic_decreasing
    )
    assert strongest_wide_feature in list(ranking.feature[:2])
