"""Tests for sampling, holdout splits and k-fold assignment."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from tabwright.operators.sampling import sample_entities, sample_n
from tabwright.operators.splits import holdout_split, kfold
from tabwright.plans.preparation import mixed_holdout_split, nested_fold_assignment
from tabwright.plans.rides import ride_random_sample
from tabwright.plans.screening import random_probe_columns
from tabwright.plans.signals import signal_sample_by_class
from tabwright.sources.tables import SIGNAL_SAMPLES, read_table
from tests.support import read_pandas, to_pandas, collect_sorted_rows


@pytest.mark.parametrize(
    ("rows", "held_out"), [(0, 0), (1, 1), (15, 3), (16, 4), (2_000_003, 400_001)]
)
def test_holdout_has_exact_size(spark, rows, held_out):
    assert holdout_split(spark.range(rows), "id").where("held_out").count() == held_out


def test_folds_depend_on_seed_but_not_row_order_or_partitioning(spark):
    ids_df = spark.range(500).select(col("id").cast("string"))
    folds = collect_sorted_rows(kfold(ids_df, "id", 7))
    assert set(Counter(fold for _, fold in folds).values()) == {71, 72}
    assert (
        collect_sorted_rows(kfold(ids_df.orderBy(desc("id")).repartition(3), "id", 7))
        == folds
    )
    assert collect_sorted_rows(kfold(ids_df, "id", 7, seed=1)) != folds


def test_rejects_invalid_split_parameters(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        holdout_split(spark.range(5), "id", share=1)
    with pytest.raises(ValueError, match="two folds"):
        kfold(spark.range(5), "id", folds=1)


def test_holdout_assignment_is_independent_of_id_order(spark, data_dir):
    split = to_pandas(mixed_holdout_split(spark, data_dir)).sort_values("row_id")
    row_count = len(read_pandas(data_dir, "mixed_features"))
    assert (len(split), split.held_out.sum()) == (row_count, math.ceil(row_count / 5))
    assert split.held_out.head(row_count // 2).mean() == pytest.approx(
        0.2, abs=2 / math.sqrt(row_count)
    )


def test_nested_folds_are_balanced_and_independent(spark, dirty_dir):
    folds = to_pandas(nested_fold_assignment(spark, dirty_dir))
    validation = folds[folds.is_validation].set_index("car_id").outer_fold
    labelled_cars = read_pandas(dirty_dir, "quickstart_cars").dropna(
        subset="target_reg"
    )
    assert sorted(validation.index) == sorted(labelled_cars.car_id)
    assert len(folds) == 3 * len(validation)
    assert folds.inner_fold.isna().equals(folds.is_validation)
    assert validation.value_counts().max() - validation.value_counts().min() <= 1
    for _, training in folds[~folds.is_validation].groupby("outer_fold"):
        fold_sizes = training.inner_fold.value_counts()
        assert len(fold_sizes) == 3 and fold_sizes.max() - fold_sizes.min() <= 1
        assert (
            training.groupby(["inner_fold", training.car_id.map(validation)])
            .size()
            .min()
            > len(training) / 8
        )


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(3000).select(
        when(col("id") >= 1000, col("id")).otherwise(0).alias("id")
    )
    sample = collect_sorted_rows(sample_n(df, 300, "id"))
    counts = Counter(sample)
    assert len(sample) == 300
    assert 75 <= counts.pop((0,)) <= 125 and set(counts.values()) == {1}
    assert collect_sorted_rows(sample_n(df.repartition(5), 300, "id")) == sample


def test_sample_n_returns_all_rows_when_n_exceeds_row_count(table):
    df = table("id int, x string", [(1, "a"), (1, "a"), (2, None)])
    assert collect_sorted_rows(sample_n(df, 100, "id")) == collect_sorted_rows(df)


def test_ride_sample_is_subset_of_source(spark, dirty_dir):
    sample_df = ride_random_sample(spark, dirty_dir)
    assert sample_df.exceptAll(read_table(spark, dirty_dir, "rides_info")).isEmpty()
    ride_ids = to_pandas(sample_df).ride_id
    assert len(ride_ids) == 100
    assert (
        25
        <= (ride_ids < read_pandas(dirty_dir, "rides_info").ride_id.median()).sum()
        <= 75
    )


def test_stratified_sampling_keeps_all_rows_of_sampled_entities(table):
    rows = [(key, "big") for key in range(10)] * 3 + [(20, "small"), (30, None)]
    counts = Counter(
        collect_sorted_rows(
            sample_entities(table("key int, kind string", rows), "key", "kind", 2)
        )
    )
    assert counts.pop((20, "small")) == 1
    assert list(counts.values()) == [3, 3]


def test_sampled_signals_keep_all_data_points(spark, dirty_dir):
    sample = to_pandas(signal_sample_by_class(spark, dirty_dir))
    assert sample.groupby("label", dropna=False).signal_id.nunique().to_dict() == {
        0: 2,
        1: 2,
    }
    pivoted = sample.pivot(
        index="signal_id", columns="position", values="value"
    ).add_prefix("p")
    assert pivoted.equals(
        read_pandas(dirty_dir, "signals")
        .set_index("signal_id")
        .loc[pivoted.index, SIGNAL_SAMPLES]
    )


def test_probe_columns_are_random_noise(spark, data_dir):
    probes = to_pandas(random_probe_columns(spark, data_dir)).merge(
        read_pandas(data_dir, "mixed_features")
    )
    tolerance = 2.5 / math.sqrt(len(probes))
    assert (probes.random_norm.mean(), probes.random_norm.std()) == pytest.approx(
        (4, 1.5), abs=3 * tolerance
    )
    proportions = probes.random_cat.value_counts(normalize=True, dropna=False).to_dict()
    assert proportions == pytest.approx(
        {"A": 0.2, "B": 0.3, "C": 0.45, "D": 0.05}, abs=tolerance
    )
    assert (
        probes[["row_id", "target_reg"]].corrwith(probes.random_norm).abs().max()
        < 2 * tolerance
    )
