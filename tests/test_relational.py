"""Tests for the column, row, join, grouping, window and reshape operators."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, sqrt, when

from tabwright.operators import columns, groups, joins, reshape, rows, windows
from tabwright.operators.quantiles import Quantile
from tabwright.session import GROUP_ROWS
from tests.support import physical_plan, to_pandas, collect_sorted_rows

LOW_CARDINALITY_FLOATS = st.none() | st.integers(-3, 3).map(float)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows are duplicates under one hot key, and a third have null keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 3000, numPartitions=16).select(
        key.alias("key"), coalesce(key, lit(0)).alias("x")
    )


def get_max_partition_fraction(df):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_column_roles_preserve_schema_order_and_treat_strings_as_categorical(table):
    cars_df = table("id int, seats int, model string, age double, days double", [])
    roles = columns.infer_column_roles(cars_df, ["days"], ["id"], ["seats"])
    assert roles.features == ("seats", "model", "age")
    assert (roles.categorical, roles.numeric) == (("seats", "model"), ("age",))
    assert roles.only(["age", "seats"]) == columns.ColumnRoles(
        ("seats", "age"), ("seats",), ("days",), ("id", "model")
    )
    with pytest.raises(ValueError, match="days"):
        columns.infer_column_roles(cars_df, ["days"], categorical=["days"])


def test_project_cast_and_nan_cleaning(table):
    df = table(
        "`a.b` double, flag boolean, small float",
        [(-2.7, True, math.nan), (math.nan, False, 1.5)],
    )
    cleaned_df = columns.nan_to_null(df)
    assert cleaned_df.dtypes == df.dtypes
    cast_df = columns.cast_columns(cleaned_df, {"a.b": "long", "flag": "int"})
    assert collect_sorted_rows(cast_df) == [(-2, 1, None), (None, 0, 1.5)]
    assert columns.project(
        cast_df, drop=["small", "absent"], rename={"flag": "f"}
    ).columns == ["a.b", "f"]


def test_filter_and_negated_filter_are_complementary(table):
    df = table("x double", [(1,), (9,), (None,)])
    assert collect_sorted_rows(rows.filter_rows(df, col("x") > 5)) == [(9,)]
    assert collect_sorted_rows(rows.filter_rows(df, col("x") > 5, negate=True)) == [
        (1,),
        (None,),
    ]


def test_nulls_sort_last_in_both_directions(table):
    df = table("x double, id int", [(None, 1), (2, 3), (2, 2), (5, 4)])
    assert [
        row.id for row in rows.sort_rows(df, ["x", "id"], ascending=False).collect()
    ] == [4, 3, 2, 1]
    assert collect_sorted_rows(rows.top_k(df, ["x", "id"], 2)) == [(2, 2, 1), (2, 3, 2)]
    assert collect_sorted_rows(rows.get_best_row(df, "x", ["id"])) == [(2, 2)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, skewed, cluster_limits, how):
    lookup_df = spark.range(0, 2000, 2).select(
        col("id").alias("key"), (col("id") + 1).alias("y")
    )
    assert collect_sorted_rows(
        joins.join_lookup(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_salted_join_reduces_skew_from_hot_and_null_keys(
    spark, skewed, cluster_limits, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    lookup_df = spark.range(3000).select(col("id").alias("key"), col("id").alias("y"))
    assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) >= 1 / 3
    assert (
        get_max_partition_fraction(joins.left_join_lookup(skewed, lookup_df, "key"))
        < 0.12
    )


def test_lookup_is_broadcast_only_within_size_threshold(table, configure):
    configure({"spark.tabwright.broadcastBytes": "1000"})
    assert joins.fits_broadcast(table("key int, text string", [(1, "x" * 900)]))
    assert not joins.fits_broadcast(table("key int, text string", [(1, "x" * 1100)]))


def test_join_rejects_duplicate_columns_and_enrichment_is_idempotent(table):
    cars_df = table("id int, age int", [(1, 3), (2, 4)])
    features_df = table("id int, score double", [(1, 0.5)])
    enriched_df = joins.enrich_if_missing(cars_df, features_df, "id", marker="score")
    assert collect_sorted_rows(enriched_df) == [(1, 3, 0.5), (2, 4, None)]
    assert (
        joins.enrich_if_missing(enriched_df, features_df, "id", marker="score")
        is enriched_df
    )
    with pytest.raises(ValueError, match="score"):
        joins.left_join_lookup(enriched_df, features_df, "id")


@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 2, 3]), LOW_CARDINALITY_FLOATS),
        min_size=1,
        max_size=30,
    )
)
def test_group_statistics_match_pandas(table, pairs):
    stat_names = list(groups.STATISTICS)
    actual = to_pandas(
        groups.group_stats(
            table("key int, x double", pairs), ["key"], ["x"], stat_names
        )
    )
    expected = (
        pd.DataFrame(pairs, columns=["key", "x"], dtype=float)
        .groupby("key")
        .x.agg(stat_names)
    )
    np.testing.assert_allclose(
        actual.set_index("key").sort_index().to_numpy(float), expected, atol=1e-12
    )


def test_mode_second_largest_and_tail_median(table):
    values_by_key = {1: [3, 3, 1, 1], 2: [9, 9, 4], 3: [None, None, 9], 4: [None]}
    df = table(
        "key int, at int, x bigint",
        [
            (key, i, x)
            for key, values in values_by_key.items()
            for i, x in enumerate(values)
        ],
    )
    assert collect_sorted_rows(groups.group_mode(df, ["key"], "x")) == [
        (1, 1, 2),
        (2, 9, 2),
        (3, 9, 1),
        (4, None, 0),
    ]
    assert dict(
        collect_sorted_rows(groups.group_nth_largest(df, ["key"], "x", 2, "y"))
    ) == {1: 3, 2: 9, 3: None, 4: None}
    assert dict(
        collect_sorted_rows(groups.group_tail_median(df, ["key"], ["at"], "x", 2, "y"))
    ) == {1: 1, 2: 6.5, 3: None, 4: None}


def test_quantile_propagates_nulls_when_skip_nulls_is_false(table):
    df = table("key int, x double", [(1, x) for x in (1, 2, 4, 10, None)])
    result_df = groups.aggregate_by_keys(
        df,
        ["key"],
        lenient=Quantile("x", 0.9),
        strict=Quantile("x", 0.9, skip_nulls=False),
    )
    assert result_df.first() == (1, pytest.approx(8.2), None)


def test_quantiles_of_oversized_groups_are_exact(table, cluster_limits):
    rng = np.random.default_rng(0)
    samples = {
        "heavy_tail": rng.standard_cauchy(30_000),
        "large_offset": 1e9 + rng.normal(size=5001),
        "mostly_zero": rng.exponential(size=4000) * (rng.random(4000) < 0.2),
        "two_values": np.repeat([1.0, 2.0], 500),
        "constant": np.full(300, 7.0),
        "small": np.array([4.0, 1.0, 2.0]),
    }
    records = [(key, float(x)) for key, values in samples.items() for x in values]
    df = table(
        "key string, x double",
        records + [("two_values", None)] * 700 + [("empty", None)] * 50,
    )
    fractions = [0, 0.001, 0.5, 0.9, 1]
    result_df = groups.aggregate_by_keys(
        df,
        ["key"],
        **{f"q{i}": Quantile("x", fraction) for i, fraction in enumerate(fractions)},
    )
    actual = {key: values for key, *values in result_df.collect()}
    assert actual.pop("empty") == [None] * len(fractions)
    for key, values in samples.items():
        assert actual[key] == pytest.approx(
            np.quantile(values, fractions), rel=1e-12
        ), key


def test_quantile_of_oversized_group_avoids_collect_list(spark, configure):
    configure({GROUP_ROWS: "500"})
    df = spark.range(180_001).select(lit(1).alias("key"), sqrt("id").alias("x"))
    result_df = groups.aggregate_by_keys(df, ["key"], median=Quantile("x", 0.5))
    assert "collect_list" not in physical_plan(result_df)
    assert result_df.first() == (1, 300)
    assert groups.aggregate_by_keys(df, [], median=Quantile("x", 0.5)).first() == (300,)


def test_quantile_rejects_out_of_range_fraction():
    with pytest.raises(ValueError, match="between 0 and 1"):
        Quantile("x", 90)


def test_group_ordinals_are_contiguous_across_partitions(skewed, cluster_limits):
    numbered = to_pandas(
        windows.with_ordinal(
            skewed.withColumn("key", col("key") % 2), ["key"], ["x"], "number"
        )
    )
    for _, group in numbered.sort_values("number").groupby("key", dropna=False):
        assert list(group.number) == list(range(len(group)))
        assert group.x.is_monotonic_increasing


def test_diff_does_not_cross_series_boundaries(table):
    df = table(
        "key int, day int, x int", [(1, 3, 9), (1, 1, 1), (1, 2, None), (2, 4, 5)]
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            windows.with_diff(df, ["key"], ["day"], "x", "d", 2)
        )
    ] == [None, None, 8, None]


def test_range_partitioning_splits_rows_with_equal_sort_keys(skewed):
    assert (
        get_max_partition_fraction(
            rows.repartition_by_range(skewed, rows.sort_order(["x"]), 8)
        )
        < 0.25
    )


def test_keep_first_applies_partial_limit_before_shuffle(skewed):
    assert (
        "Partial"
        in physical_plan(windows.keep_first(skewed, ["key"], ["x"], 30)).split(
            "WindowGroupLimit\n"
        )[1]
    )


def test_melt_preserves_missing_values_and_orders_positions_numerically(table):
    wide_df = table(
        "id int, p1 int, p2 double, p3 double, p4 double", [(7, 1, 4, math.nan, 9)]
    )
    long_df = reshape.melt(wide_df, ["id"], ["p1", "p2", "p3", "p4"], [1, 2])
    assert collect_sorted_rows(long_df) == [
        (7, 1, 1, None, None),
        (7, 2, 4, 3, None),
        (7, 3, None, None, None),
        (7, 4, 9, None, 5),
    ]


def test_pivots_fill_empty_cells_with_zero(table):
    rides_df = table(
        "user int, kind string", [(1, "a"), (1, "a"), (2, "A"), (2, None), (None, "d")]
    )
    pivot_df = reshape.pivot_count(rides_df, "user", "kind")
    assert (pivot_df.columns, collect_sorted_rows(pivot_df)) == (
        ["user", "A_count", "a_count"],
        [(1, 0, 2), (2, 1, 0)],
    )
    assert collect_sorted_rows(
        reshape.pivot_count(rides_df, "user", "kind", ["z", "a"])
    ) == [(1, 0, 2), (2, 0, 0)]
    assert collect_sorted_rows(reshape.crosstab(rides_df, "user", "kind")) == [
        (1, "A", 0),
        (1, "a", 2),
        (2, "A", 1),
        (2, "a", 0),
    ]
    assert (
        reshape.pivot_count(rides_df.replace("A", "b.c"), "user", "kind").columns[-1]
        == "b.c_count"
    )
    assert reshape.crosstab(rides_df.where("kind IS NULL"), "user", "kind").isEmpty()
