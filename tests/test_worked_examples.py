"""Test jobs and statistics against hand-computed results on small datasets."""

import pytest
from pyspark.sql.functions import col

from tabwright.operators.association import association_significance
from tabwright.operators.distributions import box_stats
from tabwright.operators.groups import aggregate_by_keys
from tabwright.operators.quantiles import Quantile
from tabwright.plans import associations, exploration, radial, scores, signals
from tabwright.session import GROUP_ROWS
from tabwright.sources.tables import SCHEMAS, SIGNAL_SAMPLES
from tests.support import read_report, collect_sorted_rows


@pytest.fixture
def folder_with(records, tmp_path):
    def write_table(name, columns, rows):
        df = records(SCHEMAS[name], [dict(zip(columns, row)) for row in rows])
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_table


def test_g_test_on_two_by_two_contingency_table(table):
    rows = [("a", "x")] * 3 + [("a", "y"), ("b", "x")] + [("b", "y")] * 3
    # Every expected count is 2, so G = 2 * (6 ln 1.5 + 2 ln 0.5) and z = (G ** (1/3) - 7/9) / sqrt(2/9).
    result_df = association_significance(
        table("f string, t string", rows), ["f"], ["t"]
    )
    assert collect_sorted_rows(result_df) == [
        ("t", "f", 1, pytest.approx(2.092993), pytest.approx(1.06359, abs=1e-4), 1)
    ]


def test_box_stats_whiskers_end_at_most_extreme_values_within_fences(table):
    # The quartiles are 2 and 6, so the Tukey fences are -4 and 12.
    df = table("x double", zip([-4.5, 1, 2, 3, 4, 5, 6, 12, 12.5]))
    assert collect_sorted_rows(box_stats(df, ["x"])) == [("x", 9, 2, 4, 6, 1, 12, 2)]


def test_target_box_stats_and_mean_by_category(spark, folder_with):
    rows = [
        *(("a", days) for days in (1.0, 2.0, 3.0, 4.0, 100.0, None)),
        ("A", 7.0),
        (None, 9.0),
    ]
    input_dir = folder_with("quickstart_cars", ["model", "target_reg"], rows)
    folder_with("car_train", ["model", "target_reg"], rows)
    expected_box_stats = [
        ("model", "A", 1, 7, 7, 7, 7, 7, 0),
        ("model", "a", 5, 2, 3, 4, 1, 4, 1),
    ]
    assert (
        collect_sorted_rows(exploration.target_box_by_category(spark, input_dir))
        == expected_box_stats
    )
    means_df = exploration.breakdown_days_by_category(spark, input_dir)
    assert collect_sorted_rows(means_df.select("level", "target_mean")) == [
        ("A", 7),
        ("a", 22),
    ]


def test_pair_density_and_correlation_ranks(spark, folder_with):
    columns = [*(f"feature_{i}" for i in range(20)), "target_reg", "target_class"]
    placeholders = [
        1.0 if f"{name} double" in SCHEMAS["mixed_features"] else "v"
        for name in columns[5:20]
    ]
    cases = [
        (0.0, 30.0, 1.0, "p"),
        (10.0, 20.0, 2.0, "p"),
        (5.0, 10.0, 3.0, "q"),
        (10.0, 21.0, None, "p"),
    ]
    input_dir = folder_with(
        "mixed_features",
        columns,
        [("v", a, "v", "v", b, *placeholders, *targets) for a, b, *targets in cases],
    )

    density_df = exploration.pair_density_by_class(spark, input_dir)
    density_df = density_df.filter("column_a = 'feature_1' AND column_b = 'feature_4'")
    assert [row[2:] for row in collect_sorted_rows(density_df)] == [
        (0, 9, "p", 1),
        (5, 0, "q", 1),
        (9, 5, "p", 2),
    ]
    ranking_df = associations.target_correlation_ranking(spark, input_dir).filter(
        "rank <= 3"
    )
    assert collect_sorted_rows(ranking_df) == [
        ("feature_1", 3, 0.5, 2),
        ("feature_4", 3, -1, 1),
        ("target_reg", 3, 1, 3),
    ]


def test_radius_histogram_shares_bin_edges_across_classes(spark, folder_with):
    points = [
        (0.0, 0.0, 0),
        (3.0, 4.0, 0),
        (-4.0, 3.0, 0),
        (6.0, 8.0, 1),
        (None, 1.0, 1),
    ]
    input_dir = folder_with(
        "radial_points", ["feature_1", "feature_2", "label"], points
    )
    histogram_df = radial.radius_histogram_by_class(spark, input_dir)
    num_bins = histogram_df.count() // 2
    nonempty_bins_df = histogram_df.filter(col(histogram_df.columns[-1]) > 0).select(
        "label", "bin", histogram_df.columns[-1]
    )
    assert collect_sorted_rows(nonempty_bins_df) == [
        (0, 0, 1),
        (0, num_bins // 2, 2),
        (1, num_bins - 1, 1),
    ]


def test_threshold_search_finds_lowest_thresholds_that_separate_classes(
    spark, folder_with, outputs
):
    # Signal 1 has one flat step and a spread of 0.071; signal 2 has two flat steps; signal 3 has a spread of 0.42.
    rows = [
        (1, 1, 0.0, 0.0, 0.1),
        (2, 0, 0.0, 0.0, 0.0),
        (3, 0, 0.0, 0.3, 0.0),
        (4, 1, 0.0, 1.0, None),
    ]
    rows += [(5, None, 0.0, 0.1, 0.2), (6, None, 0.0, 0.1, 0.4)]
    input_dir = folder_with("signals", ["signal_id", "label", *SIGNAL_SAMPLES], rows)
    rules_df = signals.signal_threshold_search(spark, input_dir, outputs.folder)
    assert collect_sorted_rows(rules_df.filter("is_best")) == [
        (2, 8, 1, 2, 0, 1, 0.75, True)
    ]
    assert dict(read_report(outputs, "predictions").to_numpy()) == {5: 1, 6: 0}


def test_blend_selection_picks_models_whose_errors_cancel(spark, folder_with, outputs):
    log_rows = [
        ("a", 1, 0, 12.0),
        ("b:c", 1, 0, 8.0),
        ("z", 1, 0, 10.5),
        ("a", 2, 1, 50.0),
    ]
    log_rows += [
        ("a", 8, None, 1.0),
        ("b:c", 8, None, 2.0),
        ("z", 8, None, 9.0),
        ("a", 9, None, 1.0),
    ]
    columns = ["model_name", "car_id", "fold", "score", "actual", "tuning", "task"]
    input_dir = folder_with(
        "prediction_log",
        columns,
        [(*row, 10.0, False, "regression") for row in log_rows * 2],
    )
    blends_df = scores.blend_selection(spark, input_dir, outputs.folder)
    assert blends_df.count() == 7 and collect_sorted_rows(
        blends_df.filter("is_best")
    ) == [("a:false", "b:c:false", "", 1, 0, True)]
    assert dict(read_report(outputs, "predictions").fillna(-1).to_numpy()) == {
        8: 1.5,
        9: -1,
    }


def test_quantile_search_on_oversized_group_does_not_rescan_source(spark, configure):
    configure({GROUP_ROWS: "20"})
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    # The values are so close together that the quantile search needs three passes.
    df = spark.range(0, 101, 1, 1).selectExpr(
        "if(id < 100, 0, 1) AS key", "if(id = 0, 1001, 1000 + id * 1e-9) AS x"
    )
    medians_df = aggregate_by_keys(
        df.mapInArrow(count_scans, df.schema), ["key"], median=Quantile("x", 0.5)
    )
    assert scan_count.value == 2
    assert dict(medians_df.collect())[0] == pytest.approx(1000 + 50.5e-9, abs=1e-11)
