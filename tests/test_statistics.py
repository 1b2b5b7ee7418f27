"""Tests for profiles, distributions and associations against brute-force NumPy and pandas references."""

import math
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tabwright.features.rides import RIDE_MEASURES
from tabwright.kernels.phi_k import solve_correlations
from tabwright.operators import association, correlation, distributions, profiling
from tabwright.operators.profiling import QUARTILES
from tabwright.plans import exploration
from tabwright.plans.associations import (
    mixed_phi_k_matrix,
    wide_survivor_phi_k,
    wide_target_phi_k,
)
from tabwright.plans.cars import approx_car_summary
from tabwright.plans.radial import radial_feature_table
from tests.support import (
    assert_near_quantile,
    read_pandas,
    read_report,
    to_pandas,
    collect_sorted_rows,
)


def assert_density_is_close(curve, values):
    values = values.dropna().to_numpy(float)
    curve = curve.sort_values("point")
    span = np.ptp(values)
    grid = np.linspace(values.min() - span / 2, values.max() + span / 2, len(curve))
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    unique_values, counts = np.unique(values, return_counts=True)
    kernels = np.exp(-(((grid[:, None] - unique_values) / bandwidth) ** 2) / 2)
    exact_density = kernels @ counts / (len(values) * bandwidth * math.sqrt(math.tau))
    np.testing.assert_allclose(curve.x, grid, atol=1e-9 * span)
    np.testing.assert_allclose(
        curve.density, exact_density, rtol=0, atol=0.002 * exact_density.max()
    )


def compute_binned_normal_chi_square(rho, num_rows, num_cols, steps_per_row=None):
    """Compute chi-square by integrating the conditional distribution on a fine grid, independently of the kernel."""
    normal_cdf = np.vectorize(lambda z: (1 + math.erf(z / math.sqrt(2))) / 2)
    grid = np.linspace(-5, 5, num_rows * (steps_per_row or num_cols * 20) + 1)
    midpoints = (grid[1:] + grid[:-1]) / 2
    edges = np.linspace(-5, 5, num_cols + 1)

    def compute_cell_probs(corr):
        conditional_probs = np.diff(
            normal_cdf(
                (edges - corr * midpoints[:, None]) / math.sqrt(1 - corr**2 + 1e-18)
            )
        )
        return (
            (conditional_probs * np.diff(normal_cdf(grid))[:, None])
            .reshape(num_rows, -1, num_cols)
            .sum(axis=1)
        )

    return (
        (compute_cell_probs(rho) - compute_cell_probs(0)) ** 2 / compute_cell_probs(0)
    ).sum()


def levels_of(column):
    if column.dtype == object:
        return column
    return np.floor(
        10 * (column - column.min()) / (column.max() - column.min() or 1)
    ).clip(upper=9)


def test_null_profile_and_cardinality_handle_edge_cases(table):
    large_int, day = 2**62, date(2024, 1, 1)
    rows = [
        (0.0, large_int, "", day),
        (-0.0, large_int + 1, None, None),
        (None, 0, "0", day),
        (None, 0, "", None),
    ]
    df = table("x double, whole bigint, text string, day date", rows)
    assert collect_sorted_rows(profiling.null_profile(df)) == [
        ("day", 4, 2, 50, None),
        ("text", 4, 1, 25, None),
        ("whole", 4, 0, 0, 2),
        ("x", 4, 2, 50, 2),
    ]
    assert collect_sorted_rows(profiling.cardinality(df)) == [
        ("day", 1, 0.25),
        ("text", 2, 0.5),
        ("whole", 3, 0.75),
        ("x", 1, 0.25),
    ]


def test_duplicate_count_treats_nulls_as_equal(table):
    df = table("a int, b double", [(1, None)] * 3 + [(2, None)])
    assert profiling.duplicate_count(df).first() == (4, 2)
    assert profiling.duplicate_count(df, ["b"]).first() == (4, 3)
    assert profiling.duplicate_count(df.limit(0)).first() == (0, 0)


def test_profile_includes_all_null_columns(table):
    df = table("x double, empty double", [(4, None), (math.nan, None)])
    assert collect_sorted_rows(profiling.describe(df, df.columns)) == [
        ("empty", 0, *[None] * 7),
        ("x", 1, 4, None, *[4] * 5),
    ]
    assert collect_sorted_rows(distributions.approx_outliers(df, ["empty"])) == [
        ("empty", 0, None, None, None, 0)
    ]
    assert collect_sorted_rows(distributions.histogram(df, df.columns)) == [
        ("x", 0, 4, 4, 1)
    ]
    assert distributions.density(df, df.columns).isEmpty()


def test_overview_lists_columns_and_row_count_per_table(spark, data_dir):
    overview = to_pandas(exploration.fleet_table_overview(spark, data_dir)).sort_values(
        "position"
    )
    assert overview.table_name.nunique() == 5
    for name, entries in overview.groupby("table_name"):
        source_pdf = read_pandas(data_dir, name)
        assert (list(entries.column_name), set(entries.row_count)) == (
            list(source_pdf.columns),
            {len(source_pdf)},
        )


def test_regression_profile_matches_pandas(spark, dirty_dir):
    cars = read_pandas(dirty_dir, "quickstart_cars").drop(columns="car_id")
    profile = to_pandas(
        exploration.regression_profile_report(spark, dirty_dir)
    ).set_index("column_name")
    assert profile.null_count.to_dict() == cars.isna().sum().to_dict()
    assert profile.distinct_count.to_dict() == cars.nunique().to_dict()
    expected_stats = cars.describe().T.drop(columns="count")
    np.testing.assert_allclose(
        profile.loc[expected_stats.index, "mean":"max"], expected_stats
    )
    np.testing.assert_allclose(
        profile.target_corr[expected_stats.index],
        cars.corr(numeric_only=True).target_reg,
    )


def test_ride_densities_match_exact_kde(spark, dirty_dir):
    curves = to_pandas(exploration.ride_density_curves(spark, dirty_dir))
    rides = read_pandas(dirty_dir, "rides_info")
    assert curves.column_name.value_counts().to_dict() == dict.fromkeys(
        RIDE_MEASURES, 1000
    )
    for name, curve in curves.groupby("column_name"):
        assert_density_is_close(curve, rides[name])


def test_density_stays_accurate_when_every_grid_point_lies_in_a_tail(table):
    values = pd.Series([*np.random.default_rng(0).normal(0, 40, 3000), 1e5])
    curve_df = distributions.density(table("x double", zip(values)), ["x"], points=11)
    assert_density_is_close(to_pandas(curve_df), values)


def test_approx_ride_profile_is_within_error_bounds(spark, dirty_dir):
    rides = read_pandas(dirty_dir, "rides_info")
    profile = exploration.approx_ride_profile(spark, dirty_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(RIDE_MEASURES)
    for row in profile:
        values = rides[row.column_name]
        assert (row.value_count, row.min, row.max) == (
            values.count(),
            values.min(),
            values.max(),
        )
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for name, quantile in QUARTILES.items():
            assert_near_quantile(row[name], values, quantile, 0.001)


def test_approx_car_summary_is_within_error_bounds(spark, dirty_dir):
    summary = to_pandas(approx_car_summary(spark, dirty_dir)).set_index("car_id")
    rides_by_car = read_pandas(dirty_dir, "rides_info").groupby("car_id")
    assert len(summary) == rides_by_car.ngroups
    for car_id, rides in rides_by_car:
        row = summary.loc[car_id]
        assert row.ride_count == len(rides)
        assert row.user_uniq == pytest.approx(rides.user_id.nunique(), rel=0.1, abs=3)
        for name in summary.columns[2:]:
            measure, statistic = name.rsplit("_", 1)
            assert_near_quantile(
                row[name], rides[measure], {"p90": 0.9, "median": 0.5}[statistic], 0.01
            )


def test_outlier_counts_are_exact_for_estimated_iqr_bounds(spark, dirty_dir):
    scan = to_pandas(exploration.approx_wide_outlier_scan(spark, dirty_dir))
    features = read_pandas(dirty_dir, "wide_features")
    assert len(scan) == 310
    for row in scan.itertuples():
        values = features[row.column_name].dropna()
        margin = 1.5 * (row.q3 - row.q1) + 1e-9
        assert row.value_count == len(values)
        assert (
            row.outlier_count
            == (~values.between(row.q1 - margin, row.q3 + margin)).sum()
        )
        for name, quantile in QUARTILES.items():
            assert_near_quantile(getattr(row, name), values, quantile, 0.001)


def test_correlation_handles_large_offsets_missing_values_and_constants_across_batches(
    table, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng = np.random.default_rng(1)
    x = rng.normal(size=400)
    is_missing = rng.random(400) < 0.5
    pdf = pd.DataFrame(
        {
            "x": x,
            "offset": 1e8 + x + rng.normal(size=400),
            "gappy": np.where(is_missing, np.nan, -x),
            "constant_beside_gappy": np.where(is_missing, x, 0.1),
            "far_beside_gappy": np.where(is_missing, 0, 1e7 + x),
            "constant": 0.1,
            "empty": np.nan,
        }
    )
    df = table(", ".join(f"{name} double" for name in pdf), pdf.to_numpy().tolist())
    matrix = to_pandas(correlation.correlation_matrix(df, df.columns)).pivot(
        index="column_a", columns="column_b"
    )
    not_null = pdf.notna().astype(int)
    np.testing.assert_array_equal(
        matrix.pair_count.loc[df.columns, df.columns], not_null.T @ not_null
    )
    np.testing.assert_allclose(
        matrix.correlation.loc[df.columns, df.columns], pdf.corr(), atol=1e-7
    )


@pytest.mark.parametrize(
    ("rows", "columns"), [(2, 2), (3, 2), (3, 3), (10, 10), (31, 6)]
)
def test_phi_k_recovers_correlation_from_binned_normal_chi_square(rows, columns):
    correlations = [0.05, 0.4, 0.8, 0.97]
    chi_square_ratios = pd.Series(
        [compute_binned_normal_chi_square(rho, rows, columns) for rho in correlations]
    )
    chi_square_ratios /= compute_binned_normal_chi_square(1, rows, columns)
    estimates = solve_correlations(
        chi_square_ratios, pd.Series([rows] * 4), pd.Series([columns] * 4)
    )
    assert list(estimates) == pytest.approx(correlations, abs=0.003)


@pytest.mark.parametrize(
    ("rows", "columns", "tolerance"),
    [(400, 400, 0.001), (1000, 10, 0.001), (400, 200, 0.05)],
)
def test_phi_k_is_within_tolerance_for_tables_larger_than_integration_grid(
    rows, columns, tolerance
):
    correlations = [0.3, 0.9, 0.999]
    chi_square_ratios = pd.Series(
        [
            compute_binned_normal_chi_square(rho, rows, columns, 3)
            for rho in correlations
        ]
    )
    chi_square_ratios /= compute_binned_normal_chi_square(1, rows, columns, 3)
    estimates = solve_correlations(
        chi_square_ratios, pd.Series([rows] * 3), pd.Series([columns] * 3), tolerance
    )
    assert list(estimates) == pytest.approx(correlations, abs=tolerance)


def test_phi_k_supports_high_cardinality():
    level_counts = pd.Series([10_000, 10_001, 10_000, 10_001, 10**12]), pd.Series(
        [6007, 6007, 3, 3, 3]
    )
    estimates = solve_correlations(
        pd.Series([1e-4, 1e-4, 0.1, 0.1, 0.1]), *level_counts
    )
    assert list(estimates) == pytest.approx(
        [estimates[0]] * 2 + [estimates[2]] * 3, abs=0.001
    )
    assert estimates.between(0.3, 0.9).all()


def test_phi_k_recovers_normal_correlation_and_handles_degenerate_tables(table):
    x, noise = np.random.default_rng(2).normal(size=(2, 20_000))
    rows = [
        (a, -0.6 * a + 0.8 * b, b, "same", None, str(a > 0), str(a <= 0))
        for a, b in zip(x, noise)
    ]
    df = table(
        "x double, y double, noise double, constant string, empty double, sign string, flipped string",
        rows,
    )
    pairs = [
        ("x", "y"),
        ("x", "noise"),
        ("x", "constant"),
        ("x", "empty"),
        ("sign", "flipped"),
    ]
    results = {row.column_b: row for row in association.phi_k(df, pairs).collect()}
    assert results["y"].phi_k == pytest.approx(0.6, abs=0.06)
    assert results["noise"].phi_k < 0.06
    assert results["flipped"].phi_k == pytest.approx(1)
    assert (results["constant"][2:], results["empty"][2:]) == (
        (20_000, None, None),
        (0, None, None),
    )


@pytest.mark.parametrize(
    ("job", "name", "pair_count"),
    [
        (mixed_phi_k_matrix, "mixed_features", math.comb(22, 2)),
        (wide_target_phi_k, "wide_features", 310),
    ],
)
def test_phi_k_jobs_match_chi_square_of_full_contingency_tables(
    spark, dirty_dir, job, name, pair_count
):
    levels = read_pandas(dirty_dir, name).apply(levels_of)
    pairs = job(spark, dirty_dir).collect()
    assert len(pairs) == pair_count
    for pair in pairs:
        observed = pd.crosstab(levels[pair.column_a], levels[pair.column_b]).to_numpy()
        assert pair.pair_count == observed.sum()
        if min(observed.shape) < 2:
            assert pair.chi_square is pair.phi_k is None
            continue
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        assert pair.chi_square == pytest.approx(
            ((observed - expected) ** 2 / expected).sum(), rel=1e-9
        )
        assert 0 <= pair.phi_k <= 1
        assert (pair.phi_k > 0) == (
            pair.chi_square > np.prod(np.subtract(observed.shape, 1))
        )


def test_phi_k_matrix_covers_all_non_noise_feature_pairs(spark, dirty_dir):
    features = read_pandas(dirty_dir, "wide_features").drop(columns="row_id")
    selected_features = features.loc[
        :, ~((features.mean().abs() < 0.09) & (features.std() < 1.09))
    ]
    pairs = {row[:2]: row for row in wide_survivor_phi_k(spark, dirty_dir).collect()}
    assert set(pairs) == set(combinations(selected_features.columns, 2))
    correlations = selected_features.corr().abs()
    collinear_pairs = [
        row for pair, row in pairs.items() if correlations.loc[pair] > 0.95
    ]
    assert collinear_pairs and all(row.phi_k > 0.9 for row in collinear_pairs)
    for row in collinear_pairs:
        observed = pd.crosstab(
            levels_of(features[row.column_a]), levels_of(features[row.column_b])
        ).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / row.pair_count
        assert row.chi_square == pytest.approx(
            ((observed - expected) ** 2 / expected).sum()
        )


def test_explore_table_writes_all_chart_reports_for_csv_input(spark, outputs, tmp_path):
    csv_path = tmp_path / "cars.csv"
    csv_path.write_text("id,kind,age,days\n1,a,1,10\n1,a,1,10\n2,b,2,\n3,,4,2.5\n")
    profile_df = exploration.explore_table(
        spark, str(csv_path), "days", outputs.folder, ids=["id"]
    )
    expected = [("age", "numeric", 0), ("days", "numeric", 1), ("kind", "text", 1)]
    assert (
        collect_sorted_rows(profile_df.select("column_name", "kind", "null_count"))
        == expected
    )
    types = {"id": "bigint", "kind": "string", "age": "bigint", "days": "double"}
    assert outputs.read_summary() == {
        "row_count": 4,
        "duplicate_count": 1,
        "column_count": 4,
        "column_types": types,
    }
    row_counts = {
        "correlations": 4,
        "histograms": 20,
        "boxes": 2,
        "densities": 2000,
        "target_scatter": 4,
    }
    row_counts |= {"value_counts": 2, "target_means": 2, "target_boxes": 1}
    assert {name: len(read_report(outputs, name)) for name in row_counts} == row_counts


def test_explore_table_accepts_any_column_names_but_requires_numeric_target(
    spark, tmp_path
):
    csv_path = tmp_path / "names.csv"
    csv_path.write_text("value,count,kind (x),ok?,y.z\n1,2,a,true,3.5\n2,,b,false,1\n")
    assert exploration.explore_table(spark, str(csv_path), "y.z").count() == 5
    with pytest.raises(ValueError, match="numeric"):
        exploration.explore_table(spark, str(csv_path), "kind (x)")


def test_radial_feature_table_writes_reports(spark, data_dir, outputs):
    radial_feature_table(spark, data_dir, outputs.folder)
    points = read_pandas(data_dir, "radial_points").drop(columns="point_id")
    assert read_report(outputs, "labels_by_side").point_count.sum() == len(points)
    matrix = read_report(outputs, "correlations").pivot(
        index="column_a", columns="column_b", values="correlation"
    )
    np.testing.assert_allclose(matrix, points.corr().round(2))
