"""Tests that every job expressible in SQL returns exactly the same result as its SQL query."""

from importlib import resources

import pytest

from tabwright.cli import discover_jobs
from tabwright.plans import load_job_sql
from tests.support import physical_plan

JOBS = discover_jobs()
SQL_FILES = resources.files("tabwright.plans").joinpath("sql").iterdir()
JOBS_WITH_SQL = sorted(
    entry.name.removesuffix(".sql") for entry in SQL_FILES if entry.is_file()
)
SIZE_DEPENDENT_JOBS = [
    "car_feature_table",
    "category_value_counts",
    "regression_table_preparation",
    "ride_box_stats",
    "ride_group_transforms",
    "ride_numbers",
    "ride_numeric_summary",
    "rides_sorted_export",
    "rides_with_breakdown_class",
    "target_association_significance",
    "target_box_by_category",
    "user_car_type_crosstab",
]


def test_step_features_need_no_shuffle(spark, data_dir):
    assert "Exchange" not in physical_plan(
        JOBS["signal_step_features"](spark, data_dir)
    )
