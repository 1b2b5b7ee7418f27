"""Tests for the number of Spark tasks used in training, which are scheduled again for every tree level."""

from tabwright.models import training
from tabwright.models.model import Task
from tabwright.operators.columns import ColumnRoles


def test_shuffle_blocks_per_tree_level_grow_at_most_linearly_with_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "_FEWEST_VALUES_PER_TASK", 100)

    def count_shuffle_blocks(row_count):
        df = spark.range(row_count).selectExpr("sin(id) AS x", "cos(id) AS y")
        data = training.TrainingSet.build(df, ColumnRoles(("x",)), "y", Task.REGRESSION)
        assert data.rows.count() == row_count
        return data.rows.rdd.getNumPartitions() ** 2

    assert 1 < count_shuffle_blocks(3600) <= 9 * count_shuffle_blocks(400)


def test_task_size_is_bounded():
    assert training.get_num_tasks(1) == 1
    assert 10**12 / training.get_num_tasks(10**12) <= training._MAX_VALUES_PER_TASK
