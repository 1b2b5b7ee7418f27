from pyspark.sql.functions import col

from tabwright.llm.blocks import checkpoint_and_release_shuffles
from tests.support import live_shuffles, collect_sorted_rows


def test_checkpoint_releases_only_its_own_shuffles(spark):
    sums = (
        spark.range(0, 100, numPartitions=4)
        .groupBy((col("id") % 2).alias("odd"))
        .sum("id")
    )
    assert collect_sorted_rows(sums) == [(0, 2450), (1, 2500)]
    shuffles_before = live_shuffles(spark)
    checkpointed = checkpoint_and_release_shuffles(sums)
    assert max(live_shuffles(spark)) == max(shuffles_before)
    assert (
        collect_sorted_rows(checkpointed)
        == collect_sorted_rows(sums)
        == [(0, 2450), (1, 2500)]
    )
