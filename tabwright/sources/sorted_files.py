"""Parquet directories whose rows are globally sorted when the files are read in name order."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tabwright.operators.rows import create_small_df, sort_order, repartition_by_range

# Spark pads the partition ID in file names to five digits; beyond that, name order differs from partition order.
_MAX_FILES = 100_000


def write_sorted(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write ``df`` in ascending order, NULLs last, with one task and one file per range partition."""
    sort_cols = sort_order(order_by)
    exceeds_max_files = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > _MAX_FILES
    )
    partitioned_df = repartition_by_range(
        df, sort_cols, _MAX_FILES if exceeds_max_files else None
    )
    partitioned_df.sortWithinPartitions(*sort_cols).write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)


def read_sorted(
    spark: SparkSession, path: str, position_col: str = "position"
) -> DataFrame:
    """Read a sorted directory and add a 1-based global row number in file order, without shuffling the rows."""
    df = spark.read.parquet(path).selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    row_counts = dict(sorted(df.groupBy("_file").count().collect()))
    offsets_df = create_small_df(
        spark,
        zip(row_counts, accumulate(row_counts.values(), initial=1)),
        "_file string, _start bigint",
    )
    numbered_df = df.join(broadcast(offsets_df), "_file").withColumn(
        position_col, col("_start") + col("_row")
    )
    return numbered_df.drop("_file", "_row", "_start")
