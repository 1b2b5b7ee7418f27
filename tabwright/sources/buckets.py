"""Parquet storage hash-partitioned by key, so reads and writes only touch the affected buckets."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tabwright.operators.rows import create_small_df
from tabwright.storage import exists, list_names, read_text, write_text

_BUCKET_COLUMN = "_bucket"
_BUCKET_COUNT_FILE = "_BUCKETS"


class Buckets:
    """Reads and writes the hash buckets of the store in ``folder``.

    As with streaming state, the bucket count is taken from ``spark.sql.shuffle.partitions`` when the store is
    first opened and is fixed from then on.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        count_path = f"{folder}/{_BUCKET_COUNT_FILE}"
        if not (exists(spark, count_path) and read_text(spark, count_path)):
            write_text(
                spark,
                count_path,
                spark.conf.get("spark.sql.shuffle.partitions"),
                replace=True,
            )
        self.spark = spark
        self._bucket = pmod(xxhash64(*keys), lit(int(read_text(spark, count_path))))

    def touched_by(self, df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the keys in ``df`` hash to."""
        return {bucket for (bucket,) in df.select(self._bucket).distinct().collect()}

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` partitioned by bucket. Adaptive query execution (AQE) splits large buckets across tasks.

        Without AQE, as in a stateful streaming micro-batch, Spark ignores the rebalance hint and every task would
        write a file to every bucket. In that case, repartition so that each bucket is written by one task.
        """
        df = df.withColumn(_BUCKET_COLUMN, self._bucket)
        aqe_enabled = (
            df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        )
        partitioned_df = (
            df.hint("rebalance", _BUCKET_COLUMN)
            if aqe_enabled
            else df.repartition(_BUCKET_COLUMN)
        )
        partitioned_df.write.partitionBy(_BUCKET_COLUMN).parquet(path)

    def folders(self, path: str) -> dict[int, str]:
        """Map the ID of each bucket written under ``path`` to its partition directory."""
        names = [
            name
            for name in list_names(self.spark, path)
            if name.startswith(f"{_BUCKET_COLUMN}=")
        ]
        return {int(name.partition("=")[2]): f"{path}/{name}" for name in names}

    def read(self, paths: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given bucket directories, or return an empty DataFrame if there are none."""
        paths = list(paths)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )
