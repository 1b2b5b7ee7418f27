"""Streaming file source for a landing directory of Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabwright.operators.columns import nan_to_null
from tabwright.session import STATE_SETTINGS, with_defaults
from tabwright.sources.outputs import Outputs


@dataclass(frozen=True)
class Feed:
    """The landing directory and trigger settings of a streaming file source.

    Without a trigger ``interval`` such as ``"1 minute"``, the job processes the available files and exits.
    With one, it polls the directory until it is stopped.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the files as a streaming DataFrame with the given schema, converting NaN to NULL."""
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return nan_to_null(reader.parquet(self.folder))

    def run(self, writer: DataStreamWriter, outputs: Outputs) -> None:
        """Run a streaming query on this feed, resuming from its checkpoint under ``outputs``.

        State is stored in RocksDB unless the session sets another provider. A resumed query keeps its original one.
        """
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        with with_defaults(outputs.spark, STATE_SETTINGS):
            query = (
                writer.option("checkpointLocation", outputs.path("progress"))
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
