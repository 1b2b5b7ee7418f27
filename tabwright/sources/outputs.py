"""Versioned storage for a job's tables, prediction files, models and metrics."""

import json
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.concurrency import map_concurrently
from tabwright.sources.csv_files import write_csv
from tabwright.sources.versions import VersionedFolder
from tabwright.storage import read_text, new_scratch_path, write_text

log = logging.getLogger(__name__)

_SUMMARY = "summary"
_POINTER_FILE = "CURRENT"


class Outputs:
    """The named outputs of one job, stored under ``folder`` or, by default, in a new directory on shared storage.

    Rewriting an output atomically commits a new version without deleting the old one.
    ``latest(name)`` returns the path to read. For external tools, ``<name>/CURRENT`` names that subdirectory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder.rstrip("/") if folder else new_scratch_path(spark, "outputs")
        )

    def path(self, name: str) -> str:
        """Return the directory that contains all versions of an output."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the output has at least one committed version."""
        return any(VersionedFolder(self.spark, self.path(name)).newest_first())

    def latest(self, name: str) -> str:
        """Return the path of an output's latest committed version."""
        return VersionedFolder(self.spark, self.path(name)).latest().path

    def publish(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Write a new version of an output with ``write_fn``, commit it and return its path."""
        path = VersionedFolder(self.spark, self.path(name)).commit(write_fn).path
        write_text(
            self.spark,
            f"{self.path(name)}/{_POINTER_FILE}",
            path.rpartition("/")[2] + "\n",
            replace=True,
        )
        log.info("Wrote %s", path)
        return path

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back, so that downstream steps do not recompute it."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet)
        )

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run ``write_table`` for several tables concurrently."""
        return dict(
            zip(
                tables,
                map_concurrently(
                    self.spark,
                    lambda name: self.write_table(name, tables[name]),
                    tables,
                ),
            )
        )

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as CSV with a header and return its path."""
        return self.publish(name, partial(write_csv, df))

    def write_reports(self, reports: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build several independent reports concurrently and write each as CSV."""
        map_concurrently(
            self.spark, lambda name: self.write_csv(name, reports[name]()), reports
        )

    def write_predictions(
        self,
        df: DataFrame,
        id_col: str,
        prediction_col: str,
        target_col: str,
        name: str = "predictions",
    ) -> str:
        """Write a two-column CSV of IDs and predictions, with the prediction column renamed to ``target_col``."""
        return self.write_csv(
            name, df.select(id_col, col(prediction_col).alias(target_col))
        )

    def write_summary(self, **metrics: object) -> None:
        """Log the job's summary metrics and write them as JSON."""
        log.info("Summary: %s", json.dumps(metrics))
        text = json.dumps(metrics, indent=2) + "\n"
        self.publish(
            _SUMMARY,
            lambda path: write_text(self.spark, f"{path}/{_SUMMARY}.json", text),
        )

    def read_summary(self) -> dict:
        """Read the metrics most recently written by ``write_summary``."""
        return json.loads(
            read_text(self.spark, f"{self.latest(_SUMMARY)}/{_SUMMARY}.json")
        )
