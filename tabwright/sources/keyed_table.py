"""Merge-on-read upserts on plain Parquet."""

import json
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tabwright.functions.scalar import null_as_false
from tabwright.operators.windows import keep_first
from tabwright.sources.buckets import Buckets
from tabwright.sources.versions import VersionedFolder
from tabwright.storage import read_text, write_text

_TOMBSTONE_COLUMN = "_removed"
_VERSION_COLUMN = "_version"
_SNAPSHOT = "snapshot"
_REPLACED_BUCKETS = "_REPLACES"


class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored in hash buckets as a base plus deltas.

    Upserts are atomic and write only the changed rows. Reads return the latest row for each key. A bucket with
    more than ``compact_after`` parts is compacted into one to keep reads cheap; other buckets are not
    rewritten. ``bucket_by`` may be a subset of the key columns, to co-locate related rows in one bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        compact_after: int = 16,
        bucket_by: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.schema = schema.toNullable()
        self.compact_after = compact_after
        self.buckets = Buckets(spark, path, bucket_by or keys)
        self._stored_schema = (
            StructType([*self.schema])
            .add(_TOMBSTONE_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "long")
        )
        self._folder = VersionedFolder(spark, path)
        self._newest = 0
        self._labels: list[str] = []
        self._parts: dict[int, list[str]] = defaultdict(list)

    def labels(self) -> list[str]:
        """Return the labels of the committed upserts, oldest first."""
        self._catch_up()
        return list(self._labels)

    def live_folders(self) -> list[str]:
        """Return the bucket directories still in use. The table's other bucket directories are safe to delete."""
        self._catch_up()
        return [part_path for parts in self._parts.values() for part_path in parts]

    def upsert(
        self, df: DataFrame, label: str, remove: Column | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, deleting the keys where ``remove`` is true.

        Returns the change set as stored.
        """
        if label == _SNAPSHOT:
            raise ValueError(f"The label {_SNAPSHOT!r} is reserved.")
        tombstone = lit(False) if remove is None else null_as_false(remove)
        version = self._folder.commit(partial(self._write, df, tombstone), label)
        self._catch_up()
        if buckets_to_compact := [
            bucket
            for bucket, parts in self._parts.items()
            if len(parts) > self.compact_after
        ]:
            self._folder.commit(
                partial(self._write_snapshot, buckets_to_compact), _SNAPSHOT
            )
        return self.buckets.read(
            self.buckets.folders(version.path).values(), self.schema
        )

    def read(
        self, buckets: Collection[int] | None = None, grouped_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read the current rows, optionally restricted to ``buckets``.

        If the result will be grouped by a subset of the key columns, pass them as ``grouped_by`` so that
        deduplication and the grouping share a single shuffle.
        """
        self._catch_up()
        selected_parts = [
            parts
            for bucket, parts in self._parts.items()
            if buckets is None or bucket in buckets
        ]
        current_df = self.buckets.read(
            (parts[0] for parts in selected_parts), self._stored_schema
        )
        if delta_paths := [
            part_path for parts in selected_parts for part_path in parts[1:]
        ]:
            deltas_df = self.buckets.read(delta_paths, self._stored_schema)
            keep_latest = partial(
                keep_first, keys=self.keys, order_by=[desc(_VERSION_COLUMN)]
            )
            if grouped_by:
                current_df = keep_latest(
                    current_df.unionByName(deltas_df).repartition(*grouped_by)
                )
            else:
                current_df = current_df.join(
                    deltas_df, self.keys, "left_anti"
                ).unionByName(keep_latest(deltas_df))
        return current_df.filter(~col(_TOMBSTONE_COLUMN)).select(*self.schema.names)

    def _catch_up(self) -> None:
        """Update the cached metadata with the versions committed since the last refresh."""
        for version in sorted(
            takewhile(lambda v: v.number > self._newest, self._folder.newest_first())
        ):
            if version.label == _SNAPSHOT:
                for bucket in json.loads(
                    read_text(self.spark, f"{version.path}/{_REPLACED_BUCKETS}")
                ):
                    self._parts.pop(bucket, None)
            else:
                self._labels.append(version.label)
            for bucket, part_path in self.buckets.folders(version.path).items():
                self._parts[bucket].append(part_path)
            self._newest = version.number

    def _write(self, df: DataFrame, tombstone: Column, path: str) -> None:
        self._catch_up()
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        version = lit(self._newest + 1).cast("long")
        self.buckets.write(
            df.select(
                *columns,
                tombstone.alias(_TOMBSTONE_COLUMN),
                version.alias(_VERSION_COLUMN),
            ),
            path,
        )

    def _write_snapshot(self, buckets: list[int], path: str) -> None:
        self._write(self.read(buckets), lit(False), path)
        write_text(self.spark, f"{path}/{_REPLACED_BUCKETS}", json.dumps(buckets))
