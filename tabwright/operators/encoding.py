"""Label encoding for categorical columns and mean imputation for numeric columns, fitted on training data only."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple, Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tabwright.functions.base import double_array, quoted
from tabwright.functions.scalar import flag
from tabwright.operators.columns import ColumnRoles
from tabwright.operators.joins import join_lookup, stored_bytes
from tabwright.operators.reshape import unpivot_numeric, unpivot_typed
from tabwright.operators.windows import with_ordinal
from tabwright.session import get_broadcast_threshold
from tabwright.storage import checkpoint, read_text, write_text

_SLOTS = "_SLOTS.json"


def nominal(num_levels: int) -> dict:
    """Build MLlib metadata marking a column as nominal, with codes below ``num_levels``."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_levels}}


def feature_vector(values: Column, slots: Sequence[tuple[str, int | None]]) -> Column:
    """Convert a double array to the MLlib ``features`` vector. Each slot is (name, cardinality or None if numeric)."""
    attributes = {"nominal": [], "numeric": []}
    for index, (name, num_levels) in enumerate(slots):
        if num_levels is None:
            attributes["numeric"].append({"idx": index, "name": name})
        else:
            attributes["nominal"].append(
                {"idx": index, "name": name, "num_vals": num_levels}
            )
    non_empty_attrs = {
        attr_type: entries for attr_type, entries in attributes.items() if entries
    }
    metadata = {"ml_attr": {"attrs": non_empty_attrs, "num_attrs": len(slots)}}
    return array_to_vector(values).alias("features", metadata=metadata)


class ColumnLevels(NamedTuple):
    """A column's fitted ``_level`` to ``_code`` lookup table, with its cardinality, mode and broadcast eligibility."""

    table: DataFrame
    count: int
    commonest: object
    commonest_code: int | None
    small: bool


@dataclass(frozen=True)
class Vocabulary:
    """The distinct non-null training values of each column, indexed from 0 in their native type's ascending order.

    Levels are stored in a distributed table, so column cardinality is not limited.
    """

    columns: dict[str, ColumnLevels]
    levels: DataFrame | None = None
    slot_of: dict[str, str] | None = None

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> Self:
        """Fit the vocabulary for all given columns in a single scan."""
        if not columns:
            return cls({})
        long_df, slot_map = unpivot_typed(train, columns)
        slots = long_df.columns[1:]
        frequencies = (
            long_df.dropna(how="all", subset=slots).groupBy(*long_df.columns).count()
        )
        return cls._describe(
            checkpoint(with_ordinal(frequencies, ["column_name"], slots, "_code")),
            slot_map,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the levels and their codes to a new directory."""
        if self.columns:
            self.levels.write.parquet(path)
        write_text(spark, f"{path}/{_SLOTS}", json.dumps(self.slot_of))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved vocabulary."""
        slot_map = json.loads(read_text(spark, f"{path}/{_SLOTS}"))
        return (
            cls._describe(spark.read.parquet(path), slot_map) if slot_map else cls({})
        )

    @classmethod
    def _describe(cls, levels: DataFrame, slot_map: dict[str, str]) -> Self:
        slots = sorted(set(slot_map.values()))
        summaries = levels.groupBy("column_name").agg(
            F.count("*").alias("levels"),
            stored_bytes(levels).alias("bytes"),
            min_by(struct("_code", *slots), struct(-col("count"), "_code")).alias(
                "commonest"
            ),
        )
        summary_by_column = {row["column_name"]: row for row in summaries.collect()}

        def build_column_levels(name: str) -> ColumnLevels:
            lookup = levels.filter(col("column_name") == name).select(
                col(slot_map[name]).alias("_level"), "_code"
            )
            if name not in summary_by_column:
                return ColumnLevels(lookup, 0, None, None, True)
            _, num_levels, size_bytes, mode_row = summary_by_column[name]
            can_broadcast = size_bytes <= get_broadcast_threshold(levels.sparkSession)
            return ColumnLevels(
                lookup,
                num_levels,
                mode_row[slot_map[name]],
                mode_row["_code"],
                can_broadcast,
            )

        return cls(
            {name: build_column_levels(name) for name in slot_map}, levels, slot_map
        )

    def replace_unseen(self, df: DataFrame) -> DataFrame:
        """Replace NULL and unseen values with the most frequent training value."""
        for name, levels in self.columns.items():
            value = when(isnotnull("_code"), col(name)).otherwise(lit(levels.commonest))
            df = self.with_code(df, name).withColumn(name, value).drop("_code")
        return df

    def encode(
        self, df: DataFrame, unseen: Literal["commonest", "extra"] = "commonest"
    ) -> DataFrame:
        """Replace each value with its code and mark the columns as nominal.

        NULL and unseen values get the most frequent training value's code or one extra code, depending on ``unseen``.
        """
        for name, levels in self.columns.items():
            fallback_code, num_codes = {
                "commonest": (levels.commonest_code, levels.count),
                "extra": (levels.count, levels.count + 1),
            }[unseen]
            encoded_df = self.with_code(df, name).withColumn(
                name, coalesce("_code", lit(fallback_code))
            )
            df = encoded_df.drop("_code").withMetadata(name, nominal(num_codes))
        return df

    def with_code(
        self, df: DataFrame, name: str, code_column: str = "_code"
    ) -> DataFrame:
        """Add the codes for column ``name``, with NULL for unseen values. Supports streaming DataFrames."""
        levels = self.columns[name]
        keyed_df = df.withColumn("_level", col(quoted(name)))
        lookup = levels.table.withColumnRenamed("_code", code_column)
        if df.isStreaming and not levels.small:
            # A stream cannot be sampled for hot keys; the micro-batch size limits skew instead.
            return keyed_df.join(lookup, "_level", "left").drop("_level")
        return join_lookup(
            keyed_df, lookup, ["_level"], "left", small=levels.small
        ).drop("_level")


def replace_unseen(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace NULL and unseen values in ``test`` with the mode from ``train``, using the smallest value on ties."""
    return Vocabulary.fit(train, columns).replace_unseen(test)


def label_encode(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Label-encode the columns in both DataFrames using the sorted training values."""
    vocabulary = Vocabulary.fit(train, columns)
    return vocabulary.encode(train), vocabulary.encode(test)


def assemble_features(train: DataFrame, df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Encode, impute and assemble the features of ``df``, fitting only on ``train``.

    Categorical columns are label-encoded, with one extra code for NULL and unseen values. Numeric NULLs are
    imputed with the training mean (0 if there is none) and flagged in ``<column>_missing``. The ``features``
    vector contains all of these, with the encoded columns marked as nominal.
    """
    vocabulary = Vocabulary.fit(train, roles.categorical)
    means = dict(
        unpivot_numeric(train, roles.numeric)
        .groupBy("column_name")
        .avg("value")
        .collect()
    )
    imputed = {
        name: coalesce(name, lit(means.get(name) or 0.0)) for name in roles.numeric
    }
    missing_flags = {f"{name}_missing": flag(isnull(name)) for name in roles.numeric}

    slots = [(name, levels.count + 1) for name, levels in vocabulary.columns.items()]
    slots += [(name, None) for name in (*imputed, *missing_flags)]
    vector = feature_vector(double_array(name for name, _ in slots), slots)
    return (
        vocabulary.encode(df, unseen="extra")
        .withColumns(imputed | missing_flags)
        .select("*", vector)
    )
