"""Encode raw columns as the non-null numeric features that tree models require."""

import json
from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, expr, when

from tabwright.concurrency import run_concurrently
from tabwright.functions.base import prevent_inlining, quoted
from tabwright.operators.columns import ColumnRoles
from tabwright.operators.encoding import Vocabulary
from tabwright.operators.groups import aggregate_by_keys
from tabwright.operators.reshape import unpivot_numeric
from tabwright.storage import read_text, write_text


class Slot(NamedTuple):
    """One element of the feature vector, with its source feature and, if categorical, its number of codes."""

    name: str
    feature: str
    codes: int | None = None


@dataclass(frozen=True)
class InputEncoder:
    """Encodes categorical features and imputes numeric ones using statistics from the training data.

    Every category seen in training gets its own code, regardless of frequency or cardinality. Missing and
    unseen values share one extra code. Missing or infinite numeric values are imputed with the training mean.
    Columns that had such values in training also get a missing-value indicator that the trees can split on.
    """

    features: list[str]
    vocabulary: Vocabulary
    means: dict[str, float]
    flagged: list[str]

    @classmethod
    def fit(cls, train_df: DataFrame, roles: ColumnRoles) -> Self:
        """Learn the levels of each categorical column and the mean of each numeric column."""
        finite_value = when(F.abs("value") < float("inf"), col("value"))
        stats_df = aggregate_by_keys(
            unpivot_numeric(train_df, roles.numeric),
            ["column_name"],
            mean=avg(finite_value),
            gaps=bool_or(finite_value.isNull()),
        )
        stats, vocabulary = run_concurrently(
            train_df.sparkSession,
            stats_df.collect,
            lambda: Vocabulary.fit(train_df, roles.categorical),
        )
        means = dict.fromkeys(roles.numeric, 0.0) | {
            name: mean for name, mean, _ in stats if mean is not None
        }
        # Round the means: the last digits of a distributed sum depend on the partitioning and would affect the trees.
        means = {name: float(f"{mean:.12g}") for name, mean in means.items()}
        indicator_cols = sorted(
            name
            for name, mean, has_missing in stats
            if has_missing and mean is not None
        )
        return cls(list(roles.features), vocabulary, means, indicator_cols)

    def only(self, features: Collection[str]) -> Self:
        """Return an encoder for a subset of the features, equivalent to refitting on the same training data."""

        def select_features(mapping: dict) -> dict:
            return {name: value for name, value in mapping.items() if name in features}

        vocabulary = Vocabulary({})
        if columns := select_features(self.vocabulary.columns):
            vocabulary = replace(
                self.vocabulary,
                columns=columns,
                slot_of=select_features(self.vocabulary.slot_of),
            )
        feature_cols, indicator_cols = (
            [name for name in names if name in features]
            for names in (self.features, self.flagged)
        )
        return type(self)(
            feature_cols, vocabulary, select_features(self.means), indicator_cols
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder to a new directory."""
        self.vocabulary.save(spark, f"{path}/levels")
        metadata = {
            "features": self.features,
            "means": self.means,
            "flagged": self.flagged,
        }
        write_text(spark, f"{path}/inputs.json", json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved encoder."""
        metadata = json.loads(read_text(spark, f"{path}/inputs.json"))
        return cls(vocabulary=Vocabulary.load(spark, f"{path}/levels"), **metadata)

    @property
    def slots(self) -> list[Slot]:
        """The feature vector layout: category codes, then numeric values, then missing-value indicators."""
        return [
            *(
                Slot(name, name, levels.count + 1)
                for name, levels in self.vocabulary.columns.items()
            ),
            *(Slot(name, name) for name in self.means),
            *(Slot(f"{name}_missing", name) for name in self.flagged),
        ]

    def with_values(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's encoded feature vector as an array of doubles."""
        encoded_df, unknown_codes = df, {}
        for i, (name, levels) in enumerate(self.vocabulary.columns.items()):
            encoded_df, unknown_codes[f"_code_{i}"] = (
                self.vocabulary.with_code(encoded_df, name, f"_code_{i}"),
                levels.count,
            )
        code_exprs = [
            f"double(coalesce({code_col}, {default}))"
            for code_col, default in unknown_codes.items()
        ]
        # NaN sorts above infinity in Spark, so a single comparison excludes NaN, infinity and NULL.
        is_finite = {
            name: f"abs(double({quoted(name)})) < double('inf')" for name in self.means
        }
        numeric_exprs = [
            f"if({is_finite[name]}, double({quoted(name)}), {mean!r}D)"
            for name, mean in self.means.items()
        ]
        indicator_exprs = [f"if({is_finite[name]}, 0D, 1D)" for name in self.flagged]
        vector = prevent_inlining(
            expr(f"array({', '.join(code_exprs + numeric_exprs + indicator_exprs)})")
        )
        return encoded_df.select("*", vector.alias(output_col)).drop(*unknown_codes)
