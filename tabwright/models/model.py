"""A fitted gradient-boosted model and its input encoding."""

import json
from dataclasses import asdict, dataclass, field, replace
from enum import StrEnum
from functools import cached_property
from typing import Self

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, lit

from tabwright.concurrency import map_concurrently
from tabwright.functions.scalar import sigmoid_label
from tabwright.kernels.tree_tables import Tree
from tabwright.models.inputs import InputEncoder
from tabwright.models.trees import (
    Node,
    build_gbt_model,
    ensemble_margins,
    build_linked_tree,
    read_ensemble,
    write_ensemble,
)
from tabwright.storage import read_text, write_text

_INPUT_COLUMN = "_input"
_METADATA_FILE = "model.json"


class Task(StrEnum):
    """The prediction task: regression, binary (0/1) classification or multiclass classification."""

    REGRESSION = "regression"
    BINARY = "binary"
    MULTICLASS = "multiclass"


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a single fit.

    Setting ``patience`` enables early stopping and makes ``rounds`` an upper limit: boosting stops after
    ``patience`` rounds without improvement in the validation score.
    """

    rounds: int = 30
    max_depth: int = 3
    learning_rate: float = 0.3
    min_leaf_rows: int = 10
    subsample: float = 1.0
    feature_fraction: float = 1.0
    max_bins: int = 32
    min_gain: float = 0.0
    patience: int | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.rounds or self.rounds < 1:
            raise ValueError("Boosting needs a limit of at least one round.")
        if self.patience is not None and self.patience < 1:
            raise ValueError("Patience must be at least one round.")
        if not (
            0 < self.subsample <= 1
            and 0 < self.feature_fraction <= 1
            and 0 < self.learning_rate <= 2
        ):
            raise ValueError(
                "Sampled shares must lie in (0, 1], and the learning rate in (0, 2]."
            )
        if (
            not 0 <= self.max_depth <= 30
            or self.min_leaf_rows < 1
            or self.max_bins < 2
            or self.min_gain < 0
        ):
            raise ValueError(
                "Trees need a depth of 0 to 30, a row per leaf, two bins and a least gain of 0 or more."
            )


@dataclass(frozen=True)
class BoostedModel:
    """Scores raw rows in batch or streaming DataFrames. Only a very large vocabulary requires a shuffle.

    The model has one tree ensemble, or one per class (one-vs-rest) for multiclass tasks. Each ensemble
    outputs a margin: the predicted value for regression, and log-odds otherwise. ``curve`` holds the
    validation score after each round up to the stopping round, if validation data was provided.
    ``rounds_fitted`` counts all rounds trained, including those past the stopping round.
    ``leaf_rows`` holds the full training row count of each leaf when the trees were fitted on subsamples.
    """

    spark: SparkSession = field(repr=False)
    task: Task
    encoder: InputEncoder
    tables: list[list[Tree]] = field(repr=False, compare=False)
    params: BoostingParams
    classes: list = field(default_factory=list)
    curve: list[float | None] = field(default_factory=list)
    rounds_fitted: int = 0
    leaf_rows: list[list[list[int]]] | None = None

    @property
    def rounds(self) -> int:
        """The number of trees in each ensemble."""
        return len(self.tables[0])

    @property
    def best_round(self) -> int:
        """The 0-based index of the last boosting round used for prediction."""
        return self.rounds - 1

    @cached_property
    def ensembles(self) -> list[GBTRegressionModel]:
        """Each ensemble as an MLlib model, which scores encoded vectors without Python workers."""
        cardinalities = [slot.codes for slot in self.encoder.slots]
        return map_concurrently(
            self.spark,
            lambda trees: build_gbt_model(self.spark, trees, cardinalities),
            self.tables,
        )

    @cached_property
    def trees(self) -> list[list[Node]]:
        """Each ensemble's trees as linked nodes, for inspection."""
        ensembles = [
            [build_linked_tree(tree) for tree in trees] for trees in self.tables
        ]
        if self.leaf_rows is None:
            return ensembles
        return [
            [tree.recounted(iter(counts)) for tree, counts in zip(*pair)]
            for pair in zip(ensembles, self.leaf_rows)
        ]

    def round_counts(self) -> dict[str, int]:
        """Return the best round and the number of rounds kept and fitted, for a job summary."""
        return {
            "best_round": self.best_round,
            "rounds_kept": self.rounds,
            "rounds_fitted": self.rounds_fitted,
        }

    def truncated(self, rounds: int) -> Self:
        """Return a copy of the model with only the first ``rounds`` trees of each ensemble."""
        return replace(self, tables=[trees[:rounds] for trees in self.tables])

    def with_margins(
        self, df: DataFrame, output_col: str = "margins", inputs: str = _INPUT_COLUMN
    ) -> DataFrame:
        """Add an array with one margin per ensemble. If ``inputs`` is given, keep the encoded features in that column."""
        margins = ensemble_margins(self.tables, inputs)
        return (
            self.encoder.with_values(df, inputs)
            .withColumn(output_col, margins)
            .drop(_INPUT_COLUMN)
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a column with the predicted value, label or class. Predictions are never NULL."""
        return self.with_margins(df, output_col).withColumn(
            output_col, self.prediction(col(output_col))
        )

    def prediction(self, margins: Column) -> Column:
        """Convert an array of per-ensemble margins to the predicted value, label or class."""
        if self.task is Task.MULTICLASS:
            return lit(self.classes)[array_position(margins, array_max(margins)) - 1]
        return sigmoid_label(margins[0]) if self.task is Task.BINARY else margins[0]

    def save(self, path: str) -> None:
        """Save the model to a new directory: the ensembles in MLlib format, the encoder, and JSON metadata."""
        cardinalities = [slot.codes for slot in self.encoder.slots]
        trees_by_dir = {
            f"{path}/ensemble-{index}": trees for index, trees in enumerate(self.tables)
        }
        map_concurrently(
            self.spark,
            lambda directory: write_ensemble(
                self.spark, trees_by_dir[directory], cardinalities, directory
            ),
            trees_by_dir,
        )
        self.encoder.save(self.spark, f"{path}/encoder")
        metadata = {
            "task": self.task,
            "ensembles": len(self.tables),
            "params": asdict(self.params),
            "classes": self.classes,
            "curve": self.curve,
            "rounds_fitted": self.rounds_fitted,
            "leaf_rows": self.leaf_rows,
        }
        write_text(
            self.spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model. No training data is needed."""
        metadata = json.loads(read_text(spark, f"{path}/{_METADATA_FILE}"))
        ensemble_dirs = [
            f"{path}/ensemble-{index}" for index in range(metadata["ensembles"])
        ]
        return cls(
            spark,
            Task(metadata["task"]),
            InputEncoder.load(spark, f"{path}/encoder"),
            map_concurrently(
                spark, lambda directory: read_ensemble(spark, directory), ensemble_dirs
            ),
            BoostingParams(**metadata["params"]),
            metadata["classes"],
            metadata["curve"],
            metadata["rounds_fitted"],
            metadata["leaf_rows"],
        )
