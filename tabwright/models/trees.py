"""Convert, serialize and score fitted trees. Only this module depends on MLlib's persistence format."""

import json
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.kernels.tree_growth import update_margins, encode_labels
from tabwright.kernels.tree_shapley import Split, TreePaths
from tabwright.kernels.tree_swaps import SplitNode
from tabwright.kernels.tree_tables import (
    NODE_DTYPE,
    SplitEvaluator,
    Tree,
    to_slot_matrix,
    iter_labelled_chunks,
    leaf_outputs,
    leaves,
)
from tabwright.storage import new_scratch_path, write_text

# Tree ID, JSON metadata and weight.
_TREE_METADATA_SCHEMA = "_1 int, _2 string, _3 double"
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass(frozen=True)
class Node:
    """A tree node. ``value`` includes the tree's weight, and ``gain`` is summed over the node's training rows."""

    value: float
    rows: int
    gain: float = 0.0
    split: Split | None = None
    children: tuple[Self, ...] = ()

    def walk(self) -> Iterator[Self]:
        """Yield this node and its descendants in preorder. Leaves come left to right, matching MLlib's leaf indices."""
        yield self
        for child in self.children:
            yield from child.walk()

    def leaves(self) -> list[Self]:
        """Return the leaves from left to right."""
        return [node for node in self.walk() if not node.children]

    def mean_value(self) -> float:
        """Return the tree's mean output over its training rows."""
        return sum(leaf.value * leaf.rows for leaf in self.leaves()) / self.rows

    def recounted(self, leaf_counts: Iterator[int]) -> Self:
        """Return a copy of the tree with row counts recomputed from ``leaf_counts``, given from left to right."""
        children = tuple(child.recounted(leaf_counts) for child in self.children)
        return replace(
            self,
            children=children,
            rows=sum(child.rows for child in children) or next(leaf_counts),
        )


def build_linked_tree(tree: Tree) -> Node:
    """Convert a node table to linked nodes and return the root."""
    table, left_categories = tree[0].tolist(), tree[1]

    def build_node(node: int) -> Node:
        slot, left, right, threshold, value, row_count, gain = table[node]
        if slot < 0:
            return Node(value, row_count)
        split = Split(
            slot,
            node in left_categories,
            (
                left_categories[node].astype(float).tolist()
                if node in left_categories
                else [threshold]
            ),
        )
        return Node(
            value, row_count, gain, split, (build_node(left), build_node(right))
        )

    return build_node(0)


def write_ensemble(
    spark: SparkSession,
    trees: Sequence[Tree],
    cardinalities: Sequence[int | None],
    path: str,
) -> None:
    """Save trees as an MLlib model that predicts their sum. ``cardinalities`` holds each slot's category code count."""

    def build_metadata(class_name: str, **extra: int) -> str:
        header = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "uid": class_name,
        }
        param_maps = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                **header,
                **param_maps,
                **extra,
            }
        )

    def serialize_nodes(
        nodes: np.ndarray, left_categories: dict[int, np.ndarray]
    ) -> Iterator[tuple]:
        table = nodes.tolist()
        node_ids = {
            node: node_id for node_id, node in enumerate(_traverse_preorder(nodes))
        }
        for node, node_id in node_ids.items():
            slot, left, right, threshold, value, row_count, gain = table[node]
            condition = (
                (left_categories[node].astype(float).tolist(), cardinalities[slot])
                if node in left_categories
                else ([threshold], -1)
            )
            split_fields = (
                (-1.0, -1, -1, (-1, [], -1))
                if slot < 0
                else (
                    gain / row_count,
                    node_ids[left],
                    node_ids[right],
                    (slot, *condition),
                )
            )
            yield node_id, value, 0.0, [
                float(row_count),
                row_count * value,
                row_count * value * value,
            ], row_count, *split_fields

    def write_parquet(name: str, rows: list[tuple], schema: str) -> None:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        table = pa.table(
            [
                pa.array(column, field.type)
                for column, field in zip(zip(*rows), arrow_schema)
            ],
            schema=arrow_schema,
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/{name}")

    tree_metadata = build_metadata("DecisionTreeRegressionModel")
    write_parquet(
        "data",
        [
            (tree_id, node)
            for tree_id, tree in enumerate(trees)
            for node in serialize_nodes(*tree)
        ],
        _NODE_DATA_SCHEMA,
    )
    write_parquet(
        "treesMetadata",
        [(tree_id, tree_metadata, 1.0) for tree_id in range(len(trees))],
        _TREE_METADATA_SCHEMA,
    )
    model_metadata = build_metadata(
        "GBTRegressionModel", numFeatures=len(cardinalities), numTrees=len(trees)
    )
    write_text(spark, f"{path}/metadata/part-00000", model_metadata)


def read_ensemble(spark: SparkSession, path: str) -> list[Tree]:
    """Read the trees of a saved MLlib model, scaling each tree's values by its weight."""
    weights = {
        tree_id: weight
        for tree_id, _, weight in spark.read.parquet(f"{path}/treesMetadata").collect()
    }
    nodes_by_tree = defaultdict(dict)
    for row in spark.read.parquet(f"{path}/data").toArrow().to_pylist():
        nodes_by_tree[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"]

    def build_tree(saved_nodes: dict[int, dict], weight: float) -> Tree:
        nodes = np.zeros(len(saved_nodes), NODE_DTYPE)
        left_categories = {}
        for node_id, node in saved_nodes.items():
            (slot, split_values, num_categories), row_count = (
                node["split"].values(),
                node["rawCount"],
            )
            threshold, gain = (
                (split_values[0], node["gain"] * row_count) if slot >= 0 else (0, 0)
            )
            nodes[node_id] = (
                slot,
                node["leftChild"],
                node["rightChild"],
                threshold,
                node["prediction"] * weight,
                row_count,
                gain,
            )
            if num_categories >= 0:
                left_categories[node_id] = np.sort(split_values).astype(int)
        return nodes, left_categories

    return [
        build_tree(nodes_by_tree[tree_id], weights[tree_id])
        for tree_id in sorted(weights)
    ]


def build_gbt_model(
    spark: SparkSession, trees: Sequence[Tree], cardinalities: Sequence[int | None]
) -> GBTRegressionModel:
    """Build an MLlib model that predicts the sum of the trees: the regression value, or a classifier's log-odds."""
    path = new_scratch_path(spark, "trees")
    write_ensemble(spark, trees, cardinalities, path)
    return GBTRegressionModel.load(path)


def _traverse_preorder(nodes: np.ndarray) -> Iterator[int]:
    """Yield node indices in preorder, visiting leaves from left to right."""
    children = nodes[["right", "left"]].tolist()
    stack = [0]
    while stack:
        yield (node := stack.pop())
        stack.extend(child for child in children[node] if child >= 0)


def count_leaf_rows(df: DataFrame, trees: Sequence[Tree]) -> list[list[int]]:
    """Count the labelled rows that reach each leaf of each tree, with leaves ordered from left to right."""

    def count_batch(evaluator: SplitEvaluator, _: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(leaves(tree, evaluator), minlength=len(tree[0]))
                for tree in trees
            ]
        )

    counts_by_tree = np.split(
        _sum_over_batches(df, count_batch),
        np.cumsum([len(nodes) for nodes, _ in trees]),
    )
    return [
        [
            int(counts[node])
            for node in _traverse_preorder(nodes)
            if nodes["slot"][node] < 0
        ]
        for (nodes, _), counts in zip(trees, counts_by_tree)
    ]


def mean_loss_by_round(
    df: DataFrame,
    ensembles: Sequence[Sequence[Tree]],
    positive_classes: Sequence[int | None],
) -> list[float]:
    """Compute the mean loss after each round, summed over the ensembles.

    The loss is deviance for ensembles with a positive class, and squared error otherwise.
    """

    def sum_batch_losses(evaluator: SplitEvaluator, labels: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(ensembles[0]))
        for trees, positive_class in zip(ensembles, positive_classes):
            targets = encode_labels(labels, positive_class)
            margins = np.zeros(len(labels))
            for round_idx, tree in enumerate(trees):
                margins += leaf_outputs(tree, evaluator)
                if positive_class is None:
                    totals[round_idx] += np.square(targets - margins).sum()
                else:
                    totals[round_idx] += (
                        2
                        * (
                            np.log1p(np.exp(-np.abs(margins)))
                            - np.minimum(targets * margins, 0)
                        ).sum()
                    )
        return np.append(totals, len(labels))

    sums = _sum_over_batches(df, sum_batch_losses)
    return (
        (sums[:-1] / sums[-1]).tolist()
        if len(sums)
        else [float("nan")] * len(ensembles[0])
    )


def confusion_by_round(df: DataFrame, trees: Sequence[Tree]) -> list[list[float]]:
    """Compute the confusion matrix (tp, tn, fp, fn) after each round, over the rows whose label is 0 or 1."""

    def count_batch(evaluator: SplitEvaluator, labels: np.ndarray) -> np.ndarray:
        is_positive = labels == 1
        is_negative = labels == 0
        margins = np.zeros(len(labels))
        tp_fp_counts = []
        for tree in trees:
            margins += leaf_outputs(tree, evaluator)
            pred_positive = margins > 0
            tp_fp_counts.append(
                (
                    np.count_nonzero(pred_positive & is_positive),
                    np.count_nonzero(pred_positive & is_negative),
                )
            )
        tp, fp = np.array(tp_fp_counts).T
        return np.column_stack(
            [tp, is_negative.sum() - fp, fp, is_positive.sum() - tp]
        ).ravel()

    return _sum_over_batches(df, count_batch).reshape(-1, 4).tolist() or [
        [0.0] * 4 for _ in trees
    ]


def _sum_over_batches(
    df: DataFrame, batch_fn: Callable[[SplitEvaluator, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch's features and labels, and sum the resulting arrays element-wise."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slots, labels in iter_labelled_chunks(batches):
            values = batch_fn(SplitEvaluator(slots), labels).astype(float)
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    sums_df = (
        df.mapInArrow(map_batches, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    return np.array([value for _, value in sorted(sums_df.collect())])


def ensemble_margins(ensembles: Sequence[Sequence[Tree]], features_col: str) -> Column:
    """Return an array column of per-ensemble margins for ``features_col``. The trees are shipped in the task closure."""

    @arrow_udf("array<double>")
    def compute_margins(features: pa.Array) -> pa.Array:
        evaluator = SplitEvaluator(to_slot_matrix(features))
        scores = np.column_stack(
            [
                update_margins(np.zeros(len(features)), evaluator, trees)
                for trees in ensembles
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * len(ensembles), scores.ravel()
        )

    return compute_margins(features_col)


def with_round_scores(df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Add ``round_scores``, the ensemble's cumulative output after each tree, computed from the ``features`` column."""

    @arrow_udf("array<double>")
    def compute_round_scores(features: pa.Array) -> pa.Array:
        evaluator = SplitEvaluator(to_slot_matrix(features))
        scores = np.empty((len(features), len(trees)))
        margins = np.zeros(len(features))
        for round_idx, tree in enumerate(trees):
            margins += leaf_outputs(tree, evaluator)
            scores[:, round_idx] = margins
        return pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * len(trees), scores.ravel()
        )

    return df.withColumn("round_scores", compute_round_scores("features"))


def to_fork_tree(
    root: Node, slot_to_feature: Sequence[str]
) -> tuple[SplitNode | np.integer, np.ndarray]:
    """Convert a tree to the ``tree_swaps`` kernel's format and return its root and leaf values."""
    leaf_values = np.array([leaf.value for leaf in root.leaves()])
    leaf_ids = iter(
        np.arange(len(leaf_values), dtype=np.min_scalar_type(len(leaf_values)))
    )

    def convert_node(node: Node) -> SplitNode | np.integer:
        if not node.children:
            return next(leaf_ids)
        return SplitNode(
            node.split,
            slot_to_feature[node.split.slot],
            *map(convert_node, node.children),
        )

    return convert_node(root), leaf_values


def to_tree_paths(root: Node, slot_to_feature: Sequence[int]) -> TreePaths:
    """Convert a tree to the Shapley kernel's format. Slots of the same feature share a single attribution."""
    splits: list[Split] = []
    paths: list[dict[int, list[tuple[int, int, float]]]] = []

    def collect_paths(
        node: Node, steps: dict[int, list[tuple[int, int, float]]]
    ) -> None:
        if not node.children:
            paths.append(steps)
            return
        split_idx = len(splits)
        feature = slot_to_feature[node.split.slot]
        splits.append(node.split)
        for direction, child in zip((1, -1), node.children):
            collect_paths(
                child,
                {
                    **steps,
                    feature: [
                        *steps.get(feature, []),
                        (split_idx, direction, child.rows / node.rows),
                    ],
                },
            )

    collect_paths(root, {})
    # Paths with fewer features are padded with always-true terms, which contribute nothing.
    shape = (max(map(len, paths)), len(paths))
    directions = np.zeros((*shape, len(splits)))
    cover_fractions = np.ones(shape)
    features = np.zeros(shape, dtype=int)
    for leaf, path in enumerate(paths):
        for term, (feature, steps) in enumerate(path.items()):
            features[term, leaf] = feature
            for split_idx, direction, fraction in steps:
                directions[term, leaf, split_idx] = direction
                cover_fractions[term, leaf] *= fraction
    return TreePaths(
        splits,
        np.array([leaf.value for leaf in root.leaves()]),
        directions,
        cover_fractions,
        features,
    )
