"""Score a tree ensemble with one feature at a time replaced by its value from a donor row.

Each split is evaluated once on the original row and once on the donor, and a swap is propagated only through the
subtrees that use its feature. Features that a tree does not use add no cost.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from tabwright.kernels.tree_shapley import Split, goes_left
from tabwright.kernels.tree_tables import SplitEvaluator


class SplitNode(NamedTuple):
    """An internal node with its split, feature and children. Each child is another node or a leaf index."""

    split: Split
    feature: str
    left: Self | np.integer
    right: Self | np.integer


def swapped_scores(
    trees: Sequence[tuple[SplitNode | np.integer, np.ndarray]],
    inputs: np.ndarray,
    donors: np.ndarray,
    features: Sequence[str],
) -> np.ndarray:
    """Return scores of shape (row, swapped feature) for (row, slot) inputs. Each tree is (root, leaf values)."""
    scores = np.zeros(len(inputs))
    deltas = np.zeros((len(features), len(inputs)))
    feature_index = {feature: i for i, feature in enumerate(features)}
    evaluators = [
        SplitEvaluator(np.ascontiguousarray(rows.T)) for rows in (inputs, donors)
    ]
    for root, leaf_values in trees:
        leaves_by_swap = _find_leaves_by_swap(root, *evaluators)
        baseline = leaf_values.take(leaves_by_swap[None])
        scores += baseline
        for feature in leaves_by_swap.keys() & feature_index.keys():
            deltas[feature_index[feature]] += (
                leaf_values.take(leaves_by_swap[feature]) - baseline
            )
    return (scores + deltas[[feature_index[feature] for feature in features]]).T


def _find_leaves_by_swap(
    node: SplitNode | np.integer, original: SplitEvaluator, donor: SplitEvaluator
) -> dict[str | None, np.ndarray]:
    """Return each row's leaf index, keyed by swapped feature. The ``None`` key holds the result without a swap."""
    if isinstance(node, np.integer):
        return {None: node}
    left = _find_leaves_by_swap(node.left, original, donor)
    right = _find_leaves_by_swap(node.right, original, donor)
    original_mask, donor_mask = (
        goes_left(node.split, evaluator).view(np.uint8)
        for evaluator in (original, donor)
    )
    leaves = {}
    for feature in {node.feature, *left, *right}:
        left_ids = left.get(feature, left[None])
        right_ids = right.get(feature, right[None])
        leaves[feature] = right_ids - (
            donor_mask if feature == node.feature else original_mask
        ) * (right_ids - left_ids)
    return leaves
