"""Exact Shapley values of a tree ensemble (path-dependent TreeSHAP, Lundberg et al., arXiv:1802.03888).

A leaf's weight is a product of one factor per feature on its path: 0 or 1 if the feature is known,
and otherwise the fraction of training rows that took that branch. For a product, the Shapley sum over
coalitions equals the integral of a low-degree polynomial, which Gauss-Legendre quadrature computes exactly.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tabwright.kernels.tree_tables import SplitEvaluator

_CELLS_PER_BLOCK = 100_000


class Split(NamedTuple):
    """A split on one input slot. A value goes left if it is in ``left`` (categorical) or at most ``left[0]``."""

    slot: int
    categorical: bool
    left: list[float]


class TreePaths(NamedTuple):
    """A tree's root-to-leaf paths. A term is one feature on one path; term arrays have shape (feature, leaf)."""

    splits: list[Split]
    leaf_values: np.ndarray
    turns: np.ndarray
    """Branch direction per term and split: 1 if the path goes left on that feature, -1 if right, otherwise 0."""
    shares: np.ndarray
    features: np.ndarray


def goes_left(split: Split, evaluator: SplitEvaluator) -> np.ndarray:
    """Return a mask of the rows that go to the split's left child."""
    return (
        evaluator.among(split.slot, split.left)
        if split.categorical
        else evaluator.at_most(split.slot, split.left[0])
    )


def compute_shap_values(
    trees: Sequence[TreePaths], inputs: np.ndarray, feature_count: int
) -> np.ndarray:
    """Compute SHAP values of shape (row, feature) for inputs of shape (row, slot)."""
    shap_values = np.zeros((feature_count, len(inputs)))
    evaluator = SplitEvaluator(np.ascontiguousarray(inputs.T))
    for tree in trees:
        if not tree.splits:
            continue
        used_features, term_feature_idx = np.unique(tree.features, return_inverse=True)
        term_to_feature = np.eye(len(used_features))[:, term_feature_idx.ravel()]
        patterns, pattern_idx = _outcome_patterns(
            np.array([goes_left(split, evaluator) for split in tree.splits])
        )
        shap_by_pattern = np.empty((len(used_features), patterns.shape[1]))
        batch_size = max(1, _CELLS_PER_BLOCK // tree.shares.size)
        for start in range(0, patterns.shape[1], batch_size):
            batch = slice(start, start + batch_size)
            shap_by_pattern[:, batch] = term_to_feature @ _term_contributions(
                tree, patterns[:, batch]
            )
        for feature, values in zip(used_features, shap_by_pattern):
            shap_values[feature] += values.take(pattern_idx)
    return shap_values.T


def _outcome_patterns(outcomes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the outcome patterns to evaluate and each row's pattern index, for outcomes of shape (split, row).

    A row's contributions depend only on its pattern, and a shallow tree has fewer patterns than there are rows.
    """
    num_splits, num_rows = outcomes.shape
    if 2**num_splits > num_rows:
        return outcomes, np.arange(num_rows)
    bits = (1 << np.arange(num_splits)).astype(np.min_scalar_type(2**num_splits))[
        :, None
    ]
    return np.arange(2**num_splits) & bits > 0, np.bitwise_or.reduce(outcomes * bits)


def _term_contributions(tree: TreePaths, patterns: np.ndarray) -> np.ndarray:
    follows_path = tree.turns @ np.where(patterns, 1.0, -1.0) == np.abs(tree.turns).sum(
        axis=2, keepdims=True
    )
    cover_fractions = tree.shares[:, :, None]
    delta = follows_path - cover_fractions

    integral = np.zeros_like(delta)
    for point, weight in zip(
        *np.polynomial.legendre.leggauss((len(cover_fractions) + 1) // 2)
    ):
        factors = cover_fractions + delta * (point + 1) / 2
        integral += weight / 2 * factors.prod(axis=0) / factors
    return (tree.leaf_values[:, None] * delta * integral).reshape(tree.shares.size, -1)
