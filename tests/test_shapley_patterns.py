"""Tests that Shapley values for a shallow tree are computed once per pattern of split outcomes, not once per row."""

import numpy as np

from tabwright.kernels import tree_shapley
from tabwright.kernels.tree_shapley import Split
from tabwright.models.trees import Node, to_tree_paths


def test_batch_shap_values_are_computed_once_per_pattern_and_match_per_row_values(
    monkeypatch,
):
    categorical_node = Node(
        0.0, 7, 1.0, Split(1, True, [0.0, 2.0]), (Node(1.0, 3), Node(-2.0, 4))
    )
    trees = [
        to_tree_paths(
            Node(
                0.0, 12, 1.0, Split(0, False, [1.5]), (categorical_node, Node(5.0, 5))
            ),
            [0, 1],
        )
    ]
    inputs = np.random.default_rng(0).integers(0, 6, (200, 2)).astype(float)
    per_row_values = np.vstack(
        [tree_shapley.compute_shap_values(trees, row[None], 2) for row in inputs]
    )
    original_term_contributions = tree_shapley._term_contributions
    pattern_counts = []

    def term_contributions_spy(tree, patterns):
        pattern_counts.append(patterns.shape[1])
        return original_term_contributions(tree, patterns)

    monkeypatch.setattr(tree_shapley, "_term_contributions", term_contributions_spy)
    np.testing.assert_allclose(
        tree_shapley.compute_shap_values(trees, inputs, 2), per_row_values, rtol=1e-12
    )
    assert sum(pattern_counts) == 4
