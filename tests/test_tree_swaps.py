"""Tests for permuting features during tree traversal, which is equivalent to scoring every permuted row."""

import numpy as np
import pytest

from tabwright.kernels.tree_shapley import Split
from tabwright.kernels.tree_swaps import SplitNode, swapped_scores
from tabwright.models.training import fit_binary
from tabwright.operators.columns import ColumnRoles
from tests.support import collect_sorted_rows

COLUMN_ROLES = ColumnRoles(("kind", "x", "gappy", "constant"), categorical=("kind",))


def test_swapped_scores_skips_features_unused_by_tree():
    ufunc_calls = []

    class SpyArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, **kwargs):
            ufunc_calls.append(ufunc)
            return getattr(ufunc, method)(*map(np.asarray, inputs), **kwargs)

    tree = SplitNode(Split(0, False, [0.5]), "0", np.uint8(0), np.uint8(1)), np.array(
        [1.0, 5.0]
    ).view(SpyArray)
    scores = swapped_scores(
        [tree], np.zeros((3, 50)), np.ones((3, 50)), list(map(str, range(50)))
    )
    assert scores.tolist() == [[5.0] + [1.0] * 49] * 3 and len(ufunc_calls) <= 3
