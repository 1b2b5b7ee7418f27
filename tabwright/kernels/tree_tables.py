"""Array-based tree representation, feature binning for split thresholds, and vectorised tree traversal."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

# A leaf has slot -1. ``value`` includes the tree's weight, and ``gain`` is summed over the node's training rows.
NODE_DTYPE = np.dtype(
    [
        ("slot", "i4"),
        ("left", "i4"),
        ("right", "i4"),
        ("cut", "f8"),
        ("value", "f8"),
        ("rows", "i8"),
        ("gain", "f8"),
    ]
)

# The nodes (parents before children) and, for each categorical split, the sorted category codes that go left.
Tree = tuple[np.ndarray, dict[int, np.ndarray]]

_STEPS_PER_BLOCK = 10_000
_MAX_CACHED_OUTCOMES = 32_000_000
# Up to this size, evaluating every split on all rows is cheaper than tracking which rows reach each node.
_SMALL_TREE_NODES = 31


class SplitEvaluator:
    """Evaluate splits on a (slot, row) matrix. Results are cached because trees reuse the same few thresholds."""

    def __init__(self, slots: np.ndarray):
        memoize = lru_cache(_MAX_CACHED_OUTCOMES // max(1, slots.shape[1]))
        self.slots = slots
        self.at_most = memoize(
            lambda slot, threshold: slots[slot] <= slots.dtype.type(threshold)
        )
        self._codes = cache(lambda slot: slots[slot].astype(np.intp))

    def among(self, slot: int, codes: Sequence[float]) -> np.ndarray:
        """Return a mask of the rows whose value in ``slot`` is in ``codes``, which must be sorted ascending."""
        lookup = np.zeros(int(codes[-1]) + 2 if len(codes) else 1, dtype=bool)
        lookup[np.asarray(codes, dtype=np.intp)] = True
        return lookup.take(self._codes(slot), mode="clip")


def route_rows(
    tree: Tree, slots: np.ndarray, row_nodes: np.ndarray, first: int = 0
) -> np.ndarray:
    """Route a (slot, row) matrix through the splits from node ``first`` onward, updating ``row_nodes`` in place."""
    (nodes, left_codes), id_type = tree, row_nodes.dtype.type
    for node, (slot, left, right, threshold, *_) in enumerate(
        nodes[first:].tolist(), first
    ):
        if node in left_codes:
            rows = np.flatnonzero(row_nodes == node)
            child_by_code = np.full(int(left_codes[node][-1]) + 2, right, id_type)
            child_by_code[left_codes[node]] = left
            row_nodes[rows] = child_by_code.take(
                slots[slot].take(rows).astype(np.intp), mode="clip"
            )
        elif slot >= 0:
            goes_right = (slots[slot] > slots.dtype.type(threshold)).view(np.uint8)
            row_nodes += (row_nodes == node).view(np.uint8) * (
                id_type(left - node) + goes_right * id_type(right - left)
            )
    return row_nodes


def leaves(tree: Tree, rows: np.ndarray | SplitEvaluator) -> np.ndarray:
    """Return each row's leaf node. Trees that score the same rows should share a ``SplitEvaluator``."""
    (nodes, left_codes), evaluator = tree, (
        SplitEvaluator(rows) if isinstance(rows, np.ndarray) else rows
    )
    if 1 < len(nodes) <= _SMALL_TREE_NODES:
        return _find_subtree_leaves(0, nodes.tolist(), left_codes, evaluator)
    return route_rows(
        tree,
        evaluator.slots,
        np.zeros(evaluator.slots.shape[1], np.min_scalar_type(len(nodes))),
    )


def _find_subtree_leaves(
    node: int, nodes: list[tuple], left_codes: dict, evaluator: SplitEvaluator
) -> np.ndarray | np.uint8:
    slot, left, right, threshold, *_ = nodes[node]
    if slot < 0:
        return np.uint8(node)
    left_ids = _find_subtree_leaves(left, nodes, left_codes, evaluator)
    right_ids = _find_subtree_leaves(right, nodes, left_codes, evaluator)
    goes_left = (
        evaluator.among(slot, left_codes[node])
        if node in left_codes
        else evaluator.at_most(slot, threshold)
    )
    return right_ids - goes_left.view(np.uint8) * (right_ids - left_ids)


def leaf_outputs(tree: Tree, rows: np.ndarray | SplitEvaluator) -> np.ndarray:
    """Return the tree's contribution to each row's margin."""
    return tree[0]["value"].take(leaves(tree, rows))


def to_slot_matrix(features: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a (slot, row) matrix."""
    return np.ascontiguousarray(
        features.flatten().to_numpy().reshape(len(features), -1).T
    )


def iter_labelled_chunks(
    batches: Iterable[pa.RecordBatch], values: float = 2e6
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (slot, row) ``features`` and ``label`` arrays, in chunks of about ``values`` feature values."""

    def concat_buffer() -> tuple[np.ndarray, np.ndarray]:
        labels = np.concatenate([batch["label"].to_numpy() for batch in buffer])
        parts = [
            batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
            for batch in buffer
        ]
        return (
            np.concatenate(parts, axis=1, out=np.empty((len(parts[0]), len(labels)))),
            labels,
        )

    buffer, size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        size += len(batch["features"].flatten())
        if size >= values:
            yield concat_buffer()
            buffer, size = [], 0
    if buffer:
        yield concat_buffer()


def value_histogram(column: np.ndarray) -> np.ndarray:
    """Stack a block's distinct values and their counts. Above 10,000 values, merge them into quantile buckets."""
    values, counts = np.unique(column, return_counts=True)
    if len(values) > _STEPS_PER_BLOCK:
        ranks = counts.cumsum()
        ends = np.unique(
            np.searchsorted(ranks, np.linspace(0, len(column), _STEPS_PER_BLOCK))
        )
        values = values[ends]
        counts = np.diff(ranks[ends], prepend=0)
    return np.stack([values, counts])


def bin_edges(steps: Iterable[np.ndarray], max_bins: int) -> np.ndarray:
    """Merge per-block histograms and return midpoint edges for at most ``max_bins`` roughly equal-frequency bins."""
    values, counts = np.hstack(list(steps))
    values, inverse = np.unique(values, return_inverse=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    ranks = np.bincount(inverse, counts).cumsum().tolist()
    edge_indices = []
    target = stride = ranks[-1] / max_bins
    for i, (rank, next_rank) in enumerate(zip(ranks, ranks[1:])):
        if abs(rank - target) < abs(next_rank - target):
            edge_indices.append(i)
            target += stride
    return midpoints[edge_indices]
