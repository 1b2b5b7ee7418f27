"""Level-wise regression tree growth: build residual histograms per block, then split on the merged histograms.

Follows MLlib's boosted trees: variance gain, categories ordered by mean target, and no shrinkage on the first tree.
"""

import gc
import os
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from tabwright.kernels.tree_tables import (
    NODE_DTYPE,
    SplitEvaluator,
    Tree,
    leaf_outputs,
    route_rows,
)

_WORKER_PREPARED_ENV_VAR = "TABWRIGHT_WORKER_PREPARED"
_OPEN = "open"
# A joint histogram over several slots saves passes over the rows, as long as it is small and dense.
_MAX_JOINT_CELLS = 32_768
_ROWS_PER_JOINT_CELL = 4


class TreeParams(NamedTuple):
    """Tree training parameters. All slots' bins share one flat array of cells; slot ``i`` starts at ``starts[i]``."""

    starts: np.ndarray
    categorical: list[bool]
    logistic: bool
    max_depth: int
    learning_rate: float
    min_leaf_rows: int
    subsample: float
    feature_fraction: float
    min_gain: float
    seed: int
    shortcuts: bool
    """Whether to skip sums of squares (which cancel out), bundle slots, and use sibling histogram subtraction."""

    @property
    def levels(self) -> int:
        """The maximum number of histogram passes per tree."""
        return max(1, self.max_depth)


@dataclass
class PartialTree:
    """The tree being grown in boosting round ``number``. Its last ``open`` nodes are the next to be split."""

    number: int
    nodes: np.ndarray = field(
        default_factory=lambda: np.array([(-1, -1, -1, 0, 0, 0, 0)], NODE_DTYPE)
    )
    members: dict[int, np.ndarray] = field(default_factory=dict)
    depth: int = 0
    open: int = 1
    totals: np.ndarray | None = None
    parents: np.ndarray | None = None

    @property
    def tree(self) -> Tree:
        """The current tree, with bin indices as thresholds."""
        return self.nodes, self.members

    @property
    def first_split(self) -> tuple:
        """For a tree of depth 1, a key that determines which rows are aggregated for the second level."""
        left = (
            tuple(self.members[0].tolist())
            if self.members
            else float(self.nodes["cut"][0])
        )
        return int(self.nodes["slot"][0]), left, *self.counted().tolist()

    def counted(self) -> np.ndarray:
        """Return the indices of the open nodes whose histograms are built from rows rather than by subtraction."""
        if self.parents is None:
            return np.arange(self.open)
        return np.arange(0, self.open, 2) + self.nodes["rows"][-self.open :].reshape(
            -1, 2
        ).argmin(axis=1)

    def split(self, sums: np.ndarray, params: TreeParams) -> None:
        """Add a level from the merged histograms of the ``counted`` nodes, with shape (moment, node, cell)."""
        # Splits with an empty child divide by zero, but are always rejected.
        with np.errstate(divide="ignore", invalid="ignore"):
            self._split(self._with_siblings(sums), params)

    def _split(self, sums: np.ndarray, params: TreeParams) -> None:
        first_open = len(self.nodes) - self.open
        left, right, category_orders = _sides(sums, params)
        if self.totals is None:
            self.totals = left[..., 0] + right[..., 0]
            self.nodes["rows"], self.nodes["value"] = self.totals[0], self._values(
                self.totals, params
            )

        valid = (np.minimum(left[0], right[0]) >= params.min_leaf_rows) & self._offered(
            params
        )
        node_idx = np.arange(self.open)
        best_cells = np.where(
            valid, _split_score(self.totals, left, right), -np.inf
        ).argmax(axis=1)
        child_sums = np.stack(
            [left[:, node_idx, best_cells], right[:, node_idx, best_cells]], axis=2
        )
        counts = child_sums[0].sum(axis=1)
        means = child_sums[1] / child_sums[0]
        mean_diff = np.abs(means[:, 0] - means[:, 1])
        gains = child_sums[0].prod(axis=1) / counts * mean_diff**2
        above_tolerance = mean_diff > 1e-10 * np.abs(means).sum(axis=1)
        to_split = np.flatnonzero(
            valid[node_idx, best_cells]
            & above_tolerance
            & (gains >= params.min_gain * counts)
        )

        slots = np.searchsorted(params.starts, best_cells[to_split], "right") - 1
        thresholds = best_cells[to_split] - params.starts[slots]
        left_ids = len(self.nodes) + 2 * np.arange(len(to_split))
        splits = {
            "slot": slots,
            "cut": thresholds,
            "left": left_ids,
            "right": left_ids + 1,
            "gain": gains[to_split],
        }
        for name, values in splits.items():
            self.nodes[name][first_open + to_split] = values
        for node, slot, threshold in zip(
            to_split.tolist(), slots.tolist(), thresholds.tolist()
        ):
            if slot in category_orders:
                order = category_orders[slot][node]
                self.members[first_open + node] = np.sort(
                    order[: threshold + 1]
                ).astype(np.min_scalar_type(len(order)))

        self.totals = child_sums[:, to_split].reshape(len(child_sums), -1)
        children = np.repeat(PartialTree(0).nodes, 2 * len(to_split))
        children["rows"], children["value"] = self.totals[0], self._values(
            self.totals, params
        )
        self.nodes, self.depth = np.concatenate([self.nodes, children]), self.depth + 1
        self.open = len(children) if self.depth < params.max_depth else 0
        self.parents = sums[:, to_split] if self.open and params.shortcuts else None

    def _with_siblings(self, sums: np.ndarray) -> np.ndarray:
        if self.parents is None:
            return sums
        all_sums = np.empty((len(sums), self.open, sums.shape[2]))
        counted = self.counted()
        sibling_sums = self.parents - sums
        all_sums[:, counted], all_sums[:, counted ^ 1] = sums, sibling_sums * (
            sibling_sums[0] > 0
        )
        return all_sums

    def _offered(self, params: TreeParams) -> np.ndarray | bool:
        """Return a mask of each open node's candidate split cells after feature subsampling."""
        if params.feature_fraction == 1 or not params.max_depth:
            return params.max_depth > 0
        num_bins = np.diff(params.starts)
        ranks = (
            _make_rng(params, self.number, 0, self.depth)
            .random((self.open, len(num_bins)))
            .argsort(axis=1)
        )
        return np.repeat(
            ranks < params.feature_fraction * len(num_bins), num_bins, axis=1
        )

    def _values(self, totals: np.ndarray, params: TreeParams) -> np.ndarray:
        """Convert mean targets to margins. Targets are twice the residual in regression, else half the log-odds."""
        step = (
            params.learning_rate / (1 if params.logistic else 2) if self.number else 1
        )
        return (
            totals[1]
            / np.maximum(totals[0], 1)
            * (2 * step if params.logistic else step)
        )


class Residuals:
    """A block's pseudo-residuals for one tree, and each row's current node in that tree."""

    def __init__(
        self,
        block: int,
        bins: np.ndarray,
        labels: np.ndarray,
        margins: np.ndarray,
        iteration: int,
        params: TreeParams,
    ):
        self.bins = bins
        self.rules = params
        self.targets = labels
        if iteration and params.logistic:
            with np.errstate(over="ignore"):
                self.targets = 4 * labels / (1 + np.exp(labels * margins))
        elif iteration:
            self.targets = 2 * (labels - margins)
        self.reached = np.zeros(
            len(labels), np.min_scalar_type(2 ** (params.max_depth + 1) - 1)
        )
        self.routed = 0
        self.drawn = (
            params.subsample == 1
            or _make_rng(params, iteration, 1, block).random(len(labels))
            < params.subsample
        )

    def follow(self, sapling: PartialTree) -> np.ndarray:
        """Route rows through the splits added since the last call and return each row's node."""
        route_rows(sapling.tree, self.bins, self.reached, self.routed)
        self.routed = len(sapling.nodes) - sapling.open
        return self.reached

    def sums(self, sapling: PartialTree) -> np.ndarray:
        """Build target histograms as (moment, counted node, cell): count, sum and, without shortcuts, sum of squares."""
        counted = len(sapling.nodes) - sapling.open + sapling.counted()
        starts = self.rules.starts.tolist()
        bins = self.bins
        targets = self.targets
        node_idx = 0
        if sapling.depth or self.drawn is not True:
            row_nodes = self.follow(sapling)
            mask = np.zeros(len(targets), dtype=bool)
            for node in counted.tolist():
                mask |= row_nodes == node
            rows = np.flatnonzero(mask if self.drawn is True else mask & self.drawn)
            bins = bins.take(rows, axis=1)
            targets = targets.take(rows)
            if len(counted) > 1:
                node_idx = (
                    np.searchsorted(counted, range(len(sapling.nodes)))
                    .astype(row_nodes.dtype)
                    .take(row_nodes[rows])
                )

        # Pack the count and the sum into a complex number to accumulate both in one pass.
        weights = [
            _pair_with_ones(targets),
            *([] if self.rules.shortcuts else [targets * targets]),
        ]
        histograms = [
            np.empty((len(counted), starts[-1]), weight.dtype) for weight in weights
        ]
        num_bins = np.diff(starts).tolist()
        max_cells = min(_MAX_JOINT_CELLS, len(targets) // _ROWS_PER_JOINT_CELL) // len(
            counted
        )
        for slots, size in _bundle_slots(
            num_bins, max_cells if self.rules.shortcuts else 0
        ):
            cells = np.full(
                len(targets),
                node_idx,
                np.promote_types(bins.dtype, np.min_scalar_type(len(counted) * size)),
            )
            for slot in slots:
                cells *= num_bins[slot]
                cells += bins[slot]
            for histogram, weight in zip(histograms, weights):
                joint = np.zeros(len(counted) * size, weight.dtype)
                np.add.at(joint, cells.astype(np.intp), weight)
                for slot in slots:
                    joint = joint.reshape(len(counted), num_bins[slot], -1)
                    histogram[:, starts[slot] : starts[slot + 1]], joint = joint.sum(
                        axis=2
                    ), joint.sum(axis=1)
        return np.stack([histograms[0].imag, histograms[0].real, *histograms[1:]])


class TreeGrower:
    """Per-task tree builder for the given boosting ``rounds``. Its ``state`` is carried between stages.

    A round shifts the residuals of all blocks similarly, so a task can predict the next tree's root split from the
    change in its local root histogram and speculatively aggregate the level below in the same stage. The speculative
    histograms are used only if every task predicted the actual split, so speculation never changes the trees.
    """

    def __init__(
        self,
        params: TreeParams,
        rounds: range,
        trees: Sequence[Tree] = (),
        sapling: dict | None = None,
        own_root: np.ndarray | None = None,
        root: np.ndarray | None = None,
    ):
        self.rules = params
        self.numbers = rounds
        self.trees = list(trees)
        self.sapling = sapling and PartialTree(**sapling)
        self.own_root = own_root
        self.root = root

    @property
    def state(self) -> dict:
        """The current training state, as plain values."""
        sapling = self.sapling and vars(self.sapling)
        return {
            "trees": self.trees,
            "sapling": sapling,
            "own_root": self.own_root,
            "root": self.root,
        }

    def sums(
        self,
        block: int,
        evaluator: SplitEvaluator,
        labels: np.ndarray,
        margins: np.ndarray,
        remaining_stages: int,
    ) -> dict:
        """Build the block's histograms for the next level, given its margins from before these rounds."""
        # With per-tree row subsampling, local changes do not predict the changes in other blocks.
        can_speculate = (
            self.root is not None
            and self.rules.subsample == 1
            and self.rules.levels > 1
        )
        if self.sapling is None:
            if (
                len(self.trees) == len(self.numbers)
                or remaining_stages + can_speculate < self.rules.levels
            ):
                return {}
            self.sapling = PartialTree(self.numbers[len(self.trees)])
        margins = update_margins(margins, evaluator, self.trees)
        residuals = Residuals(
            block, evaluator.slots, labels, margins, self.sapling.number, self.rules
        )
        sums = {_OPEN: residuals.sums(self.sapling)}
        if not self.sapling.depth:
            if can_speculate and (predicted_tree := self._foreseen(sums[_OPEN])).open:
                sums[predicted_tree.first_split] = residuals.sums(predicted_tree)
            self.own_root = sums[_OPEN]
        return sums

    def split(self, sums: dict) -> None:
        """Grow the current tree using ``sums``, the histograms merged across all blocks."""
        if self.sapling is None:
            return
        self.sapling.split(sums[_OPEN], self.rules)
        if self.sapling.depth == 1:
            self.root = sums[_OPEN]
            if self.sapling.open and self.sapling.first_split in sums:
                self.sapling.split(sums[self.sapling.first_split], self.rules)
        if not self.sapling.open:
            self.trees.append(self.sapling.tree)
            self.sapling = None

    def _foreseen(self, own_root: np.ndarray) -> PartialTree:
        """Predict the tree after its root split by extrapolating this block's per-cell changes to all blocks."""
        predicted_tree = PartialTree(self.sapling.number)
        scale = self.root[0] / np.maximum(own_root[0], 1)
        predicted_tree.split(self.root + scale * (own_root - self.own_root), self.rules)
        return predicted_tree


class EarlyStopping:
    """How long the squared error of some validation rows has gone without a new best."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray, trees: Sequence[Tree]):
        self.tests = SplitEvaluator(bins)
        self.labels = labels
        self.margins = np.zeros(len(labels))
        self.best, self.rounds = np.inf, 0
        for tree in trees:
            self.after(tree)

    def after(self, tree: Tree) -> int:
        """Add a tree and return the number of rounds without improvement."""
        self.margins += leaf_outputs(tree, self.tests)
        error = np.square(self.labels - self.margins).sum()
        self.best, self.rounds = (
            (error, 0) if error < self.best else (self.best, self.rounds + 1)
        )
        return self.rounds


def sum_partial_aggregates(partials_by_sender: dict[int, list[dict]]) -> list[dict]:
    """Sum the partial aggregates for each ensemble, keeping only the keys reported by every sender.

    Summing in sender order gives identical floating-point results across tasks and retries.
    """
    return [
        {
            key: sum(part[key] for part in parts)
            for key in parts[0]
            if all(key in part for part in parts)
        }
        for parts in zip(*map(partials_by_sender.get, sorted(partials_by_sender)))
    ]


def prepare_worker() -> None:
    """Reduce GC and allocation overhead in a reused Python worker, which would exceed the cost of a tree level."""
    if _WORKER_PREPARED_ENV_VAR not in os.environ:
        os.environ[_WORKER_PREPARED_ENV_VAR] = "1"
        # Spark runs garbage collection after every task, which would otherwise traverse all imported modules.
        gc.freeze()
        # Once it has freed a large array, the allocator reuses memory for smaller ones instead of mapping new pages.
        np.empty(30_000_000, np.uint8)


def encode_labels(labels: np.ndarray, positive_class: int | None) -> np.ndarray:
    """Encode labels one-vs-rest as 1 for ``positive_class`` and -1 otherwise, or leave them unchanged if it is None."""
    return labels if positive_class is None else 2.0 * (labels == positive_class) - 1


def update_margins(
    margins: np.ndarray, evaluator: SplitEvaluator, trees: Sequence[Tree]
) -> np.ndarray:
    """Return a copy of ``margins`` with the outputs of ``trees`` added."""
    margins = margins.copy()
    for tree in trees:
        margins += leaf_outputs(tree, evaluator)
    return margins


def _make_rng(params: TreeParams, *stream_key: int) -> np.random.Generator:
    return np.random.default_rng([params.seed % 2**64, *stream_key])


def _bundle_slots(
    num_bins: Sequence[int], max_cells: int
) -> Iterator[tuple[list[int], int]]:
    """Bundle each high-cardinality slot with as many low-cardinality ones as fit. Yield (slots, joint bin count)."""
    remaining = deque(sorted(range(len(num_bins)), key=num_bins.__getitem__))
    while remaining:
        slots = [remaining.pop()]
        size = num_bins[slots[0]]
        while remaining and size * num_bins[remaining[0]] <= max_cells:
            size *= num_bins[remaining[0]]
            slots.insert(0, remaining.popleft())
        yield slots, size


def _pair_with_ones(targets: np.ndarray) -> np.ndarray:
    paired = np.empty(len(targets), dtype=complex)
    paired.real, paired.imag = targets, 1
    return paired


def _sides(
    sums: np.ndarray, params: TreeParams
) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Return the left and right sums for a split after each cell, and each node's ordering of category codes."""
    left = np.empty_like(sums)
    category_orders = {}
    starts = params.starts.tolist()
    for slot, (start, end) in enumerate(zip(starts, starts[1:])):
        hist = sums[..., start:end]
        if params.categorical[slot]:
            category_orders[slot] = np.where(
                hist[0] > 0, hist[1] / hist[0], np.inf
            ).argsort(axis=1, kind="stable")
            hist = hist[:, np.arange(hist.shape[1])[:, None], category_orders[slot]]
        hist.cumsum(axis=2, out=left[..., start:end])
    return (
        left,
        np.repeat(left[..., params.starts[1:] - 1], np.diff(params.starts), axis=2)
        - left,
        category_orders,
    )


def _split_score(totals: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a score that ranks a node's candidate splits by variance reduction."""
    if len(totals) == 2:
        return left[1] ** 2 / left[0] + right[1] ** 2 / right[0]
    parent = totals[..., None]
    parent_var, left_var, right_var = (
        (sum_sq - total * total / n) / n for n, total, sum_sq in (parent, left, right)
    )
    return (
        parent_var - left[0] / parent[0] * left_var - right[0] / parent[0] * right_var
    )
