"""Train gradient-boosted trees on cached blocks of binned rows.

Each tree level is one stage. Every task builds histograms of its block's residuals by node and bin, a shuffle sends
all histograms to every task, and all tasks then choose the same splits. A job covers several boosting rounds, and only
completed trees are collected to the driver. A training set that fits in one block needs no histogram exchange or
per-level stage. Ensembles trained on the same rows share stages, even if their parameters and bins differ. The first
two levels of a tree usually share a stage too: see ``TreeGrower``.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame

from tabwright.kernels.tree_growth import (
    TreeGrower,
    Residuals,
    TreeParams,
    PartialTree,
    EarlyStopping,
    sum_partial_aggregates,
    update_margins,
    prepare_worker,
    encode_labels,
)
from tabwright.kernels.tree_tables import (
    SplitEvaluator,
    Tree,
    bin_edges,
    iter_labelled_chunks,
    value_histogram,
)
from tabwright.models.model import BoostingParams

# Margins are cached after each job. Within a job, every stage reapplies the trees that job has built so far.
_ROUNDS_PER_JOB = 6
# Rounds with more leaves than this take longer to apply, so each job runs fewer of them.
_LEAVES_PER_ROUND = 64
# For each ensemble in a batch, a task holds one margin per row plus the histograms of one tree level.
_MAX_MARGINS_PER_TASK = 8_000_000
_MAX_ENSEMBLES = 16
# Each cached margins RDD depends on the previous one. Periodically recomputing from the trees truncates the lineage.
_JOBS_PER_LINEAGE = 12
# Above either limit, a level's histograms are pre-aggregated in a separate stage before being distributed.
_MAX_SENDERS = 32
_MOST_BYTES_RECEIVED = 16_000_000
# On small datasets, many splits tie and rounding breaks the tie. Up to this size, sum as MLlib does to match its splits.
_FEW_ROWS = 10_000

_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class ValidationSet(NamedTuple):
    """One block of validation rows. A regressor in one block ends once their error has used up the ``patience``."""

    block: RDD
    patience: int


def should_monitor_validation(row_count: int) -> bool:
    """Whether some rounds too many would cost a fit on so many rows more than binning its validation rows."""
    return row_count > _FEW_ROWS


@dataclass(frozen=True)
class BinnedRows:
    """Binned data with one block per partition: id, bins shaped (slot, row) and labels. Category codes serve as bins."""

    blocks: RDD
    row_count: int
    codes: list[int | None]
    edges: dict[int, np.ndarray]

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        row_count: int,
        cardinalities: Sequence[int | None],
        max_bins: int,
    ) -> Self:
        """Bin rows of ``features`` and a numeric ``label``. Slots without a cardinality are binned by quantile."""
        numeric_slots = [slot for slot, count in enumerate(cardinalities) if not count]
        num_partitions = rows.rdd.getNumPartitions()

        def compute_histograms(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for features, _ in iter_labelled_chunks(batches, float("inf")):
                serialized = pa.array(
                    [
                        pickle.dumps(value_histogram(features[slot]))
                        for slot in numeric_slots
                    ],
                    pa.binary(),
                )
                yield pa.record_batch(
                    {"key": pa.array(numeric_slots, pa.int64()), "packed": serialized}
                )

        by_slot = _map_to_pair_rdd(rows, compute_histograms).groupByKey(num_partitions)
        edges = by_slot.mapValues(
            lambda histograms: bin_edges(histograms, max_bins)
        ).collectAsMap()
        return cls(
            _bin_rows(rows, cardinalities, edges), row_count, list(cardinalities), edges
        )

    def like(self, rows: DataFrame) -> RDD:
        """Bin another DataFrame into blocks using the same bin edges."""
        return _bin_rows(rows, self.codes, self.edges)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each slot's first bin across all slots, followed by the total bin count."""
        return np.cumsum(
            [
                0,
                *(
                    count or len(self.edges[slot]) + 1
                    for slot, count in enumerate(self.codes)
                ),
            ]
        )

    def grow(
        self,
        params: BoostingParams,
        positive_labels: Sequence[int | None],
        grown: Sequence[list[Tree]],
        rounds: int,
        validation: ValidationSet | None = None,
    ) -> list[list[Tree]]:
        """Continue training the ensembles in ``grown`` up to ``rounds`` trees. Split thresholds are bin indices.

        Each ensemble is a one-vs-rest classifier for its entry in ``positive_labels``, or a regressor for ``None``.
        """
        ensembles = self.growths(params, positive_labels, grown, rounds)
        grow_ensembles(ensembles, validation)
        return [ensemble.trees for ensemble in ensembles]

    def growths(
        self,
        params: BoostingParams,
        positive_labels: Sequence[int | None],
        grown: Sequence[list[Tree]],
        rounds: int,
    ) -> list["Growth"]:
        """Prepare the ensembles that ``grow`` would train, so ``grow_ensembles`` can batch them with other fits."""
        settings = {
            name: value
            for name, value in vars(params).items()
            if name in TreeParams._fields
        }
        is_categorical = [bool(count) for count in self.codes]
        is_logistic = None not in positive_labels
        tree_params = TreeParams(
            self.starts,
            is_categorical,
            is_logistic,
            shortcuts=self.row_count > _FEW_ROWS,
            **settings,
        )
        ensembles = zip(positive_labels, grown or [()] * len(positive_labels))
        return [
            Growth(self, tree_params, positive_label, list(trees), rounds)
            for positive_label, trees in ensembles
        ]

    def with_thresholds(self, trees: Iterable[Tree]) -> list[Tree]:
        """Convert the trees' bin indices to feature thresholds so they can be applied to unbinned inputs."""
        bin_offsets, result = self.starts, []
        thresholds = np.zeros(bin_offsets[-1] + 1)
        for slot, edges in self.edges.items():
            thresholds[bin_offsets[slot] : bin_offsets[slot] + len(edges)] = edges
        for binned_nodes, members in trees:
            nodes = binned_nodes.copy()
            nodes["cut"] = thresholds[
                bin_offsets[binned_nodes["slot"]] + binned_nodes["cut"].astype(int)
            ]
            result.append((nodes, members))
        return result


def _map_to_pair_rdd(rows: DataFrame, func: Callable) -> RDD:
    return rows.mapInArrow(func, "key bigint, packed binary").rdd.mapValues(
        pickle.loads
    )


def _bin_rows(
    rows: DataFrame, cardinalities: Sequence[int | None], edges: dict[int, np.ndarray]
) -> RDD:
    bin_dtype = np.min_scalar_type(
        max(
            [
                1,
                *(len(slot_edges) + 1 for slot_edges in edges.values()),
                *filter(None, cardinalities),
            ]
        )
    )

    def build_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = [np.empty((len(cardinalities), 0), bin_dtype)]
        labels = [np.empty(0)]
        for features, chunk_labels in iter_labelled_chunks(batches):
            for slot, slot_edges in edges.items():
                features[slot] = np.searchsorted(slot_edges, features[slot])
            bins.append(features.astype(bin_dtype))
            labels.append(chunk_labels)
        serialized = pickle.dumps((np.hstack(bins), np.concatenate(labels)))
        yield pa.record_batch(
            {"key": [TaskContext.get().partitionId()], "packed": [serialized]}
        )

    return (
        _map_to_pair_rdd(rows, build_block)
        .partitionBy(rows.rdd.getNumPartitions())
        .persist(_STORAGE_LEVEL)
    )


class Growth(NamedTuple):
    """Training state of one ensemble: its ``trees`` so far and the target number of ``rounds``."""

    binned: BinnedRows
    rules: TreeParams
    positive: int | None
    trees: list[Tree]
    rounds: int

    @property
    def numbers(self) -> range:
        """The indices of the remaining boosting rounds."""
        return range(len(self.trees), self.rounds)


def grow_ensembles(
    ensembles: Sequence[Growth], validation: ValidationSet | None = None
) -> None:
    """Train and append each ensemble's remaining trees. All ensembles must be binned from the same rows."""
    num_blocks = ensembles[0].binned.blocks.getNumPartitions()
    row_count = ensembles[0].binned.row_count
    batch_size = max(
        1, min(_MAX_ENSEMBLES, _MAX_MARGINS_PER_TASK * num_blocks // row_count)
    )
    for batch in batched(
        (ensemble for ensemble in ensembles if ensemble.numbers), batch_size
    ):
        if num_blocks == 1:
            _grow_in_block(batch, validation)
        else:
            while unfinished := [ensemble for ensemble in batch if ensemble.numbers]:
                _grow_across_blocks(unfinished)


def _combine_binnings(ensembles: Sequence[Growth]) -> tuple[RDD, list[int]]:
    """Return the partition-wise union of the distinct binnings, and the index of each ensemble's binning."""
    distinct_rdds = list(
        dict.fromkeys(ensemble.binned.blocks for ensemble in ensembles)
    )
    return reduce(RDD.union, distinct_rdds), [
        distinct_rdds.index(ensemble.binned.blocks) for ensemble in ensembles
    ]


def _grow_in_block(
    ensembles: Sequence[Growth], validation: ValidationSet | None
) -> None:
    """Train and append the remaining trees on a single block, using one task per ensemble."""
    (blocks, binning_indices), configs = _combine_binnings(ensembles), [
        (ensemble.rules, ensemble.positive, ensemble.numbers) for ensemble in ensembles
    ]
    broadcast_trees = blocks.context.broadcast(
        [ensemble.trees for ensemble in ensembles]
    )
    patience = validation and validation.patience

    def replicate_blocks(partition_blocks: list[tuple]) -> Iterator[tuple]:
        return enumerate(
            (partition_blocks[idx], patience and partition_blocks[-1])
            for idx in binning_indices
        )

    def train_ensemble(item: tuple[int, tuple]) -> list[Tree]:
        prepare_worker()
        ensemble_idx, ((bins, labels), validation_block) = item
        tree_params, positive_label, remaining_rounds = configs[ensemble_idx]
        labels = encode_labels(labels, positive_label)
        trees = []
        margins = update_margins(
            np.zeros(len(labels)),
            SplitEvaluator(bins),
            broadcast_trees.value[ensemble_idx],
        )
        early_stopping = validation_block and EarlyStopping(
            *validation_block, broadcast_trees.value[ensemble_idx]
        )
        for round_idx in remaining_rounds:
            partial_tree = PartialTree(round_idx)
            residuals = Residuals(0, bins, labels, margins, round_idx, tree_params)
            while partial_tree.open:
                partial_tree.split(residuals.sums(partial_tree), tree_params)
            margins += partial_tree.nodes["value"].take(residuals.follow(partial_tree))
            trees.append(partial_tree.tree)
            if early_stopping and early_stopping.after(partial_tree.tree) >= patience:
                break
        return trees

    replicas = (
        (blocks.union(validation.block) if validation else blocks)
        .values()
        .glom()
        .flatMap(replicate_blocks)
        .partitionBy(len(binning_indices))
    )
    for ensemble, new_trees in zip(
        ensembles, replicas.map(train_ensemble).collect(), strict=True
    ):
        ensemble.trees.extend(new_trees)
    broadcast_trees.destroy()


def _grow_across_blocks(ensembles: Sequence[Growth]) -> None:
    """Run up to ``_JOBS_PER_LINEAGE`` training jobs and append the new trees. The ensembles share stages."""

    def merge_binnings(records: Iterable[tuple]) -> Iterator[tuple]:
        block_ids, partition_blocks = zip(*records)
        yield block_ids[0], (
            [bins for bins, _ in partition_blocks],
            partition_blocks[0][1],
        )

    blocks, binning_indices = _combine_binnings(ensembles)
    num_partitions = blocks.getNumPartitions()
    broadcast_trees = blocks.context.broadcast(
        [ensemble.trees for ensemble in ensembles]
    )
    merged_blocks = blocks.mapPartitions(merge_binnings, preservesPartitioning=True)
    cached_rdds = [
        _with_margins(merged_blocks, binning_indices, lambda: broadcast_trees.value)
    ]

    all_tree_params = [ensemble.rules for ensemble in ensembles]
    sum_bytes = sum(
        16
        * int(tree_params.starts[-1])
        * 2 ** (tree_params.levels - 1)
        // tree_params.levels
        for tree_params in all_tree_params
    )
    num_leaves = sum(2**tree_params.levels for tree_params in all_tree_params)
    rounds = min(
        _ROUNDS_PER_JOB, max(2, _ROUNDS_PER_JOB * _LEAVES_PER_ROUND // num_leaves)
    )
    try:
        for _ in range(_JOBS_PER_LINEAGE):
            num_stages = max(
                ensemble.rules.levels * len(ensemble.numbers[:rounds])
                for ensemble in ensembles
            )
            inputs, stage_func = cached_rdds[-1], _level(
                ensembles, binning_indices, num_stages
            )
            for _ in range(num_stages):
                inputs = _colocate_messages(
                    cached_rdds[-1],
                    _exchange(
                        inputs.mapPartitionsWithIndex(stage_func),
                        num_partitions,
                        sum_bytes,
                    ),
                )
            result_rdd = inputs.mapPartitionsWithIndex(stage_func)
            (new_trees,) = result_rdd.collect()
            result_rdd.cleanShuffleDependencies()
            for ensemble, ensemble_trees in zip(ensembles, new_trees):
                ensemble.trees.extend(ensemble_trees)
            if not any(ensemble.numbers for ensemble in ensembles):
                break
            cached_rdds.append(
                _with_margins(
                    cached_rdds[-1],
                    binning_indices,
                    lambda new_trees=new_trees: new_trees,
                )
            )
            if len(cached_rdds) > 2:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    broadcast_trees.destroy()


def _with_margins(
    blocks: RDD, binning_indices: Sequence[int], trees: Callable[[], list[list[Tree]]]
) -> RDD:
    """Return persisted blocks with each ensemble's margins updated by its entry in ``trees()``."""

    def update_block(block: tuple) -> tuple:
        prepare_worker()
        binnings, labels, *margins = block
        margins, evaluators = margins or [np.zeros(len(labels))] * len(
            binning_indices
        ), list(map(SplitEvaluator, binnings))
        return (
            binnings,
            labels,
            *(
                update_margins(ensemble_margins, evaluators[idx], new_trees)
                for ensemble_margins, idx, new_trees in zip(
                    margins, binning_indices, trees()
                )
            ),
        )

    return blocks.mapValues(update_block).persist(_STORAGE_LEVEL)


def _level(
    ensembles: Sequence[Growth], binning_indices: Sequence[int], num_stages: int
) -> Callable:
    """Build the stage function, which splits on the previous level's histograms and computes the next level's.

    A task receives its block and, after the first stage, its own ``progress`` and every block's ``sums``. It emits
    updated progress and histograms. Ensembles advance independently and only start trees that can finish within
    ``num_stages``. After the last stage, the first task emits the completed trees instead.
    """
    configs = [
        (ensemble.rules, ensemble.positive, ensemble.numbers) for ensemble in ensembles
    ]

    def run_stage(partition_id: int, records: Iterable[tuple]) -> Iterator:
        prepare_worker()
        received, stage, states = {}, 0, [{} for _ in configs]
        for _, record in records:
            if isinstance(record, tuple):
                binnings, labels, *margins = record
            else:
                received |= record.get("sums", {})
                stage, states = record.get("progress", (stage, states))

        growers = [
            TreeGrower(tree_params, remaining_rounds, **state)
            for (tree_params, _, remaining_rounds), state in zip(configs, states)
        ]
        for grower, histograms in zip(growers, sum_partial_aggregates(received)):
            grower.split(histograms)
        if stage == num_stages:
            return iter([] if partition_id else [[grower.trees for grower in growers]])

        evaluators = list(map(SplitEvaluator, binnings))
        histograms = [
            grower.sums(
                partition_id,
                evaluators[idx],
                encode_labels(labels, positive_label),
                ensemble_margins,
                num_stages - stage,
            )
            for grower, idx, (_, positive_label, _), ensemble_margins in zip(
                growers, binning_indices, configs, margins
            )
        ]
        return iter(
            [
                (
                    partition_id,
                    (stage + 1, [grower.state for grower in growers]),
                    histograms,
                )
            ]
        )

    # The kernels are serialized by value, so pickle them once for all stages of a job.
    serialized = cloudpickle.dumps(run_stage)
    return lambda partition_id, records: pickle.loads(serialized)(partition_id, records)


def _exchange(sent: RDD, tasks: int, sum_bytes: int) -> RDD:
    """Shuffle each task's progress back to its own partition, and its histograms to every partition.

    Numerous or large histograms are tree-aggregated first, until each task's input is within the fan-in limit.
    """
    fan_in = min(_MAX_SENDERS, max(2, _MOST_BYTES_RECEIVED // sum_bytes))

    def route_histograms(
        sender: int, num_senders: int, histograms: list
    ) -> list[tuple]:
        receivers = range(tasks) if num_senders <= fan_in else [sender // fan_in]
        return [(receiver, {"sums": {sender: histograms}}) for receiver in receivers]

    def make_aggregator(num_senders: int) -> Callable:
        def aggregate_partition(
            partition_id: int, records: Iterable[tuple]
        ) -> Iterator[tuple]:
            received = {}
            for receiver, record in records:
                received |= record.get("sums", {})
                if "progress" in record:
                    yield receiver, record
            if received:
                yield from route_histograms(
                    partition_id, num_senders, sum_partial_aggregates(received)
                )

        return aggregate_partition

    messages = sent.flatMap(
        lambda output: [
            (output[0], {"progress": output[1]}),
            *route_histograms(output[0], tasks, output[2]),
        ]
    )
    num_senders = tasks
    while num_senders > fan_in:
        num_senders = -(-num_senders // fan_in)
        messages = messages.partitionBy(tasks).mapPartitionsWithIndex(
            make_aggregator(num_senders)
        )
    return messages.partitionBy(tasks)


def _colocate_messages(blocks: RDD, messages: RDD) -> RDD:
    """Colocate each block with its messages. Both RDDs share a partitioner, so the blocks are not shuffled."""
    # Both hold pickled batches. Unless the deserializers match, PySpark reserializes in a second worker per task.
    messages._jrdd_deserializer = blocks._jrdd_deserializer
    return blocks.union(messages)
