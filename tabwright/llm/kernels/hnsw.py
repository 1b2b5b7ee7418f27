"""A batched hierarchical navigable small-world (HNSW) index over unit vectors (Malkov and Yashunin, 2018).

Vectors must be in random order. Layer ``l`` holds the first ``n / degree ** l`` of them, which then gives the usual
geometric level distribution. Each layer is a matrix of neighbour indices, padded with -1.
"""

import math
from collections.abc import Iterator

import numpy as np

from tabwright.llm.kernels.arrays import distinct, ranges, weighted_slices

QUERIES_PER_BATCH = 256
# Sentinel beam width for brute-force search, the fallback when no beam reaches the target recall.
EXHAUSTIVE_BEAM = 2**62
_MAX_BATCH_SIZE = 2048
_EDGES_PER_BATCH = 32_768
# A beam entry packs distance, node and an "expanded" bit into one integer, so a plain sort orders a beam by distance.
_EMPTY_ENTRY = np.iinfo(np.int64).max


class Graph:
    """An HNSW graph over one shard of vectors."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph by inserting vectors in growing batches, connecting each to up to ``degree`` neighbours."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        layers = [
            np.full((size, degree if level else 2 * degree), -1, np.int32)
            for level, size in enumerate(sizes)
        ]
        graph, num_inserted = cls(vectors, layers), 1
        while num_inserted < len(vectors):
            level = sum(size > num_inserted for size in sizes) - 1
            stop = min(2 * num_inserted, num_inserted + _MAX_BATCH_SIZE, sizes[level])
            graph._insert(np.arange(num_inserted, stop), level, degree, beam)
            num_inserted = stop
        return graph

    def within(
        self, queries: np.ndarray, beam: int, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a range search, yielding bounded batches of distinct (query, node) pairs at ``min_cosine`` or above.

        The beam search only provides seed nodes. The search then follows all edges, in both directions, through
        every node within 1.5 times the threshold angle. The beam width therefore does not limit the number of
        results, and a match is found even if its only neighbour is just outside the threshold.
        """
        if beam == EXHAUSTIVE_BEAM:
            for batch in weighted_slices(
                np.full(len(queries), len(self.vectors)), _EDGES_PER_BATCH
            ):
                query, node = np.nonzero(queries[batch] @ self.vectors.T >= min_cosine)
                yield batch.start + query, node
            return
        offsets, neighbours = self._undirected()
        expansion_cosine = math.cos(min(1.5 * math.acos(max(min_cosine, -1)), math.pi))
        for start in range(0, len(queries), QUERIES_PER_BATCH):
            batch = queries[start : start + QUERIES_PER_BATCH]
            nodes, cosines = self._search(0, batch, self._descend(batch, 0, beam), beam)
            query, column = np.nonzero(cosines >= expansion_cosine)
            frontier = [(query, nodes[query, column], cosines[query, column])]
            visited = np.zeros((len(batch), len(self.vectors)), bool)
            visited[query, nodes[query, column]] = True
            while frontier:
                query, node, cosines = frontier.pop()
                yield start + query[cosines >= min_cosine], node[cosines >= min_cosine]
                degrees = offsets[node + 1] - offsets[node]
                for chunk in weighted_slices(degrees, _EDGES_PER_BATCH):
                    pair_ids = np.repeat(
                        query[chunk] * len(self.vectors), degrees[chunk]
                    )
                    pair_ids += neighbours[ranges(offsets[node[chunk]], degrees[chunk])]
                    next_query, next_node = np.divmod(
                        distinct(pair_ids[~visited.take(pair_ids)]), len(self.vectors)
                    )
                    visited[next_query, next_node] = True
                    cosines = np.einsum(
                        "ij,ij->i", batch[next_query], self.vectors[next_node]
                    )
                    if (in_range := cosines >= expansion_cosine).any():
                        frontier.append(
                            (
                                next_query[in_range],
                                next_node[in_range],
                                cosines[in_range],
                            )
                        )

    def _descend(self, queries: np.ndarray, level: int, beam: int) -> np.ndarray:
        """Find each query's entry point for ``level`` by greedily searching the layers above it.

        Greedy search can get stuck if it starts in a dense cluster of near-duplicates. It therefore starts at the
        best node of the lowest layer whose full scan costs no more than the beam search, so a wider beam also gives
        a more reliable entry point.
        """
        if level == len(self.layers) - 1:
            return np.zeros(len(queries), np.int64)
        min_scan_level = sum(
            len(layer) > beam * self.layers[0].shape[1] for layer in self.layers
        )
        start_level = max(level + 1, min_scan_level)
        entry_points = (
            queries @ self.vectors[: len(self.layers[start_level])].T
        ).argmax(axis=1)
        for upper_level in range(start_level - 1, level, -1):
            entry_points = self._search(upper_level, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _search(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one layer best-first; return the ``beam`` nearest visited nodes, nearest first, and their cosines."""
        adjacency = self.layers[level]
        stride = len(self.layers[level]) + 1
        active = np.arange(len(queries))
        # Each query's first flag is reserved for the padding neighbour -1, which is always marked as visited.
        visited = np.zeros(len(queries) * stride, bool)
        visited[active * stride] = visited[active * stride + entry_points + 1] = True
        result = np.full((len(queries), beam), _EMPTY_ENTRY)
        result[:, :1] = _pack_beam_entries(
            self._cosines(queries, entry_points[:, None]), entry_points[:, None]
        )
        beams = result.copy()
        while len(active):
            rows = np.arange(len(active))
            column = (beams & 1).argmin(axis=1)
            best = beams[rows, column]
            if (done := (best & 1).astype(bool)).any():
                result[active[done]] = beams[done]
                active = active[~done]
                beams = beams[~done]
                queries = queries[~done]
                continue
            beams[rows, column] = best | 1
            nodes = adjacency.take((best & 0xFFFFFFFF) >> 1, axis=0)
            flag_indices = nodes + (active * stride + 1)[:, None]
            candidates = np.where(
                visited.take(flag_indices),
                _EMPTY_ENTRY,
                _pack_beam_entries(self._cosines(queries, nodes), nodes),
            )
            visited[flag_indices] = True
            beams = np.sort(np.hstack([beams, candidates]), axis=1)[:, :beam]
        distances = (result >> 32).astype(np.int32).view(np.float32)
        is_empty = result == _EMPTY_ENTRY
        return np.where(is_empty, -1, (result & 0xFFFFFFFF) >> 1), np.where(
            is_empty, -np.inf, 2 - distances
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _insert(
        self, nodes: np.ndarray, top_level: int, degree: int, beam: int
    ) -> None:
        selected = np.full((top_level + 1, len(nodes), degree), -1)
        for start in range(0, len(nodes), QUERIES_PER_BATCH):
            chunk = slice(start, start + QUERIES_PER_BATCH)
            queries = self.vectors[nodes[chunk]]
            # The rest of the batch is not in the graph yet, so add its closest nodes as candidates directly.
            closest = np.argpartition(
                -queries @ self.vectors[nodes].T, min(degree, len(nodes) - 1)
            )
            batch_neighbours = nodes[closest[:, : degree + 1]]
            entry_points = self._descend(queries, top_level, beam)
            for level in range(top_level, -1, -1):
                candidates, _ = self._search(level, queries, entry_points, beam)
                selected[level, chunk], entry_points = (
                    self._select(
                        nodes[chunk], np.hstack([candidates, batch_neighbours]), degree
                    ),
                    candidates[:, 0],
                )
        for adjacency, targets in zip(self.layers, selected):
            adjacency[nodes, :degree] = targets
            self._link_back(
                adjacency,
                np.repeat(nodes, degree)[targets.ravel() >= 0],
                targets[targets >= 0],
            )

    def _link_back(
        self, adjacency: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add the reverse of each new edge, and prune the neighbours of nodes that exceed the maximum degree."""
        max_degree = adjacency.shape[1]
        is_new = (adjacency[targets] != sources[:, None]).all(axis=1)
        order = np.argsort(targets[is_new], kind="stable")
        affected, row, counts = np.unique(
            targets[is_new][order], return_inverse=True, return_counts=True
        )
        column = (adjacency[affected] >= 0).sum(axis=1)[row] + ranges(0, counts)
        candidates = np.hstack(
            [adjacency[affected], np.full((len(affected), max_degree), -1)]
        )
        in_bounds = column < 2 * max_degree
        candidates[row[in_bounds], column[in_bounds]] = sources[is_new][order][
            in_bounds
        ]
        adjacency[affected] = candidates[:, :max_degree]
        degrees = (candidates >= 0).sum(axis=1)
        rows_to_prune = np.argsort(degrees, kind="stable")[
            (degrees <= max_degree).sum() :
        ]
        for start in range(0, len(rows_to_prune), QUERIES_PER_BATCH):
            rows = rows_to_prune[start : start + QUERIES_PER_BATCH]
            adjacency[affected[rows]] = self._select(
                affected[rows], candidates[rows, : degrees[rows[-1]]], max_degree
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours nearest first, skipping candidates closer to a selected neighbour than to the node."""
        candidates = np.pad(
            candidates,
            [(0, 0), (0, max(0, count - candidates.shape[1]))],
            constant_values=-1,
        )
        cosines = self._cosines(self.vectors[nodes], candidates)
        cosines[(candidates < 0) | (candidates == nodes[:, None])] = -np.inf
        order = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self.vectors.take(candidates, axis=0)
        is_diverse = vectors @ vectors.transpose(0, 2, 1).copy() <= cosines[:, None, :]
        keep = np.isfinite(cosines)
        for column in range(candidates.shape[1] - 1):
            keep[:, column + 1 :] &= (
                is_diverse[:, column, column + 1 :] | ~keep[:, column, None]
            )
        return np.take_along_axis(
            np.where(keep, candidates, -1),
            np.argsort(~keep, axis=1, kind="stable")[:, :count],
            1,
        )

    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bottom layer as an undirected graph in CSR format: (offsets, neighbours)."""
        source, column = np.nonzero(self.layers[0] >= 0)
        target = self.layers[0][source, column].astype(np.int64)
        size = len(self.vectors)
        source, target = np.divmod(
            np.sort(np.concatenate([source * size + target, target * size + source])),
            size,
        )
        return np.searchsorted(source, np.arange(size + 1)), target


def _pack_beam_entries(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack distances and nodes into beam entries. The distance ``2 - cosine`` is positive, so its bits sort by value."""
    return (2 - cosines).view(np.int32).astype(np.int64) << 32 | nodes << 1


def tune_beam_width(
    graph: Graph,
    queries: np.ndarray,
    min_cosine: float,
    beam: int,
    target_recall: float,
) -> tuple[int, float]:
    """Increase ``beam`` until mean recall against brute force reaches ``target_recall``; return (beam, recall).

    Recall is macro-averaged over queries that have a match, so a few large clusters cannot mask missed pairs. If
    even a beam as wide as the shard misses the target, parts of the graph are unreachable, and the search falls
    back to brute force.
    """
    ground_truth = queries @ graph.vectors.T >= min_cosine
    queries, ground_truth = (
        queries[ground_truth.any(axis=1)],
        ground_truth[ground_truth.any(axis=1)],
    )
    while len(queries):
        batches = graph.within(queries, beam, min_cosine)
        true_positives = sum(
            np.bincount(query, ground_truth[query, node], len(queries))
            for query, node in batches
        )
        recall = float(np.mean(true_positives / ground_truth.sum(axis=1)))
        if recall >= target_recall or beam == EXHAUSTIVE_BEAM:
            return beam, recall
        beam = (
            beam + max(1, beam // 2) if beam < len(graph.vectors) else EXHAUSTIVE_BEAM
        )
    return beam, 1.0


def perturb_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    orthogonal = rng.standard_normal(vectors.shape, np.float32)
    orthogonal -= vectors * np.einsum("ij,ij->i", vectors, orthogonal)[:, None]
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6)
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal
