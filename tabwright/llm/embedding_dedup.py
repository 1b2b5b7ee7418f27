"""Near-duplicate embedding detection by cosine similarity, using one HNSW graph per shard.

Identical vectors are first deduplicated into one node. Nodes are hash-partitioned into shards, so a large cluster
of near-duplicates does not cause skew. Each shard's graph is built once and checkpointed. A task then takes a pair
of shards, queries each against the other's graph, verifies the matches in double precision, and emits only a match
count and one edge per node.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
)

from tabwright.functions.randomness import DEFAULT_SEED, row_hash
from tabwright.llm.blocks import flatten_entries, entry_counts
from tabwright.llm.components import connected_components
from tabwright.llm.kernels.arrays import (
    distinct,
    list_array,
    lengths_to_offsets,
    union_sets,
)
from tabwright.llm.kernels.hnsw import Graph, tune_beam_width, perturb_vectors
from tabwright.operators.joins import salted_join
from tabwright.storage import checkpoint

# Graphs use single precision, so candidates are retrieved from slightly below the threshold.
_ROUNDING_TOLERANCE = 1e-4
_GRAPH_SCHEMA = (
    "size int, shard long, entry long, node long, copies long, vector array<double>, "
    "place long, neighbours array<int>, beam long, recall double"
)
_MATCH_SCHEMA = "entry long, node long, other long, links long, recall double"


@dataclass(frozen=True)
class GraphSearchParams:
    """Graph sizing parameters and the target search recall.

    A task holds one bit for each pair of nodes across two shards. Every vector queries every shard, so set
    ``shard_rows`` as high as memory allows. Each pair of vectors is searched in both directions, so the false
    negative rate is about ``(1 - recall) ** 2``. Each recall audit uses ``audit_queries`` queries.
    """

    shard_rows: int = 16_384
    min_shards: int = 4
    degree: int = 16
    build_beam: int = 32
    first_beam: int = 12
    recall: float = 0.99
    audit_queries: int = 256
    seed: int = DEFAULT_SEED


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.95,
    search: GraphSearchParams = GraphSearchParams(),
) -> DataFrame:
    """Match rows (``vec_id``, ``embedding``) with cosine similarity >= ``threshold`` and group them transitively.

    For each row, returns ``vec_id``, ``n_links`` (the number of other rows it matches directly), ``component_id``
    (the smallest id in its component), ``kept`` (whether it has that id) and ``audit_recall`` (the lowest recall
    measured for its searches).

    A row matches nothing if its id is NULL, or its vector is NULL, empty, zero or has a NULL or non-finite
    element. Vectors of different dimensions never match. Duplicate rows are all returned and match each other;
    valid rows with the same id belong to the same component. Other columns are ignored, and empty input produces
    empty output.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) <= sys.float_info.max)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    rows = vectors.select(
        col("vec_id").cast("long"), when(is_valid, vector).alias("vector")
    )
    by_vector = (
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    nodes = checkpoint(by_vector.withColumn("entry", monotonically_increasing_id()))

    matches = checkpoint(_search_all_shards(nodes, threshold, search))
    totals = matches.groupBy("entry", "node").agg(
        F.sum("links").alias("links"), F.min("recall").alias("audit_recall")
    )
    members = checkpoint(salted_join(rows, nodes, ["vector"], "left").drop("vector"))
    components = connected_components(
        matches.select("node", "other").union(members.select("vec_id", "node"))
    )

    labelled = salted_join(
        members, totals.join(components, "node", "left").drop("node"), ["entry"], "left"
    )
    component_id = coalesce("component_id", "node", "vec_id")
    return labelled.select(
        "vec_id",
        coalesce(col("links") + col("copies") - 1, lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        "audit_recall",
    )


def _search_all_shards(
    nodes: DataFrame, threshold: float, search: GraphSearchParams
) -> DataFrame:
    num_shards = max(search.min_shards, math.ceil(nodes.count() / search.shard_rows))
    vector_hash = row_hash("vector", search.seed, "graph shard")
    sharded = nodes.withColumns(
        {
            "size": size("vector"),
            "shard": pmod(vector_hash, lit(num_shards)),
            "draw": vector_hash,
        }
    )
    by_shard = _repartition_and_group(sharded, num_shards, "size", "shard")
    graphs = by_shard.applyInArrow(
        lambda shard: _build_shard_graph(shard, threshold, search), _GRAPH_SCHEMA
    )
    paired = checkpoint(graphs).withColumn(
        "partner", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    paired = paired.withColumns(
        {"low": least("shard", "partner"), "high": greatest("shard", "partner")}
    )
    by_shard_pair = _repartition_and_group(
        paired, num_shards * (num_shards + 1) // 2, "size", "low", "high"
    )
    return by_shard_pair.applyInArrow(
        lambda shard_pair: _compare_shards(shard_pair, threshold, search), _MATCH_SCHEMA
    )


def _repartition_and_group(rows: DataFrame, num_groups: int, *keys: str):
    """Group by ``keys`` with enough partitions that few groups share one, as groups are small but compute-heavy."""
    extra_partitions = 3 * min(
        num_groups, rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.repartition(num_groups + extra_partitions, *keys).groupBy(*keys)


def _scaled_vectors(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors, each scaled exactly by a power of two to avoid overflow when squared, and their norms."""
    vectors = flatten_entries(shard, "vector").reshape(shard.num_rows, -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _build_shard_graph(
    shard: pa.Table, threshold: float, search: GraphSearchParams
) -> pa.Table:
    """Build a shard's graph and audit recall on worst-case queries: its own vectors perturbed to the threshold."""
    shard = shard.sort_by("draw").drop_columns("draw")
    vectors, norms = _scaled_vectors(shard)
    graph = Graph.build(
        (vectors / norms[:, None]).astype(np.float32), search.degree, search.build_beam
    )
    rng = np.random.default_rng(search.seed)
    queries = perturb_vectors(
        rng.choice(graph.vectors, search.audit_queries), threshold, rng
    )
    beam, recall = tune_beam_width(
        graph,
        queries,
        threshold - _ROUNDING_TOLERANCE,
        search.first_beam,
        search.recall,
    )

    # Each row concatenates the node's adjacency lists from every layer it belongs to, bottom layer first.
    widths = sum(
        np.where(np.arange(len(vectors)) < len(layer), layer.shape[1], 0)
        for layer in graph.layers
    )
    stacked = np.hstack(
        [
            np.pad(layer, [(0, len(vectors) - len(layer)), (0, 0)])
            for layer in graph.layers
        ]
    )
    neighbours = list_array(
        stacked[np.arange(stacked.shape[1]) < widths[:, None]], widths
    )
    audit_columns = {
        "beam": np.full(len(vectors), beam),
        "recall": np.full(len(vectors), recall),
    }
    columns = dict(zip(shard.column_names, shard.columns))
    return pa.table(
        {
            **columns,
            "place": np.arange(len(vectors)),
            "neighbours": neighbours,
            **audit_columns,
        }
    )


class _Shard:
    """A shard's vectors and graph, deserialised from checkpointed rows inside a task."""

    def __init__(self, rows: pa.Table, degree: int) -> None:
        rows = rows.sort_by("place")
        self.ids = rows.select(["entry", "node"])
        self.copies = rows["copies"].to_numpy()
        self.beam = rows["beam"][0].as_py()
        self.recall = rows["recall"][0].as_py()
        self.vectors, self.norms = _scaled_vectors(rows)
        neighbours = flatten_entries(rows, "neighbours")
        widths = entry_counts(rows, "neighbours")
        starts = lengths_to_offsets(widths)[:-1, None]
        stops = range(2 * degree, widths[0] + 1, degree)
        bounds = zip([0, *stops], stops)
        layers = [
            neighbours[starts[widths >= stop] + np.arange(start, stop)]
            for start, stop in bounds
        ]
        self.graph = Graph(
            (self.vectors / self.norms[:, None]).astype(np.float32), layers
        )

    def matches(
        self, query_shard: "_Shard", threshold: float, search: GraphSearchParams
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Return candidate pairs (node in ``query_shard``, node in this shard).

        Recall is first audited again on a random sample of the actual queries.
        """
        queries = query_shard.graph.vectors
        min_cosine = threshold - _ROUNDING_TOLERANCE
        beam, recall = tune_beam_width(
            self.graph,
            queries[-search.audit_queries :],
            min_cosine,
            self.beam,
            search.recall,
        )
        self.recall = min(self.recall, recall)
        return self.graph.within(queries, beam, min_cosine)


def _candidate_pairs(
    low: _Shard, high: _Shard, threshold: float, search: GraphSearchParams
) -> Iterator[tuple[np.ndarray, ...]]:
    if low is high:
        for query, node in low.matches(low, threshold, search):
            yield np.minimum(query, node)[query != node], np.maximum(query, node)[
                query != node
            ]
    else:
        yield from high.matches(low, threshold, search)
        yield from (pair[::-1] for pair in low.matches(high, threshold, search))


def _compare_shards(
    shard_pair: pa.Table, threshold: float, search: GraphSearchParams
) -> pa.Table:
    """Compare two shards, or one with itself, returning each node's matched row count and an edge to its local root."""
    shard_ids = sorted({shard_pair["low"][0].as_py(), shard_pair["high"][0].as_py()})
    if pc.count_distinct(shard_pair["shard"]).as_py() < len(shard_ids):
        return pa.table({})
    shards = [
        _Shard(
            shard_pair.filter(pc.equal(shard_pair["shard"], shard_id)), search.degree
        )
        for shard_id in shard_ids
    ]
    low = shards[0]
    high = shards[-1]
    ids = pa.concat_tables(shard.ids for shard in shards)
    high_size = len(high.vectors)
    high_offset = ids.num_rows - len(high.vectors)

    seen_bitmap = np.zeros(len(low.vectors) * high_size // 8 + 1, np.uint8)
    labels = np.arange(ids.num_rows)
    match_counts = np.zeros(ids.num_rows, np.int64)
    for left, right in _candidate_pairs(low, high, threshold, search):
        pair_ids = left * high_size + right
        pair_ids = distinct(
            pair_ids[seen_bitmap[pair_ids >> 3] >> (pair_ids & 7) & 1 == 0]
        )
        np.bitwise_or.at(
            seen_bitmap, pair_ids >> 3, (1 << (pair_ids & 7)).astype(np.uint8)
        )
        left, right = np.divmod(pair_ids, high_size)
        cosines = np.einsum("ij,ij->i", low.vectors[left], high.vectors[right]) / (
            low.norms[left] * high.norms[right]
        )
        left = left[cosines >= threshold]
        right = right[cosines >= threshold]
        np.add.at(match_counts, left, high.copies[right])
        np.add.at(match_counts, right + high_offset, low.copies[left])
        labels = union_sets(labels, left, right + high_offset)
    recall = np.full(ids.num_rows, min(low.recall, high.recall))
    roots = ids["node"].take(labels)
    return pa.table(
        {
            "entry": ids["entry"],
            "node": ids["node"],
            "other": roots,
            "links": match_counts,
            "recall": recall,
        }
    )
