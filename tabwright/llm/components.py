"""Connected components of an edge list, used by the near-duplicate operators."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from tabwright.llm.kernels.arrays import union_sets
from tabwright.operators.joins import salted_join
from tabwright.session import get_max_group_rows
from tabwright.storage import checkpoint

EDGE_SCHEMA = "node long, other long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of the edges (``node``, ``other``).

    Returns (``node``, ``component_id``), where ``component_id`` is the smallest node in the component. That node
    itself is omitted. Duplicate edges, self-loops and either direction are allowed; edges with a NULL endpoint are
    ignored.

    Each iteration repartitions the edges evenly into bounded partitions and reduces each partition to star graphs.
    Overlapping stars are merged with the large-star and small-star steps of Kiveris et al. (2014), so even a long
    chain needs only a logarithmic number of iterations.
    """
    edges = checkpoint(
        edges.select("node", "other").filter(col("node") != col("other"))
    )
    while True:
        num_partitions = max(
            1, math.ceil(edges.count() / get_max_group_rows(edges.sparkSession))
        )
        stars = checkpoint(
            edges.repartition(num_partitions).mapInArrow(
                _build_local_stars, EDGE_SCHEMA
            )
        )
        if _are_disjoint_stars(stars):
            return stars.withColumnRenamed("other", "component_id")
        edges = checkpoint(_small_star(checkpoint(_large_star(stars))))


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, which is the fewest edges that preserve connectivity."""
    is_non_root = nodes != nodes[labels]
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[labels[is_non_root]]}
    )


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        yield build_star_edges(
            nodes, union_sets(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(stars)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return (
        degrees.filter((col("least") < col("node")) & (col("degree") > 1)).count() == 0
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min(least("node", "other")).alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint, ``other``, with the minimum of that endpoint and its neighbours."""
    min_neighbours = _min_neighbours(_symmetrize_edges(edges)).withColumnRenamed(
        "node", "other"
    )
    return salted_join(edges, min_neighbours, ["other"], "inner").select(
        "node", col("least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbours(edges)
    rewired_edges = salted_join(edges, min_neighbours, ["node"], "inner").select(
        "other", "least"
    )
    return (
        min_neighbours.union(rewired_edges)
        .toDF("node", "other")
        .filter(col("node") != col("other"))
        .distinct()
    )
