"""Detect near-duplicate documents with SimHash, comparing fingerprints in bit-sliced blocks.

Documents with identical fingerprints are first collapsed into one node. Nodes are then bucketed so that any pair
within the Hamming distance threshold shares a bucket. Each bucket is compared exactly, and each task emits only a
spanning set of its edges.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tabwright.functions.base import ColumnLike
from tabwright.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from tabwright.llm.kernels.arrays import (
    list_array,
    lengths_to_offsets,
    owners,
    ranges,
    run_starts,
    union_sets,
)
from tabwright.llm.kernels.bit_slices import find_close_pairs, from_bits, to_bits
from tabwright.llm.kernels.words import split_lowercase_words
from tabwright.llm.texts import MEGABYTE, map_texts
from tabwright.operators.joins import join_lookup, salted_join
from tabwright.operators.windows import keep_first
from tabwright.storage import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 32_768
_TARGET_BUCKET_SIZE = 2048


def simhash(text: ColumnLike = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long. A bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Shingles are weighted by frequency. A text shorter than a shingle is treated as one shingle. NULL texts and texts
    without words have a fingerprint of zero.
    """
    return map_texts(
        text,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
        MEGABYTE,
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row. See ``fingerprint_groups``.

    NULL and empty texts have a fingerprint of zero and are matched like any other text. Long texts are hashed in
    full. Other columns are ignored.
    """
    fingerprints = docs.select(
        col("doc_id").cast("long"), simhash("text", shingle_words).alias("fingerprint")
    )
    return fingerprint_groups(checkpoint(fingerprints), max_distance, tile_rows)


def fingerprint_groups(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = 8192
) -> DataFrame:
    """Label each (``doc_id``, ``fingerprint``) with the smallest ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, with no false negatives. Buckets
    with more than ``tile_rows`` fingerprints are split into tiles and compared across multiple tasks.

    Rows that share an ID are treated as one document and are all returned in the same component. Rows with a NULL ID
    are never matched and have a NULL ``component_id``. Empty input returns an empty result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    doc_fingerprints = fingerprints.select("doc_id", "fingerprint")
    nodes = checkpoint(
        doc_fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    cells = _assign_cells(nodes, bucket_masks(nodes.count(), max_distance), tile_rows)
    find_edges = partial(_link_cells, max_distance=max_distance)
    edges = (
        cells.repartition("cell")
        .sortWithinPartitions("cell", "node")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )

    doc_nodes = checkpoint(
        salted_join(doc_fingerprints, nodes, ["fingerprint"], "left")
    )
    components = connected_components(edges.union(doc_nodes.select("doc_id", "node")))
    component_id = when(isnotnull("doc_id"), coalesce("component_id", "node", "doc_id"))
    labelled = salted_join(doc_nodes, components, ["node"], "left")
    return labelled.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each ``simhash_groups`` component, preserving all columns.

    If several rows share that ID, the first in text order is kept. Rows with a NULL ID are always kept.
    """
    by_id = simhash_groups(docs, shingle_words, max_distance).dropna().groupBy("doc_id")
    id_stats = by_id.agg(
        (F.min("component_id") == col("doc_id")).alias("leads"),
        count("*").alias("rows"),
    )
    duplicate_ids = checkpoint(
        id_stats.filter(~col("leads") | (col("rows") > 1)).drop("rows")
    )

    keyed_docs = docs.select("doc_id", struct("*").alias("row"))
    unique_docs = (
        join_lookup(keyed_docs, duplicate_ids, ["doc_id"], "left")
        .filter(isnull("leads"))
        .select("row.*")
    )
    repeated_canonical_ids = duplicate_ids.filter("leads")
    if repeated_canonical_ids.count() == 0:
        return unique_docs
    tied_docs = join_lookup(keyed_docs, repeated_canonical_ids, ["doc_id"], "left_semi")
    return unique_docs.union(
        keep_first(tied_docs, ["doc_id"], ["row.text", to_json("row")]).select("row.*")
    )


def bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one mask.

    The 64 bits are split into bands, of which at most ``max_distance`` can differ, so there is one mask for each
    combination of all but ``max_distance`` bands. Larger inputs use more bands, and therefore wider masks, to keep
    buckets small.
    """
    target_bits = math.log2(max(1, num_fingerprints / _TARGET_BUCKET_SIZE))
    num_bands = next(
        (
            n
            for n in range(max_distance + 1, 64)
            if 64 * (n - max_distance) / n >= target_bits
        ),
        64,
    )
    bands = [
        2 ** (64 * (band + 1) // num_bands) - 2 ** (64 * band // num_bands)
        for band in range(num_bands)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(bands, num_bands - max_distance)
    ]


def _assign_cells(nodes: DataFrame, masks: list[int], tile_rows: int) -> DataFrame:
    """Assign nodes to comparison cells: one cell per bucket, or one per pair of tiles for oversized buckets."""
    bucket_ids = transform(
        lit(masks), lambda mask: xxhash64(mask, col("fingerprint").bitwiseAND(mask))
    )
    bucketed = nodes.withColumn("bucket", explode(bucket_ids))
    tile_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    with_tile_counts = join_lookup(
        bucketed, checkpoint(tile_counts.filter(col("tiles") > 1)), ["bucket"], "left"
    )

    num_tiles = coalesce("tiles", lit(1))
    tile = pmod(xxhash64("fingerprint"), num_tiles)
    paired = with_tile_counts.withColumn(
        "partner", explode(sequence(lit(0), num_tiles - 1))
    )
    cell = xxhash64("bucket", least(tile, "partner"), greatest(tile, "partner"))
    return paired.filter((num_tiles == 1) | (tile != col("partner"))).select(
        cell.alias("cell"), "fingerprint", "node"
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints, nodes in _rebatch_by_cell(batches):
        labels = np.arange(len(nodes))
        for pairs in find_close_pairs(
            fingerprints.view(np.uint64),
            np.searchsorted(cells, cells, "right"),
            max_distance,
        ):
            labels = union_sets(labels, *pairs)
        yield build_star_edges(nodes, labels)


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by cell into column arrays, so that no cell spans multiple batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, np.stack([column.to_numpy() for column in batch.columns])]
        )
        if last_cell_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield buffer


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_counts = split_lowercase_words(texts)
    text_bytes = (
        pc.binary_join(list_array(words, [len(words)]), pa.scalar(" ", words.type))[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    doc_indices = owners(shingle_counts)
    first_word_indices = ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    starts = word_starts[first_word_indices]
    stops = (
        word_starts[
            first_word_indices + np.minimum(word_counts, shingle_words)[doc_indices]
        ]
        - 1
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(doc_indices), _SHINGLES_PER_BATCH):
        batch_slice = slice(offset, offset + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch_slice].tolist(), stops[batch_slice].tolist())
        hashes = np.array(
            [
                xxh64_intdigest(text_bytes[start:stop], _HASH_SEED)
                for start, stop in spans
            ],
            np.uint64,
        )
        doc_starts = np.flatnonzero(run_starts(doc_indices[batch_slice]))
        # Pack four 16-bit counters into each uint64 so that one addition updates all four.
        packed_counts = np.add.reduceat(
            to_bits(hashes).astype(np.uint16).view(np.uint64), doc_starts
        )
        bit_counts[doc_indices[batch_slice][doc_starts]] += packed_counts.view(
            np.uint16
        )
    return pa.array(from_bits(2 * bit_counts > shingle_counts[:, None]).view(np.int64))
