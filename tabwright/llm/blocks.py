"""Batched shuffles of per-word or per-phrase entries that avoid the overhead of one row per entry.

A corpus is stored as *blocks* of whole documents. A block sends each *shard* of a key space one row with its
entries as arrays, and the shard replies in the same format. Entries are first deduplicated within their
block, so even a hot key reaches its shard at most once per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tabwright.llm.kernels.arrays import list_array
from tabwright.llm.texts import text_slices
from tabwright.storage import checkpoint

# Blocks are both stored and shuffled, which justifies a higher compression level than Arrow's default.
_COMPRESSION_LEVEL = 5


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files to reduce the job's peak disk usage.

    Spark would otherwise keep them until their dependencies are garbage collected. They are never read again,
    because recovery from executor loss starts from the checkpoint.
    """
    projected_df = df.select("*")
    checkpointed_df = checkpoint(projected_df)
    projected_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def checkpoint_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Checkpoint rows as (``block``, ``content``), about ``block_bytes`` of text each. ``text`` must not be NULL."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", _COMPRESSION_LEVEL), use_threads=False
        )
        for batch in batches:
            for rows in text_slices(batch["text"], block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch[rows])
                yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

    blocks_df = docs.mapInArrow(serialize_blocks, "content binary")
    return checkpoint_and_release_shuffles(
        blocks_df.select(monotonically_increasing_id().alias("block"), "content")
    )


def decode_block(
    blocks: pa.Table | pa.RecordBatch, row: int = 0
) -> tuple[int, pa.RecordBatch]:
    """Deserialise a stored block and return its ID and documents."""
    reader = pa.ipc.open_stream(
        blocks["content"][row].as_buffer(),
        options=pa.ipc.IpcReadOptions(use_threads=False),
    )
    return blocks["block"][row].as_py(), reader.read_next_batch()


def decode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Apply ``decode_block`` to each row of a partition."""
    return (
        decode_block(batch, row) for batch in batches for row in range(batch.num_rows)
    )


def build_shard_messages(
    block: int, shards: np.ndarray, **entries: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build one (``shard``, ``block``, arrays) row for each shard that has entries. ``shards`` must be sorted."""
    shard_ids, lengths = np.unique(shards, return_counts=True)
    arrays = {name: list_array(values, lengths) for name, values in entries.items()}
    return pa.record_batch(
        {"shard": shard_ids, "block": np.full(len(shard_ids), block), **arrays}
    )


def flatten_entries(messages: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Flatten a numeric array column into a single NumPy array."""
    return pc.list_flatten(messages[column]).to_numpy()


def entry_counts(messages: pa.Table, column: str) -> np.ndarray:
    """Return the number of entries in each row of an array column."""
    return pc.list_value_length(messages[column]).to_numpy()
