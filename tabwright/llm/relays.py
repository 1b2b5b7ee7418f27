"""Multi-hop shuffle that routes hashed keys from blocks to shards, and replies back, with bounded group sizes.

A message is a row (``shard``, ``block``, ``keys``) with sorted, packed keys and optional packed counts. With direct
routing, a hot key would send its shard one message from every block in the corpus, and with millions of shards each
message would hold a single key. Above ``fan_out`` shards, messages are therefore routed in multiple hops, each
partitioning the key space into more ranges than the previous one. A *relay* receives one range's messages from a
subset of the senders, merges duplicate keys, and acts as a block for the next hop. Results do not depend on the
number of hops.
"""

import math
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tabwright.llm.kernels.arrays import run_starts, hash_to_shard
from tabwright.llm.kernels.packing import pack, pack_sorted, unpack, unpack_sorted

FAN_OUT = 8192
MESSAGE_SCHEMA = "shard long, block long, keys binary"


def hop_widths(num_shards: int, fan_out: int = FAN_OUT) -> list[int]:
    """Return the number of key ranges at each hop. The last hop has one range per shard."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2.")
    num_hops = next(n for n in count(1) if fan_out**n >= num_shards)
    return [
        *(math.ceil(num_shards ** (hop / num_hops)) for hop in range(1, num_hops)),
        num_shards,
    ]


def narrow_hashes(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Reduce each hash to its shard plus 31 bits, so that hashes within a shard are close together and pack well.

    The lowest bit is always zero. With a million keys per shard, one in 2,000 collides, regardless of shard count.
    """
    shard_starts = (
        (hash_to_shard(hashes, num_shards) << 32) + num_shards - 1
    ) // num_shards
    return (shard_starts.view(np.uint64) << 32) | (hashes & 0xFFFFFFFE)


def build_messages(
    block: int, keys: np.ndarray, num_ranges: int, **counts: np.ndarray
) -> pa.RecordBatch:
    """Partition sorted, distinct ``keys`` into ``num_ranges`` ranges and build one message per non-empty range."""
    shard_ids, lengths = np.unique(hash_to_shard(keys, num_ranges), return_counts=True)
    packed = {"keys": pack_sorted(keys, lengths)} | {
        name: pack(values, lengths) for name, values in counts.items()
    }
    return pa.record_batch(
        {"shard": shard_ids, "block": np.full(len(shard_ids), block), **packed}
    )


def merge(messages: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the sorted, distinct keys in ``messages`` and the per-key sums of each count column."""
    keys, _ = unpack_sorted(messages["keys"])
    order = np.argsort(keys)
    group_starts = np.flatnonzero(run_starts(keys[order]))
    counts = unpack_columns(messages.drop_columns("keys"))
    return keys[order[group_starts]], {
        name: np.add.reduceat(values[order], group_starts)
        for name, values in counts.items()
    }


def reply(messages: pa.Table, lengths: np.ndarray, **answers: np.ndarray) -> pa.Table:
    """Build one reply (``shard``, ``block``, packed ``answers``) per message, given the key counts in ``lengths``."""
    packed = {name: pack(values, lengths) for name, values in answers.items()}
    return pa.table({"shard": messages["shard"], "block": messages["block"], **packed})


def unpack_columns(table: pa.Table) -> dict[str, np.ndarray]:
    """Unpack each binary column to an int64 array. Sort a block's replies by ``shard`` to align them with its keys."""
    packed_columns = (
        field.name
        for field in table.schema
        if field.type in (pa.binary(), pa.large_binary())
    )
    return {name: unpack(table[name])[0].view(np.int64) for name in packed_columns}


def route_to_shards(messages: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Route first-hop messages through the remaining hops and return the messages delivered to the shards."""
    return (
        messages
        if len(widths) == 1
        else route_to_shards(
            _forward_messages(messages, widths, widths[-1])[1], widths[1:]
        )
    )


def query_shards(
    messages: DataFrame,
    widths: Sequence[int],
    handler: Callable[[DataFrame], DataFrame],
    make_reply: Callable[..., pa.Table] = reply,
    groups: int | None = None,
) -> DataFrame:
    """Route first-hop messages to the shards and return the replies to those messages.

    ``handler`` maps the messages delivered to the shards to replies. If it builds them with a function other than
    ``reply``, pass that function as ``make_reply``. Each hop uses about ``groups`` relays, which defaults to the
    number of shards.
    """
    if len(widths) == 1:
        return handler(messages)

    def route_replies(incoming: pa.Table, replies: pa.Table) -> pa.Table:
        keys, lengths = unpack_sorted(incoming["keys"])
        key_indices = np.unique(keys, return_inverse=True)[1]
        answers = unpack_columns(replies.sort_by("shard"))
        return make_reply(
            incoming,
            lengths,
            **{name: values[key_indices] for name, values in answers.items()}
        )

    relays, forwarded = _forward_messages(messages, widths, groups or widths[-1])
    replies = query_shards(forwarded, widths[1:], handler, make_reply, groups)
    return relays.cogroup(replies.groupBy("block")).applyInArrow(
        route_replies, replies.schema
    )


def _forward_messages(
    messages: DataFrame, widths: Sequence[int], groups: int
) -> tuple[GroupedData, DataFrame]:
    """Group messages into about ``groups`` relays and return the grouped data and the next hop's messages."""
    relays_per_range = math.ceil(groups / widths[0])

    def forward(incoming: pa.Table) -> pa.Table:
        keys, counts = merge(incoming)
        return pa.table(
            build_messages(incoming["relay"][0].as_py(), keys, widths[1], **counts)
        )

    relay_id = col("shard") * relays_per_range + pmod(
        xxhash64("block"), lit(relays_per_range)
    )
    relays = messages.withColumn("relay", relay_id).groupBy(col("relay"))
    return relays, relays.applyInArrow(forward, messages.schema)
