from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tabwright.llm import relays
from tabwright.llm.kernels.packing import unpack_sorted

SHARDS, BLOCKS = 27, 200
VOCABULARY = np.random.default_rng(0).integers(0, 2**64, 500, np.uint64)
# The first vocabulary entry is a hot key that appears in every block.
KEYS = [
    np.unique([VOCABULARY[0], *np.random.default_rng(block).choice(VOCABULARY, 30)])
    for block in range(BLOCKS)
]


def make_first_hop_df(spark, widths):
    batches = [
        relays.build_messages(block, keys, widths[0], times=np.full(len(keys), 2))
        for block, keys in enumerate(KEYS)
    ]
    return spark.createDataFrame(pa.Table.from_batches(batches))


@pytest.mark.parametrize(
    ("shards", "hops"),
    [(0, 1), (1, 1), (8192, 1), (8193, 2), (12_500_000, 2), (10**9, 3)],
)
def test_hop_widths_respect_fan_out_limit(shards, hops):
    widths = relays.hop_widths(shards)
    assert len(widths) == hops and widths[-1] == shards
    assert all(
        next_width <= relays.FAN_OUT * width
        for width, next_width in pairwise([1, *widths])
    )


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        relays.hop_widths(5, 1)


@pytest.mark.parametrize(("fan_out", "most_heard"), [(SHARDS, BLOCKS), (6, 12), (3, 6)])
def test_routing_preserves_counts_and_bounds_hot_key_fan_in(spark, fan_out, most_heard):
    widths = relays.hop_widths(SHARDS, fan_out)
    routed_messages = relays.route_to_shards(
        make_first_hop_df(spark, widths), widths
    ).toArrow()
    keys, sums = relays.merge(routed_messages)
    assert dict(zip(keys, sums["times"])) == Counter(
        key for block_keys in KEYS for key in [*block_keys, *block_keys]
    )
    assert max(Counter(routed_messages["shard"].to_pylist()).values()) <= most_heard


@pytest.mark.parametrize("fan_out", [SHARDS, 6, 3])
def test_query_shards_returns_replies_to_each_block_in_key_order(spark, fan_out):
    def reply_with_last_digits(shard_messages):
        keys, lengths = unpack_sorted(shard_messages["keys"])
        return relays.reply(shard_messages, lengths, digits=keys % 1000)

    def handle_queries(messages):
        return messages.groupBy("shard").applyInArrow(
            reply_with_last_digits, "shard long, block long, digits binary"
        )

    widths = relays.hop_widths(SHARDS, fan_out)
    replies = (
        relays.query_shards(make_first_hop_df(spark, widths), widths, handle_queries)
        .toArrow()
        .sort_by("shard")
    )
    for block, keys in enumerate(KEYS):
        block_replies = replies.filter(pc.equal(replies["block"], block))
        assert list(relays.unpack_columns(block_replies)["digits"]) == list(keys % 1000)
