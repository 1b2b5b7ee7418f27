"""Bit-sliced Hamming distance search that compares a query with 64 fingerprints at a time."""

from collections.abc import Iterator

import numpy as np

from tabwright.llm.kernels.arrays import owners, ranges, weighted_slices

LANES = 64
_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 16_384


def to_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words. This is the inverse of ``to_bits``."""
    return np.packbits(bits, bitorder="little").view(np.uint64)


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Return bit planes, where ``planes[bit, block]`` holds that bit of the block's 64 fingerprints, one per lane."""
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % LANES, np.uint64)]
    )
    return from_bits(to_bits(padded).T).reshape(64, -1)


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``i < j < stops[i]`` with Hamming distance at most ``radius``, in bounded batches."""
    planes = bit_planes(fingerprints)
    query_indices = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    first_blocks = (query_indices + 1) // LANES
    block_counts = (stops[query_indices] - 1) // LANES - first_blocks + 1
    for batch in weighted_slices(block_counts, _BLOCKS_PER_BATCH):
        query = query_indices[batch][owners(block_counts[batch])]
        block = ranges(first_blocks[batch], block_counts[batch])
        skip_low = np.maximum(query + 1 - block * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((block + 1) * LANES - stops[query], 0).astype(np.uint64)
        matched, lane_masks = _within_radius(
            planes,
            fingerprints[query],
            block,
            (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high),
            radius,
        )
        row, lane = np.nonzero(to_bits(lane_masks))
        yield query[matched[row]], block[matched[row]] * LANES + lane


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block; return the indices and lane masks of the matches.

    Distances accumulate in a bit-sliced counter with one word per binary digit. The counter is biased to overflow
    at ``radius + 1``, which clears the lane's mask bit. A block is pruned once all its lanes are cleared.
    """
    counter_width = max(1, radius.bit_length())
    bias = 2**counter_width - 1 - radius
    counter = [
        np.full(len(queries), _ALL_LANES_MASK if bias >> digit & 1 else 0, np.uint64)
        for digit in range(counter_width)
    ]
    indices = np.arange(len(queries))
    for bit in range(0, 64, 2):
        first_diff, second_diff = (
            planes[plane][blocks] ^ -((queries >> plane) & 1)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest digit, so only one carry propagates.
        partial_sum = first_diff ^ second_diff
        carry, counter[0] = (first_diff & second_diff) | (
            counter[0] & partial_sum
        ), counter[0] ^ partial_sum
        for digit in range(1, counter_width):
            carry, counter[digit] = counter[digit] & carry, counter[digit] ^ carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks, *counter = (
                array[active]
                for array in (indices, queries, blocks, lane_masks, *counter)
            )
    return indices, lane_masks
