"""Varint (LEB128) encoding of unsigned integer sequences: seven data bits per byte, plus a high continuation bit."""

import numpy as np
import pyarrow as pa

from tabwright.llm.kernels.arrays import binary_array, flatten_bytes, lengths_to_offsets

_SIZE_LIMITS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode consecutive sequences of the given lengths as one binary string each. Smaller values use fewer bytes."""
    remaining = values.astype(np.uint64)
    offsets = lengths_to_offsets(np.searchsorted(_SIZE_LIMITS, remaining, "right") + 1)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return binary_array(data, np.diff(offsets[lengths_to_offsets(lengths)])).cast(
        pa.binary()
    )


def unpack(strings: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint strings and return a flat value array and the value count per string."""
    data, offsets = flatten_bytes(strings.combine_chunks())
    last_byte_idx = np.flatnonzero(data < 128)
    values = data[last_byte_idx].astype(np.uint64)
    sizes = np.diff(last_byte_idx, prepend=-1)
    active_idx = np.arange(len(last_byte_idx))
    for offset_from_end in range(1, sizes.max(initial=0)):
        active_idx = active_idx[sizes[active_idx] > offset_from_end]
        values[active_idx] = (values[active_idx] << 7) | (
            data[last_byte_idx[active_idx] - offset_from_end] & 127
        )
    return values, np.diff(np.searchsorted(last_byte_idx, offsets))


def pack_sorted(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Delta-encode ascending sequences, then ``pack`` the deltas."""
    deltas = np.diff(values, prepend=np.uint64(0))
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    deltas[starts] = values[starts]
    return pack(deltas, lengths)


def unpack_sorted(strings: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_sorted``. The prefix sums may overflow, but their differences remain exact."""
    deltas, lengths = unpack(strings)
    prefix_sums = np.cumsum(np.append(np.uint64(0), deltas))
    return (
        prefix_sums[1:]
        - np.repeat(prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths),
        lengths,
    )
