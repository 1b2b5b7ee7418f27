"""Helpers for ragged arrays stored as flat values plus offsets, and other array utilities shared by the kernels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than the hashing that ``np.unique`` would use."""
    values = np.sort(values)
    return values[run_starts(values)]


def weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``max_weight``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain NULLs."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` into consecutive values of the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def byte_rows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix of the ``width`` bytes at each start offset, zero-padded past the end of the data."""
    return sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract short, possibly overlapping substrings of ``data`` as an Arrow binary array."""
    width = int(lengths.max(initial=1))
    mask = np.tri(width + 1, width, -1, dtype=bool).take(lengths, axis=0)
    return binary_array(byte_rows(data, starts, width)[mask], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map unsigned 64-bit hashes to shards by their high bits, so sorted hashes give sorted shard ids."""
    return (((hashes >> 32) * num_shards) >> 32).astype(np.int64)


def union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair with union-find. ``labels`` maps every node to the smallest member of its set."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels
