"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts without storing their keys.

A count is quantised to a level, ``1 + floor(log2(count))``, and the key is inserted once for each level up to its
own. A lookup probes successive levels until the first miss, so counts can be overestimated but never underestimated.
All bits of one insertion are stored in the same 64-bit word, so each probe is a single memory access.
"""

import math

import numpy as np

from tabwright.llm.kernels.arrays import mix64

_BITS_PER_PROBE = 5
_LEVELS = 63
_LEVEL_SALTS = mix64(np.arange(1, _LEVELS + 1, dtype=np.uint64))

# Estimated count for each level: 0, then the midpoints of the buckets 1, 2-3, 4-7 and so on.
LEVEL_COUNTS = np.append(0, 1.5 * 2.0 ** np.arange(_LEVELS) - 0.5)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the level of each count. A zero count maps to level 0."""
    return np.frexp(counts)[1]


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter for distinct 64-bit keys, allocating ``bits_per_entry`` bits per insertion."""
    levels = quantise(counts)
    words = np.zeros(
        max(1, math.ceil(int(levels.sum()) * bits_per_entry / 64)), np.uint64
    )
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(words, *_probe_positions(keys, level, len(words)))
    return words


def probe_levels(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level: the number of successful probes before the first miss."""
    levels = np.zeros(len(keys), np.int8)
    active = np.arange(len(keys))
    for level in range(_LEVELS):
        word_indices, mask = _probe_positions(keys[active], level, len(words))
        active = active[words[word_indices] & mask == mask]
        if not len(active):
            break
        levels[active] = level + 1
    return levels


def _probe_positions(
    keys: np.ndarray, level: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + _LEVEL_SALTS[level])
    mask = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_PROBE):
        mask |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
    return (((hashes >> 32) * num_words) >> 32).view(np.int64), mask
