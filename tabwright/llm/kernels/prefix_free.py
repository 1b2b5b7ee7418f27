"""Suffix sorting and duplicate substring detection using prefix-free parsing (Boucher et al., 2019).

A *trigger* is a fixed-width window whose minimum rolling hash is at its first or last position. This depends only
on the window's bytes, and the width is chosen so that every substring of ``length`` bytes contains a complete
trigger. A *phrase* spans from the start of one trigger to the end of the next.

Phrase suffixes that end at their first trigger form a prefix-free set. Two text suffixes can therefore be ordered by
their phrase suffixes in the *dictionary* of distinct phrases, with ties broken by the suffixes that follow in the
*parse* (the text encoded as phrase ranks). Each phrase is sorted once, regardless of how often it occurs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.kernels.arrays import (
    byte_rows,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    run_starts,
    mix64,
    substrings,
)

HASHED_BYTES = 4


def trigger_width(length: int) -> int:
    """Return the maximum width that guarantees a trigger in every substring of ``length`` bytes."""
    return (length + 1 + HASHED_BYTES) // 2


def find_triggers(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and text index of every trigger that does not cross a text boundary."""
    if len(data) < width:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Reading four bytes at every position gives a base-256 rolling hash; the multiplication mixes its bits.
    hashes = np.ndarray(
        len(data) - HASHED_BYTES + 1, "<u4", data, strides=(1,)
    ) * np.uint32(0x9E3779B1)
    window_min = hashes
    covered = 1
    span = width - HASHED_BYTES + 1
    while covered < span:
        step = min(covered, span - covered)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        covered = covered + step
    starts = np.flatnonzero(
        (window_min == hashes[: len(window_min)]) | (window_min == hashes[span - 1 :])
    )
    text_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    in_bounds = starts + width <= offsets[text_idx + 1]
    return starts[in_bounds], text_idx[in_bounds]


def trigger_contexts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return each trigger's hash, text index, and context start and end offsets.

    A trigger's context spans the substrings of ``length`` bytes that have it as their first trigger. Every such
    substring lies in exactly one context, and identical substrings have the same trigger hash.
    """
    width = trigger_width(length)
    triggers, text_idx = find_triggers(data, offsets, width)
    starts = np.where(run_starts(text_idx), offsets[text_idx], np.roll(triggers, 1) + 1)
    ends = np.minimum(triggers + length, offsets[text_idx + 1])
    is_valid = ends - starts >= length
    return (
        hash_strings(data, triggers[is_valid], width),
        text_idx[is_valid],
        starts[is_valid],
        ends[is_valid],
    )


def hash_strings(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``width`` bytes at each start offset."""
    rows = byte_rows(data, starts, width + -width % 8)
    rows[:, width:] = 0
    hashes = np.zeros(len(starts), np.uint64)
    for word in rows.view(np.uint64).T:
        hashes = mix64(hashes + word)
    return hashes


def suffix_order(
    contexts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lexicographically sort the trigger context suffixes that are at least ``length`` bytes long.

    Returns each suffix's context index, its offset in that context, and whether its first ``length`` bytes differ
    from those of the previous suffix.
    """
    data, offsets = flatten_bytes(contexts)
    width = trigger_width(length)
    num_contexts = len(contexts)
    starts, ends, first_phrase_idx = _phrase_boundaries(data, offsets, width)
    parse = _dense_ranks(substrings(data, starts, ends - starts))
    # Each eligible suffix starts in its context's first phrase, ``prefix_len`` bytes before that phrase's end trigger.
    triggers = starts[first_phrase_idx + 1]
    max_prefix_len = triggers - offsets[:-1]

    _, unique_idx, entry_idx = np.unique(
        parse[first_phrase_idx], return_index=True, return_inverse=True
    )
    sizes = max_prefix_len[unique_idx] + 1
    prefix_lens = ranges(0, sizes)
    dictionary_rank = _dense_ranks(
        substrings(
            data,
            np.repeat(triggers[unique_idx], sizes) - prefix_lens,
            prefix_lens + width,
        )
    )
    prefix_len_by_rank = np.empty(len(prefix_lens), np.int64)
    prefix_len_by_rank[dictionary_rank] = prefix_lens

    parse_order = np.argsort(
        _parse_suffix_ranks(parse, first_phrase_idx)[first_phrase_idx + 1]
    )
    suffix_counts = (np.diff(offsets) - length + 1)[parse_order]
    dictionary_idx = ranges(
        (lengths_to_offsets(sizes)[entry_idx] + max_prefix_len)[parse_order]
        - suffix_counts
        + 1,
        suffix_counts,
    )
    sort_keys = dictionary_rank[dictionary_idx] * num_contexts + np.repeat(
        np.arange(num_contexts), suffix_counts
    )
    rank, parse_rank = np.divmod(np.sort(sort_keys), num_contexts)
    context_idx = parse_order[parse_rank]
    prefix_len = prefix_len_by_rank[rank]

    # Adjacent suffixes that share a phrase suffix are equal if their remaining bytes match from the trigger onward.
    tails = byte_rows(data, triggers[parse_order], length)
    differs = tails != np.roll(tails, 1, axis=0)
    lcp = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    class_ids = np.cumsum(
        lcp < length - np.arange(length - width + 1)[:, None], axis=1, dtype=np.int32
    )
    return (
        context_idx,
        max_prefix_len[context_idx] - prefix_len,
        run_starts(rank) | run_starts(class_ids[prefix_len, parse_rank]),
    )


def find_repeated_ranges(
    contexts: pa.Array, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per context, the start and end offsets of the substrings that also occur under a lower document ID.

    All substrings of a context contain its trigger, so the duplicates form one contiguous range. The range is empty
    if there are no duplicates.
    """
    starts = np.full(len(contexts), length)
    ends = np.zeros(len(contexts), np.int64)
    if len(contexts):
        context_idx, offset, is_group_start = suffix_order(contexts, length)
        ids = doc_ids[context_idx]
        is_duplicate = (
            ids
            > np.minimum.reduceat(ids, np.flatnonzero(is_group_start))[
                np.cumsum(is_group_start) - 1
            ]
        )
        np.minimum.at(starts, context_idx[is_duplicate], offset[is_duplicate])
        np.maximum.at(ends, context_idx[is_duplicate], offset[is_duplicate] + length)
    return np.minimum(starts, ends), ends


def _phrase_boundaries(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets of every phrase, and the index of each text's first phrase."""
    triggers, text_idx = find_triggers(data, offsets, width)
    text_bounds = np.searchsorted(text_idx, np.arange(len(offsets)))
    starts = np.insert(triggers, text_bounds[:-1], offsets[:-1])
    ends = np.insert(triggers + width, text_bounds[1:], offsets[1:])
    return starts, ends, text_bounds[:-1] + np.arange(len(offsets) - 1)


def _dense_ranks(strings: pa.Array) -> np.ndarray:
    """Return the zero-based dense rank of each string in byte order."""
    return pc.rank(strings, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def _parse_suffix_ranks(parse: np.ndarray, first_phrase_idx: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of the parse by prefix doubling. Suffixes stop at text boundaries."""
    sizes = np.diff(first_phrase_idx, append=len(parse))
    remaining = np.repeat(first_phrase_idx + sizes, sizes) - np.arange(len(parse))
    ranks, step = parse, 1
    while step < sizes.max():
        next_ranks = np.where(remaining > step, np.roll(ranks, -step) + 1, 0)
        ranks = np.unique(ranks * (len(parse) + 1) + next_ranks, return_inverse=True)[1]
        step = 2 * step
    return ranks
