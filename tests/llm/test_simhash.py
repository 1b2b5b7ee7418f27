import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tabwright.llm.kernels.bit_slices import find_close_pairs
from tabwright.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    fingerprint_groups,
    simhash_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_words,
    multiset,
    make_random_text,
    reference_connected_components,
    with_clashing_columns,
)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = ascii_words(text)
    starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in starts
    ]
    return to_signed_int64(
        sum(
            (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def brute_force_components(rows, radius):
    valid_rows = [row for row in rows if row[0] is not None]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_rows, 2)
        if ((x ^ y) % 2**64).bit_count() <= radius
    ]
    component_by_id = reference_connected_components(dict(valid_rows), edges)
    return [(doc_id, bits, component_by_id.get(doc_id)) for doc_id, bits in rows]


def flipped(bits, count, rng):
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 40, 63])
def test_bit_sliced_comparison_finds_exact_pairs_within_hamming_radius(radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = [
        flipped(rng.choice(centres), rng.randrange(6), rng) for _ in range(298)
    ] + [0, 2**64 - 1]
    stops = np.repeat([1, 64, 128, 131, 300], [1, 63, 64, 3, 169])
    actual = [
        pair
        for batch in find_close_pairs(np.array(values, np.uint64), stops, radius)
        for pair in zip(*batch)
    ]
    candidate_pairs = [(i, j) for i in range(300) for j in range(i + 1, stops[i])]
    expected = [
        (i, j)
        for i, j in candidate_pairs
        if (values[i] ^ values[j]).bit_count() <= radius
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**11])
def test_bucket_masks_colocate_near_duplicates_and_bound_bucket_size(fingerprints):
    masks = bucket_masks(fingerprints, 4)
    rng = random.Random(0)
    differences = [flipped(0, 4, rng) for _ in range(2000)]
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )
    assert fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 5000


def test_groups_match_brute_force_on_duplicates_and_edge_cases(corpus):
    long_text = make_random_text(1, 70_000)
    texts = [*EDGE_CASE_TEXTS, "one two", "ONE\ttwo", long_text, long_text + " more"]
    texts += [make_random_text(seed, 300) for seed in range(20)]
    texts += [
        f"{make_random_text(3, 300)} {make_random_text(i, i)}" for i in range(1, 12)
    ]
    rows = [
        *enumerate(texts, -3),
        (None, "one two"),
        (5, "one two"),
        (4, make_random_text(9, 300)),
    ]
    expected = brute_force_components(
        [(doc_id, fingerprint(text)) for doc_id, text in rows], 4
    )
    assert (
        len({bits for _, bits, _ in expected})
        > len({component for *_, component in expected}) + 3
    )
    assert multiset(simhash_groups(with_clashing_columns(corpus(rows)))) == multiset(
        expected
    )


def test_tiling_oversized_bucket_preserves_components(table, configure):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.tabwright.broadcastBytes": "0",
        }
    )
    rng = random.Random(2)
    rows = [(doc_id, rng.getrandbits(22)) for doc_id in range(300)]
    actual = fingerprint_groups(
        table("doc_id long, fingerprint long", rows), 4, tile_rows=40
    )
    assert multiset(actual) == multiset(brute_force_components(rows, 4))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(corpus):
    text = make_random_text(1, 2000)
    rows = [
        (4, text),
        (2, text + " end"),
        (7, "b"),
        (7, "b"),
        (7, "a"),
        (8, None),
        (9, ""),
        (None, text),
        (1, "alone"),
    ]
    docs = with_clashing_columns(corpus(rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, text + " end"), (7, "a"), (8, None), (None, text), (1, "alone")]
    assert multiset(deduplicated.select("doc_id", "text")) == multiset(expected)


def test_empty_input_returns_no_groups(corpus):
    assert simhash_groups(corpus([])).collect() == []
