import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.kernels.arrays import flatten_bytes, substrings
from tabwright.llm.kernels.prefix_free import suffix_order, trigger_contexts
from tabwright.llm.substring_dedup import remove_duplicate_substrings
from tabwright.session import GROUP_ROWS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    multiset,
    make_random_text,
    with_clashing_columns,
)


def brute_force_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - length + 1):
            if first_doc_ids[data[start : start + length]] < doc_id:
                duplicate_mask[start : start + length] = b"\x01" * length
        spans = tuple(match.span() for match in re.finditer(b"\x01+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def outcome(result):
    rows = result.collect()
    return multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@settings(max_examples=200)
@given(
    st.lists(st.text("ab\0é", max_size=90), min_size=1, max_size=5), st.integers(4, 50)
)
def test_prefix_free_parsing_sorts_all_suffixes(texts, length):
    data, offsets = flatten_bytes(pa.array([*texts, texts[0] * 3, "a" * 60]))
    _, _, starts, ends = trigger_contexts(data, offsets, length)
    contexts = substrings(data, starts, ends - starts)
    context_ids, suffix_offsets, is_new = suffix_order(contexts, length)

    expected_starts = [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - length + 1)
    ]
    assert sorted(starts[context_ids] + suffix_offsets) == expected_starts
    suffixes = [
        contexts[context_id].as_py()[pos:]
        for context_id, pos in zip(context_ids, suffix_offsets)
    ]
    assert suffixes == sorted(suffixes)
    assert list(is_new) == [
        True,
        *(a[:length] != b[:length] for a, b in zip(suffixes, suffixes[1:])),
    ]


def make_overlapping_rows():
    rng = random.Random(4)
    passages = [make_random_text(seed, 5 + 3 * seed) for seed in range(8)]
    fragments = [
        rng.choice(passages)[rng.randrange(9) :] + make_random_text(i // 3, 3)
        for i in range(210)
    ]
    texts = ["".join(fragments[start : start + 3]) for start in range(0, 210, 3)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[5],
        "ab" * 200,
        "ba" * 100,
        "\0" * 70,
        "\0" * 55 + "z",
    ]
    rows = [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        (None, texts[0]),
        (None, make_random_text(99, 40)),
    ]
    return [
        *rows,
        (600, make_random_text(99, 40)),
        (600, make_random_text(99, 40)),
        (600, make_random_text(99, 45)),
        (601, make_random_text(99, 50)),
    ]


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, {}),
        (50, {"block_bytes": 3000, "shard_contexts": 25}),
        (9, {"block_bytes": 5000}),
    ],
)
def test_dedup_matches_brute_force_across_block_and_shard_sizes(corpus, length, sizes):
    rows = make_overlapping_rows()
    result = remove_duplicate_substrings(
        with_clashing_columns(corpus(rows)), length, **sizes
    )
    assert outcome(result) == multiset(brute_force_dedup(rows, length))


def test_dedup_matches_brute_force_when_frequent_passages_are_preaggregated(
    corpus, configure
):
    configure({GROUP_ROWS: "6"})
    rows = make_overlapping_rows()
    result = remove_duplicate_substrings(
        corpus(rows), block_bytes=1000, shard_contexts=150, fan_out=3
    )
    assert outcome(result) == multiset(brute_force_dedup(rows, 50))


def test_dedup_requires_fifty_byte_match_in_single_earlier_document(corpus):
    passage = make_random_text(1, 30, "abcdefgh")[:100]
    long_text = make_random_text(2, 200_000)
    rows = [
        (1, passage[:40]),
        (2, passage[40:89]),
        (3, passage + "|" + passage),
        (4, f"[{passage[:49]}]"),
        (5, f"<{passage[:50]}>"),
        (6, long_text),
        (7, "start:" + long_text[-300:]),
        (8, "q" * 49 + "é"),
        (9, "q" * 49 + "è"),
    ]
    expected = dict(rows) | {5: "<>", 7: "start:", 9: "�"}
    assert (
        dict(
            remove_duplicate_substrings(corpus(rows), block_bytes=100_000)
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_input_and_short_texts_are_unchanged(corpus, rows):
    assert outcome(remove_duplicate_substrings(corpus(rows))) == multiset(
        brute_force_dedup(rows, 50)
    )
