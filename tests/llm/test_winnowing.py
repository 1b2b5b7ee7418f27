import random
import re

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tabwright.llm.winnowing import (
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    multiset,
    make_random_text,
    plan_uses_python,
    with_clashing_columns,
)


def brute_force_fingerprints(text, gram, window):
    words = re.findall("[⺀-鿿]|[^ \t-\r⺀-鿿]+", (text or "").lower())
    word_hashes = [xxh64_intdigest(word.encode(), 42) for word in words]
    word_hashes += [0] * (gram - len(word_hashes) if word_hashes else 0)
    rolling_hash, hashes = 0, []
    for pos, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rolling_hash << 1
            ^ word_hash
            ^ (word_hashes[pos - gram] << gram if pos >= gram else 0)
        ) % 2**64
        if pos >= gram - 1:
            hashes.append((rolling_hash + 2**63) % 2**64 - 2**63)
    windows = [
        range(pos, min(pos + window, len(hashes)))
        for pos in range(max(len(hashes) - window + 1, bool(hashes)))
    ]
    min_positions = {
        min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows
    }
    return tuple((pos, hashes[pos]) for pos in sorted(min_positions))


@pytest.mark.parametrize(("gram", "window"), [(5, 8), (2, 3), (1, 1)])
def test_fingerprints_match_rolling_hash_with_rightmost_minima(corpus, gram, window):
    texts = [
        *EDGE_CASE_TEXTS,
        "same " * 30,
        "a B " * 20,
        make_random_text(0, 30_000),
        *(make_random_text(size, size) for size in range(1, 16)),
    ]
    rows = [*enumerate(texts), (None, "Twice"), (None, "Twice")]
    docs = with_clashing_columns(corpus(rows))
    result = fingerprint_documents(docs, gram, window)
    assert result.columns == docs.columns and not plan_uses_python(result)
    actual = [
        (row.doc_id, tuple(map(tuple, row.fingerprint))) for row in result.collect()
    ]
    assert multiset(actual) == multiset(
        (doc_id, brute_force_fingerprints(text, gram, window)) for doc_id, text in rows
    )


def test_twelve_word_overlap_guarantees_shared_hash_at_aligned_positions(table):
    rng = random.Random(1)

    def embed_passage(seed, words_before, alphabet):
        return f"{make_random_text(seed, words_before, alphabet)} {make_random_text(seed, 12)} {make_random_text(seed, 20, alphabet)}"

    offsets = enumerate((rng.randint(1, 30), rng.randint(1, 30)) for _ in range(300))
    rows = [
        (a - b, embed_passage(seed, a, "pqrs"), embed_passage(seed, b, "wxyz"))
        for seed, (a, b) in offsets
    ]
    pairs = table("shift int, a string, b string", rows).select(
        "shift", winnow("a"), winnow("b")
    )
    for shift, left, right in pairs.collect():
        assert {(position - shift, value) for position, value in left} & set(
            map(tuple, right)
        )


def test_jaccard_similarity_reflects_text_overlap(table):
    text = make_random_text(1, 400)
    partial_copy = f"{make_random_text(1, 300)} {make_random_text(2, 100)}"
    rows = [
        (text, text.upper()),
        (text, partial_copy),
        (text, make_random_text(2, 400)),
        (None, " "),
        (text, ""),
    ]
    pairs = table("a string, b string", rows).select(
        winnow("a").alias("a"), winnow("b").alias("b")
    )
    scores, formatted = zip(
        *pairs.select(
            jaccard_similarity(col("a"), col("b")), format_fingerprint(col("b"))
        ).collect()
    )
    assert scores == (1, pytest.approx(0.6, abs=0.1), 0, 1, 0)
    assert formatted[0] == ",".join(
        f"{pos}:{value % 2**64:X}"
        for pos, value in brute_force_fingerprints(text, 5, 8)
    )
    assert formatted[-1] == ""


def test_empty_input_returns_no_fingerprints(corpus):
    assert fingerprint_documents(corpus([])).collect() == []
