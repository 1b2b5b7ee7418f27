import math
import random
from collections import Counter

import numpy as np
import pytest

from tabwright.llm.kernels.log_bloom import build_filter, probe_levels, quantise
from tabwright.llm.language_model import SmoothingParams, fit_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_words,
    make_random_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

END_TOKEN = " "
TRAINING_TEXTS = [
    *(make_random_text(seed, 80, "abC") for seed in range(30)),
    *EDGE_CASE_TEXTS,
    "the cat sat",
    "the cat sat",
]
SCORING_ROWS = [
    *enumerate(
        [*TRAINING_TEXTS[25:], "never seen", make_random_text(77, 30_000, "abcd")]
    ),
    (None, "the cat"),
    (1, "sat cat"),
]


def iter_ngrams(text, order):
    tokens = [END_TOKEN, *ascii_words(text), END_TOKEN]
    for pos in range(1, len(tokens)):
        yield [
            tuple(tokens[pos - size + 1 : pos + 1])
            for size in range(1, min(order, pos + 1) + 1)
        ]


def rounded(count):
    return 1.5 * 2 ** (count.bit_length() - 1) - 0.5 if count else 0


def brute_force_scores(smoothing):
    counts = Counter(
        ngram
        for text in TRAINING_TEXTS
        for ngrams in iter_ngrams(text, smoothing.order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothing_mass = 0.1 * (len(unigram_counts) + 1)
    total = sum(unigram_counts) + smoothing_mass
    rounded_total = sum(map(rounded, unigram_counts)) + smoothing_mass
    for doc_id, text in SCORING_ROWS:
        in_vocab_count = 0
        base_score = 0
        score = 0
        ngrams_by_position = list(iter_ngrams(text, smoothing.order))
        for unigram, *higher_order_ngrams in ngrams_by_position:
            probability = (rounded(counts[unigram]) + 0.1) / rounded_total
            for ngram in higher_order_ngrams:
                if context_count := rounded(counts[ngram[:-1]]):
                    weight = (
                        smoothing.trust
                        * context_count
                        / (context_count + smoothing.doubt)
                    )
                    probability = (
                        weight * rounded(counts[ngram]) / context_count
                        + (1 - weight) * probability
                    )
            in_vocab_count += counts[unigram] > 0
            base_score += math.log10((counts[unigram] + 0.1) / total)
            score += math.log10(probability)
        yield doc_id, len(ngrams_by_position), in_vocab_count, base_score, score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = rng.zipf(1.7, 50_000)
    levels = probe_levels(build_filter(keys[:50_000], counts, 10), keys)
    errors = levels - np.append(quantise(counts), np.zeros(50_000, int))
    assert errors.min() == 0 and (errors > 0).mean() < 0.025
    assert list(quantise(np.array([0, 1, 2, 3, 4, 2**40]))) == [0, 1, 2, 2, 3, 41]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_broadcast_and_shuffle_scores_match_brute_force(corpus, order):
    smoothing = SmoothingParams(order)
    model = fit_language_model(
        corpus(enumerate(TRAINING_TEXTS)),
        smoothing,
        bits_per_entry=20_000,
        shard_bytes=6000,
    )
    docs = with_clashing_columns(corpus(SCORING_ROWS))
    broadcast_scores = collect_sorted_rows(model.score(docs))
    expected = sorted(
        brute_force_scores(smoothing),
        key=lambda row: (row[0] is None, row[0] or 0, row[1]),
    )
    assert broadcast_scores == [pytest.approx(row) for row in expected]
    assert (
        collect_sorted_rows(model.score(docs, max_broadcast_bytes=0, block_bytes=1))
        == broadcast_scores
    )


def test_multi_hop_and_direct_routing_give_same_scores(corpus):
    train_docs = corpus(enumerate(TRAINING_TEXTS))
    docs = corpus(SCORING_ROWS)
    direct, multi_hop = (
        fit_language_model(train_docs, shard_bytes=2000, fan_out=fan_out)
        for fan_out in (10**6, 4)
    )
    assert multi_hop.shard_count > 4
    assert collect_sorted_rows(
        multi_hop.score(docs, max_broadcast_bytes=0, block_bytes=1)
    ) == collect_sorted_rows(direct.score(docs))


def test_held_out_text_scores_higher_than_shuffled_text(corpus):
    def make_word_sequence(start):
        return [f"w{(start + step) % 50}" for step in range(200)]

    model = fit_language_model(
        corpus((start, " ".join(make_word_sequence(start))) for start in range(40))
    )
    held_out = [
        (0, " ".join(make_word_sequence(45))),
        (1, " ".join(random.Random(0).sample(make_word_sequence(45), 200))),
    ]
    ordered, shuffled = sorted(model.score(corpus(held_out)).collect())
    assert model.train_tokens == 40 * 201 and ordered.base_score == pytest.approx(
        shuffled.base_score
    )
    assert ordered.score > ordered.base_score > shuffled.score


def test_fit_and_score_handle_empty_input(corpus):
    model = fit_language_model(corpus([]))
    for broadcast_limit in (0, -1):
        assert collect_sorted_rows(
            model.score(corpus([(1, "a b")]), broadcast_limit)
        ) == [(1, 3, 0, 0, 0)]
        assert model.score(corpus([]), broadcast_limit).collect() == []
