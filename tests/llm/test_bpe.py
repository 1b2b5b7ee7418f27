import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.llm.bpe import BpeTokenizer
from tabwright.llm.kernels.merges import MergeTable
from tabwright.llm.recipes import TOKENIZER_FILE, load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    multiset,
    make_random_text,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "\n",
    "́",
    "Σ",
    "İ",
    "aaa",
    "the",
    "9",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def assert_matches_library(tokenizer, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode_ids(ids).to_pylist() == library.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=6)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_library_for_arbitrary_text(tokenizer, library, texts):
    assert_matches_library(tokenizer, library, texts)


def test_preprocessing_matches_library_for_common_unicode_scripts(tokenizer, library):
    assert_matches_library(
        tokenizer,
        library,
        [f"A{chr(code)}b {chr(code) * 2}. 1{chr(code)}" for code in range(0x3100)],
    )


def test_merges_match_library_for_long_words_and_runs(tokenizer, library):
    runs = [
        unit * count
        for unit in ("a", "!", "ha", "😂")
        for count in (*range(1, 20), 5001)
    ]
    assert_matches_library(
        tokenizer, library, [*runs, make_random_text(1, 3000).replace(" ", "")]
    )


@pytest.mark.parametrize("seed", range(5))
def test_speculative_encoding_matches_exact_bpe_for_random_vocabularies(seed):
    rng = random.Random(seed)
    inner_tokens = [0, 1]
    final_tokens = [256, 257]
    merges = {}
    while len(merges) < 25:
        pair = rng.choice(inner_tokens[:9]), rng.choice(
            inner_tokens[:9] + final_tokens[:5]
        )
        if pair not in merges:
            merges[pair] = 512 + len(merges)
            (inner_tokens if pair[1] in inner_tokens else final_tokens).append(
                merges[pair]
            )
    merge_table = MergeTable(
        np.arange(512), np.array([(*pair, token) for pair, token in merges.items()])
    )

    def apply_merges(tokens):
        while candidates := [
            (merges[pair], pos)
            for pos, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in merges
        ]:
            token, pos = min(candidates)
            tokens = (*tokens[:pos], token, *tokens[pos + 2 :])
        return tokens

    words = [
        (*word[:-1], word[-1] + 256)
        for size in range(1, 10)
        for word in product((0, 1), repeat=size)
    ]
    tokens, counts = merge_table.encode(
        np.concatenate(words), np.array(list(map(len, words)))
    )
    assert [
        tuple(word_tokens) for word_tokens in np.split(tokens, np.cumsum(counts)[:-1])
    ] == list(map(apply_merges, words))


def test_falls_back_to_exact_merge_only_when_speculation_fails(tokenizer, monkeypatch):
    merge_exactly = tokenizer.merges.merge_exactly
    merged_word_counts = []

    def merge_spy(symbols, lengths):
        merged_word_counts.append(len(lengths))
        return merge_exactly(symbols, lengths)

    monkeypatch.setattr(tokenizer.merges, "merge_exactly", merge_spy)
    for text in ("common words are whole tokens", make_random_text(1, 100)):
        tokenizer.encode_texts(pa.array([text]))
    assert merged_word_counts[0] == 0 < merged_word_counts[1] < 100


def test_round_trip_handles_edge_case_rows(tokenizer, library, corpus):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_random_text(2, 50_000)]),
        (None, "Twice"),
        (None, "Twice"),
    ]
    encoded = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = multiset(
        (doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    )
    docs = with_clashing_columns(corpus(rows))
    for result in (
        tokenizer.round_trip(docs),
        tokenizer.decode(tokenizer.encode(docs)),
    ):
        assert result.columns == docs.columns
        assert (
            multiset(
                (row.doc_id, tuple(row.token_ids), row.decoded)
                for row in result.collect()
            )
            == expected
        )
    assert tokenizer.round_trip(corpus([])).collect() == []


def test_decode_skips_unknown_and_null_ids(tokenizer, table):
    ids = table(
        "token_ids array<int>", [(None,), ([],), ([64, None, -5, 10**6, 49_407],)]
    ).coalesce(1)
    assert [row.decoded for row in tokenizer.decode(ids).collect()] == [
        "",
        "",
        "a <|endoftext|>",
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        BpeTokenizer(
            Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
                encoding="utf-8"
            )
        )
