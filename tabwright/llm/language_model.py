"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

Each text is tokenized into words (see ``kernels.words``) plus an end-of-text token, which also serves as the first
word's history. All training n-grams are counted by hash without pruning, so the filter grows with the corpus. It is
built in shards of bounded size. The shards are broadcast if their measured total size fits the broadcast threshold;
otherwise the lookup keys are shuffled to the shards, with identical results. See ``relays`` for how hashes are routed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tabwright.llm import relays
from tabwright.llm.blocks import (
    decode_block,
    decode_blocks,
    checkpoint_and_release_shuffles,
    checkpoint_blocks,
)
from tabwright.llm.kernels.arrays import (
    lengths_to_offsets,
    ranges,
    mix64,
    hash_to_shard,
)
from tabwright.llm.kernels.log_bloom import (
    LEVEL_COUNTS,
    build_filter,
    probe_levels,
    quantise,
)
from tabwright.llm.kernels.packing import unpack_sorted
from tabwright.llm.kernels.words import split_lowercase_words
from tabwright.llm.texts import MEGABYTE, text_slices, text_or_empty

_END_TOKEN_HASH = xxh64_intdigest(b" ")
_STORED_COLUMNS = ("filter", "tokens", "token_counts")
_EMPTY_SHARD = (bytes(8), b"", b"")
_SHARD_SCHEMA = "shard long, filter binary, tokens binary, token_counts binary, types long, total long, quantised_total double"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters for converting n-gram counts to probabilities.

    Unigrams, including one unknown token, use additive smoothing with ``pseudo_count``. Each higher-order n-gram up to
    ``order`` is then interpolated with weight ``trust * history_count / (history_count + doubt)``.
    """

    order: int = 2
    pseudo_count: float = 0.1
    trust: float = 0.7
    doubt: float = 100.0

    def __post_init__(self) -> None:
        if (
            self.order < 1
            or self.pseudo_count <= 0
            or self.doubt <= 0
            or not 0 <= self.trust < 1
        ):
            raise ValueError(
                "order, pseudo_count and doubt must be positive, and trust from 0 to below 1."
            )


@dataclass(frozen=True)
class _Scorer:
    """Converts looked-up n-gram counts to scores using corpus-level totals."""

    smoothing: SmoothingParams
    types: int
    total: int
    quantised_total: float

    def scores(
        self,
        doc_ids: pa.Array,
        ngrams: "_Grams",
        levels: np.ndarray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        pseudo_count = self.smoothing.pseudo_count
        smoothing_mass = pseudo_count * (self.types + 1)
        exact_counts = counts[ngrams.numbers[0]]
        level = levels[ngrams.numbers[0]]
        probs = (LEVEL_COUNTS[level] + pseudo_count) / (
            self.quantised_total + smoothing_mass
        )
        for key_idx, in_bounds in zip(ngrams.numbers[1:], ngrams.whole[1:]):
            history_level = np.roll(level, 1) * in_bounds
            # An n-gram cannot be more frequent than its prefix or suffix; this cap removes most false positives.
            level = np.minimum(levels[key_idx], np.minimum(level, history_level))
            history_count = LEVEL_COUNTS[history_level]
            probs += (
                self.smoothing.trust
                * (LEVEL_COUNTS[level] - history_count * probs)
                / (history_count + self.smoothing.doubt)
            )
        sum_by_text = partial(
            np.add.reduceat, indices=lengths_to_offsets(ngrams.lengths)[:-1]
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": ngrams.lengths,
                "n_known": sum_by_text((exact_counts > 0).astype(np.int64)),
                "base_score": sum_by_text(
                    np.log10(
                        (exact_counts + pseudo_count) / (self.total + smoothing_mass)
                    )
                ),
                "score": sum_by_text(np.log10(probs)),
            }
        )


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model with one row per shard, holding its Bloom filter and exact unigram counts for the baseline."""

    shards: DataFrame
    shard_count: int
    fan_out: int
    stored_bytes: int
    scorer: _Scorer

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.scorer.total

    def score(
        self,
        docs: DataFrame,
        max_broadcast_bytes: int = 192 * MEGABYTE,
        block_bytes: int = 2 * MEGABYTE,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, the in-vocabulary token count ``n_known``, and two scores for each row.

        ``score`` is the model's log10 probability of the full text. ``base_score`` is the same measure using only
        exact unigram counts, as a baseline for the effect of word order. A NULL or empty text is scored as a single
        end-of-text token. IDs are passed through, so they may be NULL or duplicated. Other columns are ignored, and
        empty input produces an empty result.
        """
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        if self.stored_bytes <= max_broadcast_bytes:
            return self._score_by_broadcast(texts, block_bytes)
        return self._score_by_shuffle(texts, block_bytes)

    def _score_by_broadcast(self, docs: DataFrame, block_bytes: int) -> DataFrame:
        scorer = self.scorer
        shard_count = self.shard_count
        sc = docs.sparkSession.sparkContext
        shard_rows = (
            self.shards.select("shard", *_STORED_COLUMNS)
            .coalesce(shard_count)
            .toLocalIterator(prefetchPartitions=True)
        )
        broadcasts = {
            shard_id: sc.broadcast(tuple(map(bytes, buffers)))
            for shard_id, *buffers in shard_rows
        }

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = [
                broadcasts[shard_id].value if shard_id in broadcasts else _EMPTY_SHARD
                for shard_id in range(shard_count)
            ]
            for batch in batches:
                for row_slice in text_slices(batch["text"], block_bytes):
                    ngrams = _Grams(
                        batch["text"][row_slice], scorer.smoothing.order, shard_count
                    )
                    shard_bounds = np.searchsorted(
                        hash_to_shard(ngrams.keys, shard_count),
                        np.arange(1, shard_count),
                    )
                    lookup_results = map(
                        _look_up_keys, shards, np.split(ngrams.keys, shard_bounds)
                    )
                    yield scorer.scores(
                        batch["doc_id"][row_slice],
                        ngrams,
                        *map(np.concatenate, zip(*lookup_results)),
                    )

        return docs.mapInArrow(score_batches, _SCORE_SCHEMA)

    def _score_by_shuffle(self, docs: DataFrame, block_bytes: int) -> DataFrame:
        scorer = self.scorer
        shard_count = self.shard_count
        blocks = checkpoint_blocks(docs, block_bytes)
        widths = relays.hop_widths(shard_count, self.fan_out)
        # Replicate the shards so that each replica serves only a few blocks' worth of n-gram lookups.
        copies = 1 + blocks.count() // (8 * shard_count)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block_docs in decode_blocks(batches):
                yield relays.build_messages(
                    block_id,
                    _Grams(
                        block_docs["text"], scorer.smoothing.order, shard_count
                    ).keys,
                    widths[0],
                )

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            _, block_docs = decode_block(block)
            ngrams = _Grams(block_docs["text"], scorer.smoothing.order, shard_count)
            return pa.table(
                scorer.scores(
                    block_docs["doc_id"],
                    ngrams,
                    **relays.unpack_columns(responses.sort_by("shard")),
                )
            )

        requests = blocks.mapInArrow(build_requests, relays.MESSAGE_SCHEMA)
        responses = relays.query_shards(
            requests,
            widths,
            partial(self._answer, copies=copies),
            groups=copies * shard_count,
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(score_block, _SCORE_SCHEMA)
        )

    def _answer(self, requests: DataFrame, copies: int) -> DataFrame:
        def probe_shard(messages: pa.Table, shard: pa.Table) -> pa.Table:
            buffers = (
                [shard[name][0].as_py() for name in _STORED_COLUMNS]
                if shard.num_rows
                else _EMPTY_SHARD
            )
            keys, lengths = unpack_sorted(messages["keys"])
            levels, counts = _look_up_keys(buffers, keys)
            return relays.reply(messages, lengths, levels=levels, counts=counts)

        requests = requests.withColumn(
            "copy", pmod(xxhash64("block"), lit(copies)).cast("int")
        )
        replicas = self.shards.withColumn(
            "copy", explode(sequence(lit(0), lit(copies - 1)))
        )
        by_shard = requests.groupBy("shard", "copy").cogroup(
            replicas.groupBy("shard", "copy")
        )
        return by_shard.applyInArrow(
            probe_shard, "shard long, block long, levels binary, counts binary"
        )


def fit_language_model(
    docs: DataFrame,
    smoothing: SmoothingParams = SmoothingParams(),
    bits_per_entry: int = 10,
    shard_bytes: int = 8 * MEGABYTE,
    fan_out: int = relays.FAN_OUT,
) -> BloomLanguageModel:
    """Count the n-grams in the ``text`` column and store them in one filter shard per ``shard_bytes`` of text.

    With ``bits_per_entry=10``, about 2% of counts are overestimated by one level. Rows are not deduplicated, and NULL
    text is treated as empty. A model fitted on empty input has only the unknown token and scores every text as 0.
    """
    texts = docs.select(text_or_empty().alias("text"))
    corpus_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    shard_count = math.ceil(corpus_bytes * max(1, smoothing.order - 1) / shard_bytes)
    widths = relays.hop_widths(shard_count, fan_out)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"], shard_bytes // 2)
        )
        for block_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            hashes, in_bounds, _ = _hash_ngrams(chunk, smoothing.order, shard_count)
            keys, counts = np.unique(hashes[in_bounds], return_counts=True)
            yield relays.build_messages(block_id, keys, widths[0], times=counts)

    partial_counts = relays.route_to_shards(
        texts.mapInArrow(count_ngrams, f"{relays.MESSAGE_SCHEMA}, times binary"), widths
    )
    shards = checkpoint_and_release_shuffles(
        partial_counts.groupBy("shard").applyInArrow(
            lambda rows: _build_shard(rows, bits_per_entry), _SHARD_SCHEMA
        )
    )
    sum_cols = [
        sum(map(octet_length, _STORED_COLUMNS)),
        "types",
        "total",
        "quantised_total",
    ]
    stored_bytes, *totals = (
        value or 0 for value in shards.agg(*map(F.sum, sum_cols)).first()
    )
    return BloomLanguageModel(
        shards, shard_count, fan_out, stored_bytes, _Scorer(smoothing, *totals)
    )


class _Grams:
    """Dictionary-encoded n-grams for a batch of texts.

    ``keys`` holds the sorted distinct hashes, and ``numbers[n - 1, token]`` is the index into ``keys`` of the n-gram
    ending at that token.
    """

    def __init__(self, texts: pa.Array, order: int, shard_count: int) -> None:
        hashes, self.whole, self.lengths = _hash_ngrams(texts, order, shard_count)
        self.keys, key_idx = np.unique(hashes, return_inverse=True)
        self.numbers = key_idx.reshape(hashes.shape)


def _hash_ngrams(
    texts: pa.Array, order: int, shard_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the n-grams ending at each token.

    Returns the hashes, a mask of the n-grams that lie within a single text, and the token count per text. Unigram
    hashes are odd and higher-order hashes are even. Collisions are far rarer than the filter's false positives.
    """
    words, counts = split_lowercase_words(texts)
    words = words.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)), np.uint64
    )
    hashes = [
        np.insert(
            vocab_hashes[words.indices.to_numpy()], np.cumsum(counts), _END_TOKEN_HASH
        )
        | 1
    ]
    for _ in range(1, order):
        hashes.append(
            relays.narrow_hashes(
                mix64(mix64(np.roll(hashes[-1], 1)) + hashes[0]), shard_count
            )
        )
    return (
        np.stack(hashes),
        ranges(1, counts + 1) >= np.arange(order)[:, None],
        counts + 1,
    )


def _build_shard(partial_counts: pa.Table, bits_per_entry: int) -> pa.Table:
    keys, sums = relays.merge(partial_counts)
    counts = sums["times"]
    is_unigram = (keys & 1).astype(bool)
    row = {
        "shard": partial_counts["shard"][0].as_py(),
        "filter": build_filter(keys, counts, bits_per_entry).tobytes(),
        "tokens": keys[is_unigram].tobytes(),
        "token_counts": counts[is_unigram]
        .astype(np.min_scalar_type(counts.max()))
        .tobytes(),
        "types": int(is_unigram.sum()),
        "total": int(counts[is_unigram].sum()),
        "quantised_total": float(LEVEL_COUNTS[quantise(counts[is_unigram])].sum()),
    }
    return pa.Table.from_pylist([row])


def _look_up_keys(
    shard: tuple[bytes, bytes, bytes], keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter level and its exact count if it is a known unigram (0 otherwise)."""
    bloom_filter, tokens = (np.frombuffer(buffer, np.uint64) for buffer in shard[:2])
    exact_counts = np.zeros(len(keys), np.int64)
    if len(tokens):
        # Counts are stored in the narrowest unsigned dtype that fits the shard's maximum count.
        token_counts = np.frombuffer(shard[2], f"u{len(shard[2]) // len(tokens)}")
        unigram_idx = np.flatnonzero(keys & 1)
        token_idx = np.minimum(
            np.searchsorted(tokens, keys[unigram_idx]), len(tokens) - 1
        )
        exact_counts[unigram_idx] = token_counts[token_idx] * (
            tokens[token_idx] == keys[unigram_idx]
        )
    return probe_levels(bloom_filter, keys), exact_counts
