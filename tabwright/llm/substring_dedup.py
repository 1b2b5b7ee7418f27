"""Exact substring deduplication against earlier documents, using suffix sorting with prefix-free parsing.

Suffixes with a common prefix of ``min_bytes`` have the same first trigger (see ``kernels.prefix_free``), so the
corpus can be sharded by trigger and each shard suffix-sorted independently:

1. Count triggers across all document blocks. A trigger that occurs only once cannot be part of a duplicate.
2. Shuffle the contexts of the remaining triggers, which are highly repetitive text, to their shards.
3. In each shard, parse the contexts and combine the suffix arrays of the dictionary and the parse to find duplicates.
4. Shuffle the duplicate ranges back to their blocks and remove them.

Exact duplicate documents are flagged first by SHA-256. Otherwise hashes are used only for routing and pruning, and
strings are compared byte by byte. In a large corpus, a passage common to all blocks is pre-aggregated: its triggers
by ``relays``, and its contexts within groups of blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from tabwright.llm import relays
from tabwright.llm.blocks import (
    build_shard_messages,
    flatten_entries,
    entry_counts,
    decode_block,
    decode_blocks,
    checkpoint_and_release_shuffles,
    checkpoint_blocks,
)
from tabwright.llm.kernels import prefix_free
from tabwright.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    owners,
    ranges,
    mix64,
    hash_to_shard,
    substrings,
)
from tabwright.llm.kernels.packing import unpack, unpack_sorted
from tabwright.llm.texts import MEGABYTE, text_or_empty
from tabwright.operators.joins import join_lookup
from tabwright.session import get_max_group_rows
from tabwright.storage import checkpoint

_UNIQUE, _REPEATED, _HOT = range(3)
_BLOCKS_PER_COUNTING_SHARD = 3

_COUNT_SCHEMA = f"{relays.MESSAGE_SCHEMA}, times binary"
_VERDICT_SCHEMA = "shard long, block long, verdict binary, contexts long"
_CONTEXT_SCHEMA = "shard long, block long, context array<binary>, doc_id array<long>, start array<int>, size array<int>"
_RANGE_SCHEMA = "block long, start array<int>, size array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 * MEGABYTE,
    shard_contexts: int = 30_000,
    fan_out: int = relays.FAN_OUT,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Each output row has the ``doc_id``, the original length ``n_bytes``, the maximal ``removed`` byte ranges (``start``,
    exclusive ``end``), the remaining bytes ``kept``, and their decoded ``text``, with U+FFFD for partial characters.

    Substrings are matched against the original input and never span documents. Rows with equal ids are not
    deduplicated against each other, and rows with a NULL id are excluded from matching. NULL text is treated as empty,
    an oversized text gets its own block, other columns are ignored, and empty input gives an empty result.
    ``block_bytes``, ``shard_contexts`` and ``fan_out`` control task size and do not affect the result.
    """
    if min_bytes < prefix_free.HASHED_BYTES:
        raise ValueError(f"min_bytes must be at least {prefix_free.HASHED_BYTES}.")
    blocks = checkpoint_blocks(_flag_exact_duplicates(docs, min_bytes), block_bytes)
    block_count = blocks.count()
    steps = _DedupSteps(
        min_bytes, shard_contexts, math.ceil(block_count / _BLOCKS_PER_COUNTING_SHARD)
    )

    def classify_triggers(counts: DataFrame) -> DataFrame:
        return counts.groupBy("shard").applyInArrow(
            lambda shard: steps.judge_triggers(shard), _VERDICT_SCHEMA
        )

    widths = relays.hop_widths(steps.counting_shards, fan_out)
    trigger_counts = blocks.mapInArrow(
        lambda batches: steps.count_triggers(batches, widths[0]), _COUNT_SCHEMA
    )
    verdicts = checkpoint_and_release_shuffles(
        relays.query_shards(trigger_counts, widths, classify_triggers, steps.reply)
    )

    num_sort_shards = (
        1 + (verdicts.agg(F.sum("contexts")).first()[0] or 0) // shard_contexts
    )
    contexts = _cogroup_by_block(blocks, verdicts).applyInArrow(
        lambda block, replies: steps.send_contexts(block, replies, num_sort_shards),
        _CONTEXT_SCHEMA,
    )
    if (
        num_buckets := math.ceil(block_count / get_max_group_rows(docs.sparkSession))
    ) > 1:
        by_bucket = contexts.withColumn(
            "lane", pmod(xxhash64("block"), lit(num_buckets))
        ).groupBy("shard", "lane")
        contexts = by_bucket.applyInArrow(
            lambda bucket: _prededuplicate_contexts(bucket, num_sort_shards),
            _CONTEXT_SCHEMA,
        )
    # Keep the last two steps in one plan so they reuse the same shuffle of the blocks.
    repeats = contexts.groupBy("shard").applyInArrow(
        lambda shard: steps.find_repeats(shard), _RANGE_SCHEMA
    )
    result = _cogroup_by_block(blocks, repeats).applyInArrow(
        _remove_ranges, _RESULT_SCHEMA
    )
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _cogroup_by_block(blocks: DataFrame, replies: DataFrame):
    return blocks.groupBy("block").cogroup(replies.groupBy("block"))


def _flag_exact_duplicates(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Flag exact duplicates of earlier documents. They are removed in full and add no substrings, so skip parsing."""
    df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    df = df.withColumn("digest", unhex(sha2("text", 256)))
    by_digest = df.filter(octet_length("text") >= min_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    ).filter("first < last")
    joined = join_lookup(df, checkpoint(duplicates.drop("last")), ["digest"], "left")
    return joined.select(
        "doc_id",
        "text",
        coalesce(col("first") < col("doc_id"), lit(False)).alias("is_copy"),
    )


@dataclass(frozen=True)
class _DedupSteps:
    """Per-block and per-shard deduplication steps. Positions are byte offsets from the start of a block."""

    min_bytes: int
    shard_contexts: int
    counting_shards: int

    def count_triggers(
        self, batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        for block_id, docs in decode_blocks(batches):
            # Collisions between narrowed hashes only cause extra sorting and do not affect correctness.
            keys, counts = np.unique(
                relays.narrow_hashes(self._contexts(docs)[0], self.counting_shards),
                return_counts=True,
            )
            yield relays.build_messages(block_id, keys, width, times=counts)

    def judge_triggers(self, shard: pa.Table) -> pa.Table:
        keys, lengths = unpack_sorted(shard["keys"])
        trigger_idx = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(trigger_idx, unpack(shard["times"])[0])[trigger_idx]
        verdict = np.select(
            [totals == 1, totals <= self.shard_contexts], [_UNIQUE, _REPEATED], _HOT
        )
        return self.reply(shard, lengths, verdict)

    def reply(
        self, counts: pa.Table, lengths: np.ndarray, verdict: np.ndarray
    ) -> pa.Table:
        """Return each message's trigger verdicts and the number of ``contexts`` its sender needs sorted."""
        substrings_per_context = (
            self.min_bytes - prefix_free.trigger_width(self.min_bytes)
        ) // 2 + 1
        sort_counts = (
            unpack(counts["times"])[0]
            * np.array([0, 1, substrings_per_context])[verdict]
        )
        context_counts = np.bincount(owners(lengths), sort_counts).astype(np.int64)
        return relays.reply(counts, lengths, verdict=verdict).append_column(
            "contexts", pa.array(context_counts)
        )

    def send_contexts(
        self, block: pa.Table, verdicts: pa.Table, num_shards: int
    ) -> pa.Table:
        block_id, docs = decode_block(block)
        data, offsets = flatten_bytes(docs["text"])
        verdict = relays.unpack_columns(verdicts.sort_by("shard"))["verdict"]
        routing_hashes, row_idx, starts, sizes = self._suspects(docs, data, verdict)
        doc_ids = pc.fill_null(docs["doc_id"], 0).to_numpy()[row_idx]

        # Contexts that also occur under a smaller id in this block are known duplicates: send merged ranges, no text.
        is_duplicate = _has_earlier_duplicate(substrings(data, starts, sizes), doc_ids)
        run_starts, run_ends = _merge_ranges(
            starts[is_duplicate], (starts + sizes)[is_duplicate], offsets
        )

        shard_ids = hash_to_shard(
            np.append(
                routing_hashes[~is_duplicate],
                mix64((run_starts + block_id).view(np.uint64)),
            ),
            num_shards,
        )
        order = np.argsort(shard_ids, kind="stable")
        zeros = np.zeros_like(run_starts)
        fields = (
            (starts, run_starts),
            (sizes, run_ends - run_starts),
            (sizes, zeros),
            (doc_ids, zeros),
        )
        starts, sizes, text_sizes, doc_ids = (
            np.append(context_values[~is_duplicate], run_values)[order]
            for context_values, run_values in fields
        )
        contexts = substrings(data, starts, text_sizes).cast(pa.binary())
        range_columns = {
            "start": starts.astype(np.int32),
            "size": sizes.astype(np.int32),
        }
        return pa.table(
            build_shard_messages(
                block_id,
                shard_ids[order],
                context=contexts,
                doc_id=doc_ids,
                **range_columns,
            )
        )

    def find_repeats(self, shard: pa.Table) -> pa.Table:
        contexts = pc.list_flatten(shard["context"]).combine_chunks()
        starts = flatten_entries(shard, "start").copy()
        sizes = flatten_entries(shard, "size").copy()
        candidate_idx = np.flatnonzero(pc.binary_length(contexts).to_numpy())
        doc_ids = flatten_entries(shard, "doc_id")[candidate_idx]
        match_starts, match_ends = prefix_free.find_repeated_ranges(
            contexts.take(candidate_idx), doc_ids, self.min_bytes
        )
        starts[candidate_idx] += match_starts
        sizes[candidate_idx] = match_ends - match_starts
        has_match = sizes > 0
        sender_idx, lengths = np.unique(
            owners(entry_counts(shard, "start"))[has_match], return_counts=True
        )
        range_columns = {
            "start": list_array(starts[has_match], lengths),
            "size": list_array(sizes[has_match], lengths),
        }
        return pa.table({"block": shard["block"].take(sender_idx), **range_columns})

    def _contexts(self, docs: pa.RecordBatch) -> list[np.ndarray]:
        contexts = prefix_free.trigger_contexts(
            *flatten_bytes(docs["text"]), self.min_bytes
        )
        should_parse = pc.and_not(docs["doc_id"].is_valid(), docs["is_copy"]).to_numpy(
            zero_copy_only=False
        )
        should_parse = should_parse & (
            _first_occurrence_indices(docs) == np.arange(docs.num_rows)
        )
        return [values[should_parse[contexts[1]]] for values in contexts]

    def _suspects(
        self, docs: pa.RecordBatch, data: np.ndarray, verdicts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the routing hash, row index, start and size of each context that may contain a duplicate.

        Contexts of a hot trigger (too frequent for one shard) are split into substrings, each routed by its own hash.
        """
        hashes, row_idx, starts, ends = self._contexts(docs)
        verdict = verdicts[
            np.unique(
                relays.narrow_hashes(hashes, self.counting_shards), return_inverse=True
            )[1]
        ]
        is_repeated = verdict == _REPEATED
        is_hot = verdict == _HOT
        substring_counts = (ends - starts - self.min_bytes + 1)[is_hot]
        substring_starts = ranges(starts[is_hot], substring_counts)
        return (
            np.concatenate(
                [
                    hashes[is_repeated],
                    prefix_free.hash_strings(data, substring_starts, self.min_bytes),
                ]
            ),
            np.concatenate(
                [row_idx[is_repeated], np.repeat(row_idx[is_hot], substring_counts)]
            ),
            np.concatenate([starts[is_repeated], substring_starts]),
            np.concatenate(
                [
                    (ends - starts)[is_repeated],
                    np.full(len(substring_starts), self.min_bytes),
                ]
            ),
        )


def _has_earlier_duplicate(contexts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the contexts that also occur under a smaller document id."""
    context_codes = contexts.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, context_codes, doc_ids)
    return doc_ids > min_doc_ids[context_codes]


def _prededuplicate_contexts(bucket: pa.Table, num_shards: int) -> pa.Table:
    """Drop the text of known duplicates in one bucket of a shard's messages, and spread them across all shards."""
    columns = {
        name: pc.list_flatten(bucket[name]).combine_chunks()
        for name in ("context", "doc_id", "start", "size")
    }
    block_ids = np.repeat(bucket["block"].to_numpy(), entry_counts(bucket, "start"))
    is_duplicate = _has_earlier_duplicate(
        columns["context"], columns["doc_id"].to_numpy()
    )
    rebalanced_shards = hash_to_shard(
        mix64((columns["start"].to_numpy() + block_ids).view(np.uint64)), num_shards
    )
    columns["context"] = pc.if_else(is_duplicate, b"", columns["context"])
    rows = pa.table(
        {
            "shard": np.where(
                is_duplicate, rebalanced_shards, bucket["shard"][0].as_py()
            ),
            "block": block_ids,
            **columns,
        }
    )
    messages = rows.group_by(["shard", "block"], use_threads=False).aggregate(
        [(name, "list") for name in columns]
    )
    return messages.rename_columns({f"{name}_list": name for name in columns})


def _first_occurrence_indices(docs: pa.RecordBatch) -> np.ndarray:
    """Map each row to the block's first row with the same id and text. Only that row is parsed; its result is reused."""
    first_indices = {}
    text_codes = docs["text"].dictionary_encode().indices.to_pylist()
    return np.array(
        [
            first_indices.setdefault(key, row_idx)
            for row_idx, key in enumerate(zip(docs["doc_id"].to_pylist(), text_codes))
        ]
    )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent ranges without crossing the document boundaries in ``offsets``."""
    starts, ends = np.sort(starts), np.sort(ends)
    # With starts and ends sorted independently, a run starts after all earlier ranges end or at a document boundary.
    is_run_start = (starts > np.append(-1, ends)[:-1]) | np.isin(starts, offsets)
    return starts[is_run_start], ends[np.roll(is_run_start, -1)]


def _remove_ranges(block: pa.Table, repeats: pa.Table) -> pa.Table:
    _, docs = decode_block(block)
    data, offsets = flatten_bytes(docs["text"])
    duplicate_idx = np.flatnonzero(docs["is_copy"].to_numpy(zero_copy_only=False))
    match_starts = flatten_entries(repeats, "start").astype(np.int64)
    match_ends = match_starts + flatten_entries(repeats, "size")
    starts, ends = _merge_ranges(
        np.append(match_starts, offsets[duplicate_idx]),
        np.append(match_ends, offsets[duplicate_idx + 1]),
        offsets,
    )

    row_idx = np.searchsorted(offsets, starts, "right") - 1
    removed_ranges = pa.record_batch(
        {"start": starts - offsets[row_idx], "end": ends - offsets[row_idx]}
    ).to_struct_array()
    boundaries = np.column_stack([starts, ends]).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    removed_bytes = np.bincount(row_idx, ends - starts, docs.num_rows).astype(np.int64)
    columns = {
        "doc_id": docs["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": list_array(
            removed_ranges, np.bincount(row_idx, minlength=docs.num_rows)
        ),
        "kept": binary_array(data[keep_mask], np.diff(offsets) - removed_bytes).cast(
            pa.binary()
        ),
    }
    return pa.table(columns).take(_first_occurrence_indices(docs))
