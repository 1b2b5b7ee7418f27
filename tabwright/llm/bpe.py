"""Byte-pair encoding and decoding of DataFrames, matching the output of the ``tokenizers`` library.

Each slice of texts is reduced to its distinct words, which ``kernels.merges`` encodes as a batch. Nothing is
shuffled, and only the vocabulary is broadcast.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from tabwright.llm.kernels.arrays import (
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    weighted_slices,
)
from tabwright.llm.kernels.merges import MergeTable
from tabwright.llm.kernels.words import split_words
from tabwright.llm.texts import MEGABYTE, map_texts
from tabwright.storage import read_text

_SLICE_BYTES = 3 * MEGABYTE

# Preprocessing used by the supported tokenizer files: NFC, lowercasing, and this pre-tokenizer pattern.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Anything but printable Latin characters, which all Unicode versions compose, lowercase and classify identically.
_NON_LATIN_PATTERN = r"[^\x{21}-\x{7E}\x{A1}-\x{24F}]"
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at 256.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BpeTokenizer:
    """Byte-level BPE from a ``tokenizers`` JSON file, with end-of-word suffixes, lowercasing and whitespace removal.

    All three operators work row by row on whole texts, so IDs may be NULL or duplicated and tables may be empty. A NULL
    text or token list is treated as empty. Other columns are preserved unless an output column has the same name.
    """

    def __init__(self, config_json: str) -> None:
        config = json.loads(config_json)
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"]
        unprintable = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_chars = [
            chr(256 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        alphabet = [
            vocabulary[char + suffix]
            for suffix in ("", word_suffix)
            for char in byte_chars
        ]
        self.merges = MergeTable(
            np.array(alphabet), np.array(merges, np.int64).reshape(-1, 3)
        )

        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._specials).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )
        hf_tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` as ``token_ids``. Special tokens in the text are recognised, but none are added."""
        return docs.withColumn(
            "token_ids",
            map_texts("text", self.encode_texts, "array<int>", _SLICE_BYTES),
        )

    def decode(self, docs: DataFrame) -> DataFrame:
        """Add ``decoded``: the tokens of ``token_ids`` joined by spaces. NULL and unknown IDs are skipped."""

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                for rows in weighted_slices(
                    pc.fill_null(ids.value_lengths(), 0).to_numpy(), MEGABYTE
                ):
                    yield self.decode_ids(ids[rows])

        return docs.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` in one pass to avoid sending the token IDs back to Python."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_ids(ids)], ["token_ids", "decoded"]
            )

        schema = "token_ids array<int>, decoded string"
        struct_df = docs.withColumn(
            "token_ids", map_texts("text", encode_and_decode, schema, _SLICE_BYTES)
        )
        return struct_df.withColumns(
            {name: col("token_ids")[name] for name in ("token_ids", "decoded")}
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in an Arrow array as token IDs. The array must not contain NULLs."""
        chunks, chunk_counts = split_words(texts)
        chunks = chunks.dictionary_encode()
        word_lists = self._words(chunks.dictionary)
        words = word_lists.flatten().dictionary_encode()
        ids_by_chunk = _concat_lists(
            self._encode_words(words.dictionary).take(words.indices),
            word_lists.value_lengths(),
        )
        return _concat_lists(ids_by_chunk.take(chunks.indices), chunk_counts)

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs in an Arrow array to text."""
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        unknown_id = len(self._names) - 1
        tokens = self._names.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        counts = pc.fill_null(ids.value_lengths(), 0).to_numpy()
        if tokens.null_count:
            counts = np.diff(
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    lengths_to_offsets(counts)
                ]
            )
        return pc.binary_join(list_array(tokens.drop_null(), counts), " ")

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each whitespace-delimited chunk into normalised words and special tokens."""
        needs_fallback = pc.match_substring_regex(chunks, _NON_LATIN_PATTERN)
        for special in self._specials:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(chunks, special))
        fallback_words = [
            self._unusual_words(chunk)
            for chunk in chunks.filter(needs_fallback).to_pylist()
        ]

        # Fast path: run the regex once over the remaining chunks, each terminated by a newline.
        lines = "\n".join(
            [*pc.if_else(needs_fallback, "", chunks).to_numpy(zero_copy_only=False), ""]
        )
        matches = pa.array(
            regex.findall(f"\n|{_WORD_PATTERN}", lines.lower()), pa.string()
        )
        is_word = pc.not_equal(matches, "\n").to_numpy(zero_copy_only=False)
        fast_path_words = list_array(
            matches.filter(is_word), np.diff(np.flatnonzero(~is_word), prepend=-1) - 1
        )
        return _replace_rows(fast_path_words, needs_fallback, fallback_words)

    def _unusual_words(self, chunk: str) -> list[str]:
        """Normalise and split using ``tokenizers``, whose Unicode tables differ from Python's for some characters."""
        special_pattern = (
            "|".join(map(regex.escape, sorted(self._specials, key=len, reverse=True)))
            or "(?!)"
        )
        words = []
        for part in regex.split(f"({special_pattern})", chunk):
            if part in self._specials:
                words.append(part)
            else:
                normalized = self._normalizer.normalize_str(part)
                words += [
                    normalized[start:end]
                    for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        symbols = data.astype(np.int64)
        symbols[offsets[1:] - 1] += 256
        encoded = list_array(*self.merges.encode(symbols, np.diff(offsets)))
        is_special = pc.is_in(words, pa.array(list(self._specials), pa.string()))
        return _replace_rows(
            encoded,
            is_special,
            [[self._specials[word]] for word in words.filter(is_special).to_pylist()],
        )


def read_tokenizer(spark: SparkSession, path: str) -> BpeTokenizer:
    """Read a tokenizer file from any file system that Spark can access. Executors do not need a local copy."""
    return BpeTokenizer(read_text(spark, path))


def _replace_rows(
    lists: pa.ListArray, mask: pa.BooleanArray, replacements: list[list]
) -> pa.ListArray:
    indices = np.arange(len(lists))
    indices[mask.to_numpy(zero_copy_only=False)] = len(lists) + np.arange(
        len(replacements)
    )
    return pa.concat_arrays([lists, pa.array(replacements, lists.type)]).take(indices)


def _concat_lists(
    lists: pa.ListArray, group_sizes: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(np.asarray(group_sizes))), lists.values
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    options = ("normalized", "single_word", "lstrip", "rstrip")
    supported = (
        model["type"] == "BPE"
        and model.get("end_of_word_suffix")
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and config["decoder"] is None
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
        and not any(
            regex.search(rf"\s|^(?:{_WORD_PATTERN})$", token["content"])
            for token in config["added_tokens"]
        )
    )
    if not supported:
        raise ValueError(
            "Only byte-level BPE with word ends, lower case and plain special tokens is supported."
        )
