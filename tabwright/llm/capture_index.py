"""A two-level index from URLs to the locations of their archive records.

Captures are sorted by a key that groups pages by site, and written as compressed blocks of text lines.
A sparse directory has one row per block. A lookup binary-searches the directory, reads only the blocks that may
contain its keys, and binary-searches those.

The directory of a very large archive is itself large, so it is never collected on one node. Each sort task
writes its own *part* of it, and a lookup task loads only the parts that overlap its key range.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    url_decode,
    url_encode,
)

from tabwright.functions.base import ColumnLike
from tabwright.llm.kernels.gzip_members import MemberReader, MemberWriter
from tabwright.llm.kernels.warc_records import NO_URL
from tabwright.llm.texts import MEGABYTE, map_rows

# Capture, block and part entries all consist of one or two keys followed by a location.
_LOCATION_SCHEMA = "file string, offset long, length long"
_PARTS_SCHEMA = f"first_key string, last_key string, {_LOCATION_SCHEMA}"
_KEYS_PER_REQUEST = 1000
_URL_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*?)\.?(:\d*)?(?=[/?#]|\z)([^?#]*)\??([^#]*)"


def url_key(url: ColumnLike = "url") -> Column:
    """Build a SURT sort key: ``https://www.Blog.example.com/a?y=2&x=1#top`` becomes ``com,example,blog)/a?x=1&y=2``.

    The scheme, user info, ``www``, default port and fragment are dropped. Every input, including NULL, gets the same
    key as the percent-encoded form in its record's header.
    """
    encoded = replace(
        url_encode(coalesce(nullif(url, lit("")), lit(NO_URL))), lit("+"), lit("%20")
    )
    # Double-encode everything except visible ASCII so that it stays percent-encoded after decoding.
    ascii_url = url_decode(regexp_replace(encoded, "%(?=[0189A-F]|20|7F)", "%25"))
    host, port, path, query = (
        regexp_extract(ascii_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    return concat(
        array_join(
            reverse(split(regexp_replace(lower(host), r"^www\d*\.", ""), r"\.")), ","
        ),
        regexp_replace(port, "^:(80|443)?$", ""),
        regexp_replace(path, "^/?", ")/"),
        regexp_replace(
            array_join(sort_array(split(query, "&")), "&"), "(?s)^(?=.)", "?"
        ),
    )


def write_index(
    captures: DataFrame, folder: str, captures_per_block: int = 1000
) -> None:
    """Write an index of (``key``, ``file``, ``offset``, ``length``) rows to a new folder.

    The location is part of the sort order, so even a heavily skewed key is spread across tasks. The part manifest
    is written through Spark's commit protocol and references only files from successful task attempts.
    """

    def write_part(rows: Iterator[tuple]) -> Iterator[tuple]:
        with MemberWriter(
            f"{folder}/blocks", ".cdx.gz", 1024 * MEGABYTE
        ) as block_writer:
            batches = batched(rows, captures_per_block)
            directory = [
                (batch[0][0], batch[-1][0], *block_writer.append(_encode_lines(batch)))
                for batch in batches
            ]
        if directory:
            with MemberWriter(
                f"{folder}/directory", ".idx.gz", 1024 * MEGABYTE
            ) as part_writer:
                yield directory[0][0], directory[-1][1], *part_writer.append(
                    _encode_lines(directory)
                )

    sort_cols = ["key", "file", "offset"]
    sorted_df = (
        captures.select(*sort_cols, "length")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    map_rows(sorted_df, write_part, _PARTS_SCHEMA).write.parquet(f"{folder}/parts")


def find_captures(keys: DataFrame, folder: str) -> DataFrame:
    """Return (``key``, ``file``, ``offset``, ``length``) for every capture of each distinct ``key``."""
    parts = sorted(
        map(
            tuple,
            keys.sparkSession.read.schema(_PARTS_SCHEMA)
            .parquet(f"{folder}/parts")
            .collect(),
        )
    )
    sorted_keys = keys.select("key").distinct().orderBy("key")
    requests = map_rows(
        sorted_keys,
        partial(_request_blocks, parts=parts, folder=folder),
        f"{_LOCATION_SCHEMA}, keys array<string>",
    )
    repartitioned_df = requests.repartition(max(1, len(parts)))
    return map_rows(
        repartitioned_df,
        partial(_search_blocks, folder=folder),
        f"key string, {_LOCATION_SCHEMA}",
    )


def _encode_lines(rows: Iterable[Sequence]) -> bytes:
    return "".join(" ".join(map(str, row)) + "\n" for row in rows).encode()


def _read_lines(files: MemberReader, *place) -> list[tuple]:
    lines = (line.split(" ") for line in files.read(*place).decode().split("\n")[:-1])
    return [(*fields, int(offset), int(length)) for *fields, offset, length in lines]


def _find_key_locations(entries: list[tuple], key: str) -> list[tuple]:
    """Return the locations in sorted ``entries`` whose key or key range matches ``key``. A key may span several."""
    matches = entries[
        bisect_left(entries, key, key=itemgetter(-4)) : bisect_right(
            entries, key, key=itemgetter(0)
        )
    ]
    return [entry[-3:] for entry in matches]


def _request_blocks(
    keys: Iterator[tuple], parts: list[tuple], folder: str
) -> Iterator[tuple]:
    with MemberReader(f"{folder}/directory") as files:
        read_directory = lru_cache(maxsize=1)(partial(_read_lines, files))
        part_matches = (
            (read_directory(*part), key)
            for (key,) in keys
            for part in _find_key_locations(parts, key)
        )
        block_matches = (
            (block, key)
            for blocks, key in part_matches
            for block in _find_key_locations(blocks, key)
        )
        for block, group in groupby(block_matches, itemgetter(0)):
            for request in batched(group, _KEYS_PER_REQUEST):
                yield *block, [key for _, key in request]


def _search_blocks(requests: Iterator[tuple], folder: str) -> Iterator[tuple]:
    with MemberReader(f"{folder}/blocks") as files:
        for *block, keys in requests:
            captures = _read_lines(files, *block)
            yield from (
                (key, *location)
                for key in keys
                for location in _find_key_locations(captures, key)
            )
