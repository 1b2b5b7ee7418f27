"""Write pages to WARC archives with payload deduplication, and fetch them by URL.

An archive is a folder containing ``records/*.warc.gz``, which other WARC tools can read, and the ``index``
described in ``capture_index``. Tasks access the files through PyArrow, so the folder must be on a shared mount or
on storage that both Spark and PyArrow support, such as HDFS, S3 or GCS.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, sha2, struct, unhex, when

from tabwright.llm.capture_index import find_captures, url_key, write_index
from tabwright.llm.kernels.gzip_members import MemberReader, MemberWriter
from tabwright.llm.kernels.warc_records import Capture, format_record, parse_record
from tabwright.llm.texts import MEGABYTE, map_rows, text_or_empty
from tabwright.operators.joins import join_lookup
from tabwright.storage import checkpoint, exists, qualify_path

_BYTES_PER_READ_GROUP = 4 * MEGABYTE
_RECORD_SCHEMA = (
    "page_id long, target_uri string, record_type string, refers_to long, refers_to_uri string, payload_bytes long, "
    "payload_digest string, payload binary, url_key string, file string, offset long"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1024 * MEGABYTE,
    block_captures: int = 1000,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new folder and build the index.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id, then URL, is
    written as a response and the rest as revisits. NULL sorts lowest, and duplicate rows produce duplicate records.
    NULL html becomes an empty payload, a missing URL becomes ``about:blank``, and pages are never split across records.
    Other columns are ignored; empty input gives an empty archive. ``captured_at`` is the record date (default: now).
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/index"):
        raise FileExistsError(f"There is already an archive in {folder}.")
    folder, warc_date = (
        qualify_path(spark, folder),
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )

    def write_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        with MemberWriter(f"{folder}/records", ".warc.gz", file_bytes) as writer:
            for key, page_id, url, payload, original in rows:
                record = format_record(
                    Capture(page_id, url),
                    payload,
                    warc_date,
                    original and Capture(**original),
                )
                yield key, *writer.append(record)

    df = _with_originals(pages, min_revisit_bytes)
    df = df.select(url_key().alias("key"), "page_id", "url", "payload", "original")
    captures = map_rows(
        df, write_records, "key string, file string, offset long, length long"
    )
    write_index(checkpoint(captures), f"{folder}/index", block_captures)


def fetch_records(urls: DataFrame, folder: str) -> DataFrame:
    """Fetch each record whose URL key matches an input ``url`` exactly once, using the index and range reads.

    Returns the fields of ``kernels.warc_records.Record``, followed by ``url_key``, ``file`` and ``offset``. A NULL URL
    matches pages archived without a URL, and an unknown URL matches nothing. A corrupt record fails the job.
    """
    spark = urls.sparkSession
    folder = qualify_path(spark, folder)
    captures = checkpoint(
        find_captures(urls.select(url_key().alias("key")), f"{folder}/index")
    )
    num_partitions = 1 + (captures.agg(F.sum("length")).first()[0] or 0) // (
        4 * _BYTES_PER_READ_GROUP
    )
    partitioned = captures.repartition(
        num_partitions, "file", floor(col("offset") / _BYTES_PER_READ_GROUP)
    )

    def read_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        with MemberReader(f"{folder}/records") as reader:
            for key, file, offset, length in rows:
                yield *parse_record(
                    reader.read(file, offset, length)
                ), key, file, offset

    return map_rows(
        partitioned.sortWithinPartitions("file", "offset"), read_records, _RECORD_SCHEMA
    )


def restore_payloads(records: DataFrame, folder: str) -> DataFrame:
    """Fill in the ``payload`` of each revisit record from ``fetch_records`` by fetching the response it refers to."""
    fetched = fetch_records(
        records.select(col("refers_to_uri").alias("url")).dropna(), folder
    )
    join_keys = ["refers_to_uri", "payload_digest"]
    originals = (
        fetched.select("target_uri", "payload_digest", "payload")
        .toDF(*join_keys, "original")
        .dropna()
    )
    joined = join_lookup(
        records, checkpoint(originals.dropDuplicates(join_keys)), join_keys, "left"
    )
    return joined.withColumn("payload", coalesce("payload", "original")).drop(
        "original"
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page that each revisit refers to. Only digests are shuffled to find them."""
    df = pages.select(
        col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    df = df.withColumn("digest", unhex(sha2("payload", 256)))
    page_key = struct("page_id", "url")
    by_digest = df.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.max(page_key).alias("original"), count("*").alias("pages")
    ).filter(col("pages") > 1)
    joined = join_lookup(df, checkpoint(duplicates.drop("pages")), ["digest"], "left")
    return joined.withColumn(
        "original", when(col("original") != page_key, col("original"))
    )
