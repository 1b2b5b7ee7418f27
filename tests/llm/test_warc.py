import base64
import gzip
import hashlib
import io
import zlib
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tabwright.llm.capture_index import url_key
from tabwright.llm.kernels.warc_records import Capture, format_record, parse_record
from tabwright.llm.warc import fetch_records, restore_payloads, write_archive
from tests.llm.support import multiset, make_random_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic test pages. The second deliberately contains a fake record boundary and an injected header.
ROWS = [
    (1, "https://b.example.org/", make_random_text(1, 200_000)),
    (2, "http://example.org/é x\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\0"),
    (3, None, None),
    (4, "", ""),
    (None, "not a url", "same"),
    (5, "https://example.com/a", "same"),
    (7, "https://example.com/b", "same"),
    (7, "https://example.com/b", "same"),
    *((100 + i, "https://hot.example.com/", f"visit {i}") for i in range(40)),
    *((200 + i, f"https://site{i}.example.net/", f"page {i}") for i in range(40)),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def scan_archive(folder):
    """Read the archive sequentially without the index, yielding each record's headers and payload."""
    for path in Path(folder, "records").glob("*.warc.gz"):
        stream = io.BytesIO(gzip.decompress(path.read_bytes()))
        while version := stream.readline():
            headers = BytesHeaderParser().parsebytes(
                b"".join(iter(stream.readline, b"\r\n"))
            )
            block = stream.read(int(headers["Content-Length"]))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            yield headers, block.partition(b"\r\n\r\n")[2]


@pytest.fixture(scope="module")
def archive(table, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("web archive"))
    write_archive(
        with_clashing_columns(table(PAGES_SCHEMA, ROWS)),
        folder,
        file_bytes=2000,
        block_captures=6,
    )
    return folder


def test_url_key_canonicalizes_to_surt_format(table):
    expected_keys = {
        "https://www.Blog.example.com/A?y=2&x=1#top": "com,example,blog)/A?x=1&y=2",
        "http://user:word@example.com.:80": "com,example)/",
        "http://example.com:8080/a@b?": "com,example:8080)/a@b",
        "example.com/a b+é%41": "com,example)/a%20b+%C3%A9%41",
        "http://[::1]:443/": "[::1])/",
        None: "about:blank)/",
    }
    assert (
        dict(table("url string", zip(expected_keys)).select("url", url_key()).collect())
        == expected_keys
    )


def test_all_pages_round_trip_via_index_lookup(archive, table):
    original_ids = {3: 4, None: 7, 5: 7}
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        original_id = original_ids.get(page_id)
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (
                page_id,
                record_type,
                original_id,
                len(payload),
                digest(payload),
                stored_payload,
            )
        )
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    records = fetch_records(with_clashing_columns(table(PAGES_SCHEMA, ROWS)), archive)
    assert multiset(records.select(columns)) == multiset(expected)


def test_restores_revisit_payload_from_original_response(archive, table):
    records = fetch_records(table("url string", [("not a url",), (None,)]), archive)
    restored = restore_payloads(records, archive).select("page_id", "payload")
    assert multiset(restored) == multiset([(None, b"same"), (3, b""), (4, b"")])


def test_files_are_valid_warc_and_revisits_reference_original_response(archive):
    records = list(scan_archive(archive))
    responses = {
        headers["WARC-Record-ID"]: payload
        for headers, payload in records
        if headers["WARC-Type"] == "response"
    }
    assert len(records) == len(ROWS)
    for headers, _ in records:
        payload = responses[headers["WARC-Refers-To"] or headers["WARC-Record-ID"]]
        assert (
            headers["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
            and len(headers.get_all("WARC-Type")) == 1
        )


def test_lookup_reads_only_matching_blocks_and_records(table, tmp_path, cluster_limits):
    write_archive(
        table(PAGES_SCHEMA, ROWS[1:]),
        str(tmp_path),
        min_revisit_bytes=5,
        block_captures=6,
    )
    assert {headers["WARC-Type"] for headers, _ in scan_archive(tmp_path)} == {
        "response"
    }
    parts = [
        gzip.decompress(file.read_bytes()).decode()
        for file in (tmp_path / "index" / "directory").iterdir()
    ]
    key = "com,example,hot)/"
    assert sum(key in part for part in parts) > 1

    # Corrupt all blocks whose range excludes the key, so any unnecessary read fails.
    for first_key, last_key, name, offset, length in map(
        str.split, "".join(parts).splitlines()
    ):
        if not first_key <= key <= last_key:
            with open(tmp_path / "index" / "blocks" / name, "r+b") as file:
                file.seek(int(offset))
                file.write(bytes(int(length)))
    records = fetch_records(
        table("url string", [("http://www.HOT.example.com",), ("zzz",)]), str(tmp_path)
    )
    assert sorted(row.page_id for row in records.collect()) == list(range(100, 140))
    with pytest.raises(PythonException, match=zlib.error.__name__):
        fetch_records(
            table("url string", [("https://site9.example.net/",)]), str(tmp_path)
        )


def test_rejects_corrupt_records():
    record = format_record(Capture(1, "u"), b"payload", "2024-01-01T00:00:00Z", None)
    for corrupt_record, expected_error in (
        (record.replace(b"payload", b"pAyload"), "digest"),
        (record[:-1], "length"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            parse_record(corrupt_record)


def test_empty_archive_returns_no_records_and_rejects_overwrite(table, tmp_path):
    write_archive(table(PAGES_SCHEMA, []), str(tmp_path))
    assert fetch_records(table(PAGES_SCHEMA, ROWS[1:3]), str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_archive(table(PAGES_SCHEMA, []), str(tmp_path))
