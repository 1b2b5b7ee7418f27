"""Serialization and parsing of WARC 1.1 response and revisit records (ISO 28500) for HTML pages."""

import base64
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

NO_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The ID and URL of the page captured in a record."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The header-safe URL, with whitespace, control and non-ASCII characters percent-encoded."""
        return quote(self.url or NO_URL, string.punctuation)

    def record_id(self, digest: str, date: str) -> str:
        """Return a deterministic record ID, so another task writing a revisit record can derive it independently."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.url!r} {digest} {date}').urn}>"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no ``payload`` but carries the original payload's size and digest."""

    page_id: int | None
    target_uri: str
    record_type: str
    refers_to: int | None
    refers_to_uri: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Serialize a response record, or a revisit record (HTTP headers only) if the payload duplicates ``original``."""
    digest = payload_digest(payload)
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest, date),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(content: bytes) -> Record:
    """Parse one record, validating its content length and, for a response, its payload digest."""
    fields, body = _parse_headers(content)
    if body[int(fields["content-length"]) :] != _BLANK_LINE:
        raise ValueError(
            f"The record {fields['warc-record-id']} does not have its stated length."
        )
    http_headers, payload = _parse_headers(body[: -len(_BLANK_LINE)])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_revisit = fields["warc-type"] == "revisit"
    if not is_revisit and payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of the record {fields['warc-record-id']} does not have its stated digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    size, payload = (
        (int(http_headers["content-length"]), None)
        if is_revisit
        else (len(payload), payload)
    )
    original = refers_to, fields.get("warc-refers-to-target-uri")
    return Record(
        page_id,
        fields["warc-target-uri"],
        fields["warc-type"],
        *original,
        size,
        digest,
        payload,
    )


def _format_headers(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    pairs = (line.split(":", 1) for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, value in pairs}, body
