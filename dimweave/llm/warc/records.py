"""Serialise and parse WARC 1.1 records: a header and a content block with an HTTP response."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

PAGE_ID_HEADER = "WARC-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"
# MIME type that identifies a revisit record in an index.
REVISIT_MIME = "warc/revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_BASE32_SHA1 = re.compile("[A-Z2-7]{32}")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """The fields of a WARC record. A revisit omits the payload but keeps its size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


RECORD_SCHEMA = """page_id bigint, url string, record_type string, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary"""


def escape_url(url: str) -> str:
    """Percent-encode spaces and control characters, which would break a header or index line."""
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)


def serialise(record: Record, date: str) -> bytes:
    """Serialise a response or revisit record, omitting null fields."""
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": record.payload_bytes,
        },
    )
    block = http_header + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": record.url and escape_url(record.url),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Profile": (
            _IDENTICAL_PAYLOAD_PROFILE if record.record_type == "revisit" else None
        ),
        PAGE_ID_HEADER: record.page_id,
        REFERS_TO_PAGE_ID_HEADER: record.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse(data: bytes) -> Record:
    """Parse the first record in ``data``. Raises ``ValueError`` if it is malformed or truncated.

    The payload is returned as captured, without decoding any transfer or content encoding.
    """
    fields, body = _parse_header(data)
    content_length = _parse_int(fields.get("content-length"))
    if (
        not data.startswith(b"WARC/")
        or content_length is None
        or len(body) < content_length
    ):
        raise ValueError("not a whole WARC record")
    http_fields, payload = {}, body[:content_length]
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, payload = _parse_header(payload)
    record_type = fields.get("warc-type", "")
    if record_type == "revisit":
        size = _parse_int(http_fields.get("content-length"))
        payload = None
        digest = _digest_to_hex(fields.get("warc-payload-digest"))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    page_id, refers_to = (
        _parse_int(fields.get(name.lower()))
        for name in (PAGE_ID_HEADER, REFERS_TO_PAGE_ID_HEADER)
    )
    url = fields.get("warc-target-uri")
    return Record(page_id, url, record_type, refers_to, size, digest, payload)


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields after the first line, keyed by lowercase name, and the body."""
    header, _, body = data.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def _digest_to_hex(labelled_digest: str | None) -> str | None:
    """Convert a labelled digest to lowercase hex. Crawlers usually encode SHA-1 in Base32."""
    if labelled_digest is None:
        return None
    digest = labelled_digest.rpartition(":")[2]
    return (
        base64.b32decode(digest).hex()
        if _BASE32_SHA1.fullmatch(digest)
        else digest.lower()
    )
