"""Serialise and parse individual WARC 1.1 records and their CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

from fundspark.llm.zip_directory import GZIP, CorruptArchiveError

# Standard WARC profile for a revisit whose payload digest matches that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension headers for the record's page ID and, in a revisit, the original's page ID.
PAGE_FIELD = "Page-ID"
ORIGINAL_FIELD = "Refers-To-Page-ID"

_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Characters allowed in a URI besides letters, digits and `_.-~`.
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"
_HOST_AND_PATH_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#]*)/?([^#]*)"
)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case Base32, the convention in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_target_uri(url: str | None) -> str:
    """Percent-encode the characters in `url` that are invalid in a URI, including line breaks."""
    return quote(url, _URI_SAFE_CHARS) if url else "about:blank"


@dataclass(frozen=True)
class Page:
    page_id: int | None
    url: str | None

    def record_id(self, digest: str, captured_at: str) -> str:
        """Return a deterministic ID, so a revisit can refer to a record written by another task."""
        name = f"{encode_target_uri(self.url)} {self.page_id} {digest} {captured_at}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


@dataclass(frozen=True)
class Capture:
    """A page's payload at a timestamp like 2026-06-01T20:00:00Z; a revisit if `original` is set."""

    page: Page
    payload: bytes
    captured_at: str
    original: Page | None = None

    @cached_property
    def digest(self) -> str:
        return payload_digest(self.payload)

    def record(self, compression_level: int) -> bytes:
        """Serialise the record as a standalone gzip member, which allows random access."""
        body = b"" if self.original else self.payload
        block = _HTTP_HEADER_TEMPLATE % len(self.payload) + _HEADER_TERMINATOR + body
        headers = {
            "WARC-Type": "revisit" if self.original else "response",
            "WARC-Record-ID": self.page.record_id(self.digest, self.captured_at),
            "WARC-Date": self.captured_at,
            "WARC-Target-URI": encode_target_uri(self.page.url),
            "WARC-Payload-Digest": f"sha1:{self.digest}",
            PAGE_FIELD: self.page.page_id,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        if self.original:
            headers |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": self.original.record_id(
                    self.digest, self.captured_at
                ),
                "WARC-Refers-To-Target-URI": encode_target_uri(self.original.url),
                "WARC-Refers-To-Date": self.captured_at,
                ORIGINAL_FIELD: self.original.page_id,
            }
        lines = [
            f"{name}: {value}" for name, value in headers.items() if value is not None
        ]
        header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
        return zlib.compress(
            header_bytes + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
            compression_level,
            GZIP,
        )

    def index_line(self, archive_name: str, offset: int, length: int) -> str:
        """Return a CDXJ line that sorts by reversed host, then path, then timestamp."""
        uri = encode_target_uri(self.page.url)
        url_match = _HOST_AND_PATH_PATTERN.match(uri.lower())
        sort_key = (
            f"{','.join(reversed(url_match[1].split('.')))})/{url_match[2]}"
            if url_match
            else uri.lower()
        )
        entry = {
            "url": uri,
            "mime": "warc/revisit" if self.original else "text/html",
            "status": "200",
            "digest": f"sha1:{self.digest}",
            "length": str(length),
            "offset": str(offset),
            "filename": archive_name,
        }
        return (
            f"{sort_key} {re.sub('[^0-9]', '', self.captured_at)} {json.dumps(entry)}\n"
        )


def parse_index_line(line: bytes) -> dict | None:
    """Return a CDXJ line's JSON fields and `timestamp`, or None for a blank or metadata line."""
    if not line.strip() or line.startswith(b"!"):
        return None
    _, timestamp, json_block = line.split(b" ", 2)
    return json.loads(json_block) | {"timestamp": timestamp.decode()}


def parse_record(raw: bytes) -> dict:
    """Parse one gzipped or uncompressed WARC record into a row.

    The payload is the content block without its HTTP headers, if any. Its size and digest are
    computed, except for revisit records, which use the values they declare for the original.
    """
    data = gzip.decompress(raw) if raw.startswith(_GZIP_MAGIC) else raw
    headers, body = _split_headers_and_body(data)
    length = _parse_int_header(headers, "Content-Length")
    if (
        not data.startswith(b"WARC/1.")
        or length is None
        or not 0 <= length <= len(body)
    ):
        raise CorruptArchiveError("the bytes are not a whole WARC record")
    http_headers, payload = {}, body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers_and_body(payload)
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    if headers.get("warc-type") == "revisit":
        payload = None
        size = _parse_int_header(http_headers, "Content-Length")
        digest = declared_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "page_id": _parse_int_header(headers, PAGE_FIELD),
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": _parse_int_header(headers, ORIGINAL_FIELD),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "digest_matches": (
            None
            if payload is None or declared_digest is None
            else digest == declared_digest
        ),
        "payload": payload,
    }


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return a message's headers, keyed by lower-case name, and its body. Skips the start line."""
    header_bytes, _, body = message.partition(_HEADER_TERMINATOR)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name.lower(), "")
    return int(value) if re.fullmatch("-?[0-9]+", value) else None
