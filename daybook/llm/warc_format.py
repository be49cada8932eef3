"""Build individual WARC 1.1 records from pages and parse them from a stream."""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
WARCINFO = "warcinfo"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_END_OF_HEAD = _END_OF_RECORD = b"\r\n\r\n"


@dataclass(frozen=True)
class Capture:
    """A record's identity: its page, plus a ``copy`` index that distinguishes duplicate rows."""

    page_id: int | None
    url: str | None
    payload_digest: str
    copy: int = 0

    @property
    def record_id(self) -> str:
        """A deterministic id derived only from the capture's fields."""
        return record_id(repr((self.page_id, self.url, self.payload_digest, self.copy)))

    @property
    def uri(self) -> str:
        """The URL with whitespace, control and non-ASCII characters escaped, or a fallback URN."""
        return (
            quote(self.url, string.punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: Mapping[str, str]
    block: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """Parse the content block as an HTTP response and return its headers and payload."""
        raw_headers, _, payload = self.block.partition(_END_OF_HEAD)
        return _parse_headers(raw_headers.split(b"\r\n")[1:]), payload


def record_id(name: str) -> str:
    """Return a deterministic UUIDv5 record id for ``name``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the compressed warcinfo record that starts a file."""
    headers = {
        "WARC-Type": WARCINFO,
        "WARC-Record-ID": record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        headers, b"software: daybook\r\nformat: WARC File Format 1.1\r\n"
    )


def build_response_record(capture: Capture, date: str, payload: bytes) -> bytes:
    """Build a compressed response record containing the page's payload."""
    return _compress_record(
        _build_page_headers(RESPONSE, capture, date),
        _build_http_header(len(payload)) + payload,
    )


def build_revisit_record(
    capture: Capture, date: str, payload_bytes: int, original: Capture
) -> bytes:
    """Build a compressed revisit record that refers to the payload stored for ``original``."""
    headers = {
        **_build_page_headers(REVISIT, capture, date),
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _compress_record(headers, _build_http_header(payload_bytes))


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, raising if one is truncated or corrupt."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {version[:40]!r}")
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers["content-length"]))
        expected_digest = headers.get("warc-block-digest", "")
        digest_mismatch = expected_digest.startswith(
            "sha256:"
        ) and expected_digest != _compute_block_digest(block)
        if digest_mismatch or stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise ValueError(f"record {headers.get('warc-record-id')} is damaged")
        yield Record(headers, block)


def _build_page_headers(record_type: str, capture: Capture, date: str) -> dict:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha256:{capture.payload_digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }


def _build_http_header(payload_bytes: int) -> bytes:
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _head("HTTP/1.1 200 OK", headers)


def _compress_record(headers: dict, block: bytes) -> bytes:
    """Compress a record as its own gzip member so readers can seek to it. Omits the timestamp."""
    headers = {
        **headers,
        "WARC-Block-Digest": _compute_block_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        _head("WARC/1.1", headers) + block + _END_OF_RECORD, wbits=_GZIP_WBITS
    )


def _head(first_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _END_OF_HEAD


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _compute_block_digest(block: bytes) -> str:
    return f"sha256:{hashlib.sha256(block).hexdigest()}"
