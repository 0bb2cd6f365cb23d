"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
# Standard profile URI for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class CorruptArchiveError(ValueError):
    """Raised when a file's contents do not match its record headers or the manifest."""


@dataclass(frozen=True)
class Capture:
    """A single fetch of a page. Either field may be None."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The target URI, percent-encoded to prevent header injection."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, content_key: bytes) -> str:
        """Return a deterministic record id derived from the page id, URL and payload hash."""
        name = f"{self.page_id} {self.url!a} {content_key.hex()}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def encode_record(
    capture: Capture,
    payload: bytes,
    content_key: bytes,
    date: str,
    original: Capture | None,
) -> bytes:
    """Encode a response record, or a revisit without the payload if ``original`` is given."""
    block = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(content_key),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": digest(payload),
        "WARC-Block-Digest": digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(content_key),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
        }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = _VERSION + header_text.encode() + _BLANK_LINE + block + _BLANK_LINE
    return gzip.compress(record, compresslevel=6, mtime=0)


def decode_records(
    compressed_stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and HTTP body of each record in a file, validating lengths and digests."""
    with gzip.GzipFile(fileobj=compressed_stream, mode="rb") as stream:
        while first_line := stream.readline():
            if first_line != _VERSION:
                raise CorruptArchiveError(f"a record starts with {first_line[:40]!r}")
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = stream.read(int(headers["Content-Length"]))
            body = block.partition(_BLANK_LINE)[2]
            is_valid = stream.read(len(_BLANK_LINE)) == _BLANK_LINE
            is_valid &= digest(block) == headers["WARC-Block-Digest"]
            if headers["WARC-Type"] == "response":
                is_valid &= digest(body) == headers["WARC-Payload-Digest"]
            if not is_valid:
                raise CorruptArchiveError(
                    f"{headers['WARC-Record-ID']} does not match its headers"
                )
            yield headers, body


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, prefixed with ``sha1:``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"
