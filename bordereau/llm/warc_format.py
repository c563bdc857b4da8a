"""Encode and decode WARC 1.1 records, each as a separate gzip member to allow byte-range reads."""

import base64
import gzip
import hashlib
import uuid
from dataclasses import dataclass

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Page:
    """The page id and URL that identify a capture."""

    page_id: int
    url: str

    def record_id(self, date: str) -> str:
        """Return this page's record id. It is deterministic, so any task can compute it."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.url} {date} {self.page_id}').urn}>"


@dataclass(frozen=True)
class Record:
    """A decoded capture. A revisit references its ``original`` and has an empty payload."""

    page: Page
    digest: str
    payload: bytes
    original: Page | None


def payload_digest(payload: bytes) -> str:
    """Return the ``sha1:``-prefixed Base32 digest used in WARC headers."""
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def compress(data: bytes) -> bytes:
    """Compress ``data`` into a single gzip member with deterministic output."""
    return gzip.compress(data, compresslevel=3, mtime=0)


def encode_info(filename: str, date: str) -> bytes:
    """Encode the ``warcinfo`` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, filename).urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _encode(headers, b"software: bordereau\r\nformat: WARC File Format 1.1\r\n")


def encode_capture(
    page: Page, date: str, payload: bytes, original: Page | None
) -> bytes:
    """Encode a response record, or a revisit record if the payload is stored with ``original``."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(date),
        "WARC-Date": date,
        "WARC-Target-URI": page.url,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(date),
            "WARC-Refers-To-Target-URI": original.url,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    body = b"" if original else payload
    return _encode(headers, _HTTP_HEADER_TEMPLATE % len(payload) + _BLANK_LINE + body)


def decode_capture(member: bytes) -> Record:
    """Decode a record written by :func:`encode_capture`. Raise an error if it is corrupt."""
    header_bytes, _, rest = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError("the byte range does not hold one whole WARC record")
    original = None
    if headers["WARC-Type"] == "revisit":
        original_id = int(headers["WARC-Refers-To-Page-ID"])
        original = Page(original_id, headers["WARC-Refers-To-Target-URI"])
    page = Page(int(headers["WARC-Page-ID"]), headers["WARC-Target-URI"])
    payload = rest[:length].partition(_BLANK_LINE)[2]
    return Record(page, headers["WARC-Payload-Digest"], payload, original)


def _encode(headers: dict[str, object], block: bytes) -> bytes:
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return compress(header_bytes + _BLANK_LINE + block + _BLANK_LINE)
