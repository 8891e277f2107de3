"""Build WARC 1.1 records (ISO 28500) as deterministic gzip members, and parse record streams."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PAGE_ID_FIELD = "WARC-Page-ID"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Capture(NamedTuple):
    """Identifies a page record, along with its payload. ``copy`` distinguishes duplicate rows."""

    page_id: int | None
    url: str | None
    copy: int = 0

    @property
    def target(self) -> str:
        """The url, percent-encoded for safe use in a header line."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"


def digest(content: bytes) -> str:
    """Return the base32 SHA-1 digest of ``content`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _build_gzip_member(fields: dict[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, compresslevel=6, mtime=0)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: ochava\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, original: Capture, date: str
) -> bytes:
    """Build a response record if ``page`` is the ``original`` capture, else a revisit record."""
    payload_digest = digest(payload)
    fields = {
        "WARC-Type": "response" if page == original else "revisit",
        "WARC-Record-ID": _record_id(*page, payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        PAGE_ID_FIELD: page.page_id,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = http_header % len(payload) + _BLANK_LINE
    if page == original:
        return _build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(*original, payload_digest, date),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(fields | revisit_fields, http_header)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's header fields and payload (None unless a response), verifying digests."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        fields = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(fields["Content-Length"]))
        payload = (
            block.partition(_BLANK_LINE)[2]
            if fields["WARC-Type"] == "response"
            else None
        )
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or digest(block) != fields["WARC-Block-Digest"]
            or (
                payload is not None and digest(payload) != fields["WARC-Payload-Digest"]
            )
        ):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields, payload
