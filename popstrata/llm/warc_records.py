"""Build and parse WARC 1.1 records, each stored as a separate gzip member for random access."""

from __future__ import annotations

import string
import uuid
import zlib
from collections.abc import Mapping
from urllib.parse import quote

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_PREFIX = "sha256:"
_PLACEHOLDER_URL = "about:blank"


def build_warcinfo_record(date: str, first_record: bytes) -> bytes:
    """Build an archive's leading warcinfo record, with an ID derived from ``first_record``."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(first_record.hex()),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: popstrata\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record without ``payload`` if ``refers_to`` is set."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _PLACEHOLDER_URL, safe=string.punctuation),
        "WARC-Payload-Digest": _DIGEST_PREFIX + digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = http_header % len(payload) + _BLANK_LINE
    if refers_to is None:
        return _build_gzip_member(fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(refers_to, digest, date),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": refers_to,
    }
    return _build_gzip_member(fields, http_header)


def parse_record(member: bytes) -> dict:
    """Parse a record from :func:`build_page_record`, raising if it is corrupt or truncated."""
    header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    is_response = fields["WARC-Type"] == "response"
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "digest": fields["WARC-Payload-Digest"].removeprefix(_DIGEST_PREFIX),
        "refers_to": refers_to and int(refers_to),
        "payload": body[:length].partition(_BLANK_LINE)[2] if is_response else None,
    }


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )
