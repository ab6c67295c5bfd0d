"""Decode archived HTTP response bodies. Crawlers store them as sent: possibly chunked or compressed, in any charset."""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A body that decompresses to more than this is treated as a decompression bomb.
MAX_INFLATED_BYTES = 256 << 20

_ENCODING_HEADER = re.compile(rb"^(content|transfer)-encoding:(.*)$", re.MULTILINE)
_CHARSET = rb"""charset\s*=\s*["']?([\w.:-]+)"""
_HEADER_CHARSET = re.compile(rb"^content-type:.*?" + _CHARSET, re.MULTILINE)
_META_CHARSET = re.compile(rb"<meta[^<>]*?" + _CHARSET, re.IGNORECASE)
# HTML must declare its charset within this many bytes.
_META_SCAN_BYTES = 1024
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
# zlib wbits values: auto-detect a gzip or zlib header, and raw deflate with no header.
_WRAPPED, _BARE = 47, -15


def decode_body_column(header: Column, payload: Column) -> Column:
    """Apply ``decode_body`` to binary columns. A null payload yields null."""

    @arrow_udf("binary")
    def decode(headers: pa.Array, payloads: pa.Array) -> pa.Array:
        responses = zip(headers.to_pylist(), payloads.to_pylist())
        texts = (
            None if body is None else decode_body(raw_header or b"", body)
            for raw_header, body in responses
        )
        return pa.array(
            [text and text.encode(errors="replace") for text in texts], pa.binary()
        )

    return decode(header, payload).cast("string")


def decode_body(
    header: bytes, body: bytes, max_bytes: int = MAX_INFLATED_BYTES
) -> str | None:
    """Decode an HTTP body to text, reversing the content and transfer encodings declared in its header.

    The charset comes from the header, falling back to the page's meta tag and then UTF-8. Undecodable bytes become
    U+FFFD, and a truncated body yields partial text. Returns None if compressed data is corrupt, decompresses to
    more than ``max_bytes`` or uses an encoding other than gzip or deflate.
    """
    header = header.lower()
    # Content encodings were applied before transfer encodings, each in the order listed.
    encoding_fields = sorted(
        _ENCODING_HEADER.findall(header), key=lambda field: field[0]
    )
    for encoding in reversed(
        re.findall(rb"[\w-]+", b",".join(value for _, value in encoding_fields))
    ):
        if encoding == b"chunked":
            body = _decode_chunked(body)
        elif encoding in (b"gzip", b"x-gzip", b"deflate"):
            if (body := _inflate(body, max_bytes)) is None:
                return None
        elif encoding not in (b"identity", b"none"):
            return None
    charset_match = _HEADER_CHARSET.search(header) or _META_CHARSET.search(
        body, 0, _META_SCAN_BYTES
    )
    try:
        return body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Unchunked input is returned as is, since some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        chunks.append(body[size_match.end() : size_match.end() + size])
        offset = size_match.end() + size + len(b"\r\n")
    return b"".join(chunks) if chunks or size_match else body


def _inflate(body: bytes, max_bytes: int) -> bytes | None:
    for wbits in (_WRAPPED, _BARE):
        try:
            inflated = zlib.decompressobj(wbits).decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        return inflated if len(inflated) <= max_bytes else None
    return None
