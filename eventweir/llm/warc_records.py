"""Parse and serialize individual WARC (ISO 28500) records, either uncompressed or as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

# Magic bytes for a record and a gzip member, and the terminator for both headers and records.
RECORD_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
# WARC profile for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_VERSION = re.compile(rb"WARC/1\.[0-9]\r\n")
_FIELD = re.compile(rb"([!#-'*+.0-9A-Z^-z|~-]+):(.*)\r\n|([ \t].*)\r\n")
_LENGTH = re.compile("[0-9]{1,18}")
_SHA1 = re.compile("sha1:[A-Z2-7]{32}")
_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 13
_MAX_LINE_BYTES = 1 << 26


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record, with ``headers`` keyed by lowercase name and a content ``block``."""

    headers: Mapping[str, str]
    block: bytes

    def head_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP header, if any, and its payload.

        A response payload must match its declared SHA-1 digest, unless it is truncated or chunked.
        """
        is_http = self.headers.get("content-type", "").startswith("application/http")
        head, _, payload = (
            self.block.partition(BLANK_LINE) if is_http else (b"", b"", self.block)
        )
        expected_digest = self.headers.get("warc-payload-digest", "")
        is_verifiable = (
            "warc-truncated" not in self.headers and b"chunked" not in head.lower()
        )
        if (
            self.headers.get("warc-type") == "response"
            and is_verifiable
            and _SHA1.fullmatch(expected_digest)
        ):
            if expected_digest != payload_digest(payload):
                raise InvalidRecordError("the payload does not match its digest")
        return head, payload


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize(
    headers: Mapping[str, object], block: bytes, gzip_level: int | None = None
) -> bytes:
    """Serialize a record, omitting headers set to None. Compress it as a gzip member if ``gzip_level`` is given."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )
    if gzip_level is None:
        return record
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def successor(file: BinaryIO, offset: int, size: int, compressed: bool) -> int:
    """Skip the record at ``offset`` without retaining its block, and return the next record's offset.

    ``size`` is the file size in bytes.
    """
    file.seek(offset)
    if compressed:
        for _ in _inflate(file):
            pass
        return file.tell()
    length = int(_read_headers(file)["content-length"])
    file.seek(min(file.tell() + length, size))
    _read_terminator(file)
    return file.tell()


def read_record(file: BinaryIO, offset: int, compressed: bool) -> Record:
    file.seek(offset)
    stream = io.BytesIO(b"".join(_inflate(file))) if compressed else file
    headers = _read_headers(stream)
    block = stream.read(int(headers["content-length"]))
    _read_terminator(stream)
    if compressed and stream.read(1):
        raise InvalidRecordError("a gzip member holds more than one record")
    return Record(headers, block)


def _read_headers(file: BinaryIO) -> dict[str, str]:
    if not _VERSION.fullmatch(file.readline(16)):
        raise InvalidRecordError("the version line is missing")
    headers, name = {"": ""}, ""
    while (line := file.readline(_MAX_LINE_BYTES)) != b"\r\n":
        if not (field := _FIELD.fullmatch(line)):
            raise InvalidRecordError("a header line is malformed")
        if field[1]:
            name = field[1].decode().lower()
            headers[name] = field[2].strip().decode(errors="replace")
        else:
            headers[name] += " " + field[3].strip().decode(errors="replace")
    if headers.pop("") or not _LENGTH.fullmatch(headers.get("content-length", "")):
        raise InvalidRecordError("the header gives no length")
    return headers


def _read_terminator(file: BinaryIO) -> None:
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise InvalidRecordError("the record does not end where its length says")


def _inflate(file: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of one gzip member, leaving the file positioned at the end of the member."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (chunk := file.read(_CHUNK_BYTES)):
            raise InvalidRecordError("a gzip member is cut short")
        try:
            yield decompressor.decompress(chunk)
        except zlib.error as error:
            raise InvalidRecordError(str(error)) from error
    file.seek(file.tell() - len(decompressor.unused_data))
