"""Serialize and parse WARC records (ISO 28500), with recovery from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import takewhile
from typing import NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

# Mandatory WARC header fields, in lowercase.
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_GZIP_FRAMING = 31
_INFLATE_STEP = 1 << 14
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_POSSIBLE_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(rb"([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
_HEADER_FOLD = re.compile(rb"\r\n[ \t]+")


class Record(NamedTuple):
    """A validated record. ``start`` and ``end`` give its byte range, or that of its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers removed if it is an HTTP message."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


class Gap(NamedTuple):
    """A byte range that could not be parsed as a valid record, with its first validation error."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """A validation failure. ``readable`` holds any bytes decompressed from a truncated member."""

    def __init__(self, reason: str, readable: bytes = b""):
        super().__init__(reason)
        self.readable = readable


def gzip_member(data: bytes, level: int) -> bytes:
    """Compress data into a single gzip member with deterministic output."""
    return zlib.compress(data, level, _GZIP_FRAMING)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest and omitting fields set to None."""
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, BLANK_LINE])


def recover_records(data: bytes, members: bool = True) -> Iterator[Record | Gap]:
    """Yield all valid records in a plain or gzipped archive, and the gaps between them.

    After a validation failure, the scan resumes at the next gzip header or version line that starts
    a valid record. Every byte is covered by a record or a gap. Corruption inside a member that
    decompresses successfully is reported as a gap spanning that member, in addition to its valid
    records. A truncated member (e.g. from an interrupted download) is also reported as a gap, in
    addition to the records before the truncation point.
    """
    position, gap = 0, None
    recovered_ids: set[str] = set()
    while position < len(data):
        try:
            if members and data.startswith(GZIP_MAGIC, position):
                content, end = _inflate(data, position)
                member_items = recover_records(content, members=False)
                items = (
                    item._replace(start=position, end=end) for item in member_items
                )
            else:
                record = _parse_record(data, position)
                # Avoid emitting duplicates when rescanning a member stored without compression.
                if record.fields["warc-record-id"] in recovered_ids:
                    raise _CorruptRecordError("truncated gzip member")
                items, end = [record], record.end
        except _CorruptRecordError as error:
            for record in _leading_records(error.readable):
                recovered_ids.add(record.fields["warc-record-id"])
                yield record._replace(start=position, end=len(data))
            gap = gap or Gap(position, len(data), str(error))
            candidate = _POSSIBLE_START.search(data, position + 1)
            position = candidate.start() if candidate else len(data)
            continue
        if gap:
            yield gap._replace(end=position)
        yield from items
        position, gap = end, None
    if gap:
        yield gap


def _leading_records(content: bytes) -> Iterator[Record]:
    return takewhile(
        lambda item: isinstance(item, Record), recover_records(content, members=False)
    )


def _inflate(data: bytes, start: int) -> tuple[bytes, int]:
    """Decompress and CRC-check the member at ``start``, returning its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_FRAMING)
    parts = []
    position = start
    while not decompressor.eof:
        chunk = data[position : position + _INFLATE_STEP]
        if not chunk:
            raise _CorruptRecordError("truncated gzip member", b"".join(parts))
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        position += len(chunk)
    return b"".join(parts), position - len(decompressor.unused_data)


def _parse_record(data: bytes, start: int) -> Record:
    version = _VERSION_LINE.match(data, start)
    if not version:
        raise _CorruptRecordError("no version line")
    fields, position = {}, version.end()
    while field := _FIELD.match(data, position):
        name, value = field[1].decode().lower(), field[2]
        # A duplicate required field indicates a truncated header running into the next record's.
        if name in fields and name in REQUIRED_FIELDS:
            raise _CorruptRecordError("malformed header")
        value = _HEADER_FOLD.sub(b" ", value) if b"\n" in value else value
        fields[name], position = value.strip().decode(errors="replace"), field.end()
    if not data.startswith(b"\r\n", position) or not all(
        map(fields.get, REQUIRED_FIELDS)
    ):
        raise _CorruptRecordError("malformed header")

    length = fields["content-length"]
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        raise _CorruptRecordError("malformed header")
    end = position + 2 + int(length)
    if not data.startswith(BLANK_LINE, end):
        raise _CorruptRecordError("wrong content length")
    block = data[position + 2 : end]
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    return Record(start, end + len(BLANK_LINE), fields, block)


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Check the block against a Base32 or hex digest. Return True for unknown algorithms."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return expected.rstrip("=") in (base32_digest, digest.hex())
