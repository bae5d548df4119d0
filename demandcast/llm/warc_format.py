"""Read and write individual WARC records (ISO 28500)."""

import gzip
import io
import math
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

MAX_HEADER_LINE = 2**24
RECORD_END = b"\r\n\r\n"
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
CHUNK_HEADER_PATTERN = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)[^\r\n]*\r\n")

# Gzip member header with the "sl" (skip lengths) extra field, which stores the compressed and uncompressed sizes.
SIZED_MEMBER_STRUCT = struct.Struct("<4s6x6sII")
MEMBER_START = b"\x1f\x8b\x08\x04"
SKIP_FIELD = b"\x0c\x00sl\x08\x00"
PLAIN_GZIP_HEADER_BYTES = 10
GZIP_WBITS = zlib.MAX_WBITS | 16
TYPICAL_HEADER_BYTES = 1024

# A record's headers and a function that lazily reads its block.
Record = tuple[dict[str, str], Callable[[], bytes]]


class MalformedArchiveError(ValueError):
    """Raised when a file is not a sequence of complete WARC records."""


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers set to None. Reject line breaks in headers to prevent header injection."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    if invalid_lines := [line for line in lines if "\r" in line or "\n" in line]:
        raise ValueError(
            f"a header must not hold a line break: {invalid_lines[0][:80]!r}"
        )
    return b"".join(["\r\n".join(lines).encode(), block, RECORD_END])


def gzip_member(record: bytes, level: int = 3) -> bytes:
    """Compress a record into a gzip member with skip lengths, so that readers can skip it without decompressing."""
    body = zlib.compress(record, level, GZIP_WBITS)[PLAIN_GZIP_HEADER_BYTES:]
    return (
        SIZED_MEMBER_STRUCT.pack(
            MEMBER_START, SKIP_FIELD, SIZED_MEMBER_STRUCT.size + len(body), len(record)
        )
        + body
    )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next blank line, keyed by lowercase name. Indented lines continue the previous field."""
    fields, name = {}, None
    while (
        line := stream.readline(MAX_HEADER_LINE).decode(errors="replace").rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, position = [], 0
    while chunk_header := CHUNK_HEADER_PATTERN.match(body, position):
        position = min(chunk_header.end() + int(chunk_header[1], 16), len(body))
        chunks.append(body[chunk_header.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def payload_of(headers: Mapping[str, str], block: bytes) -> bytes:
    """Extract an HTTP block's body, decoding chunked, gzip and deflate encodings. Return other blocks unchanged.

    Some crawlers store a decoded body with its original HTTP headers, so it is returned as is if decompression fails.
    """
    if not headers.get("content-type", "").startswith("application/http"):
        return block
    raw_headers, body = [*HEADER_END_PATTERN.split(block, maxsplit=1), b""][:2]
    http_headers = _read_header_fields(io.BytesIO(raw_headers))
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    if http_headers.get("content-encoding", "").lower() in ("gzip", "deflate"):
        try:
            return zlib.decompress(body, zlib.MAX_WBITS | 32)
        except zlib.error:
            return body
    return body


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield each record's headers and a function that reads its block. Unread blocks are skipped."""
    while line := stream.readline(MAX_HEADER_LINE):
        if line.isspace():
            continue
        headers = _read_header_fields(stream) if line.startswith(b"WARC/") else {}
        if not headers.get("content-length", "").isdecimal():
            raise MalformedArchiveError(
                f"expected a WARC record with a Content-Length at {line[:40]!r}"
            )
        length = int(headers["content-length"])
        block_end = stream.tell() + length
        yield headers, lambda size=length: stream.read(size)
        stream.seek(block_end)
        if stream.read(2) != b"\r\n":
            raise MalformedArchiveError(
                f"record {headers.get('warc-record-id')} does not end where its length says"
            )


def _read_sized_record(stream: BinaryIO) -> Record | None:
    """Read the next gzip member, decompressing its block lazily. Return None unless its skip lengths fit one record."""
    gzip_header = stream.read(SIZED_MEMBER_STRUCT.size)
    magic, extra_field, member_size, record_size = SIZED_MEMBER_STRUCT.unpack(
        gzip_header.ljust(SIZED_MEMBER_STRUCT.size, b"\0")
    )
    if (magic, extra_field) != (MEMBER_START, SKIP_FIELD) or member_size <= len(
        gzip_header
    ):
        return None
    member = gzip_header + stream.read(member_size - len(gzip_header))
    inflater = zlib.decompressobj(GZIP_WBITS)
    prefix = inflater.decompress(member, TYPICAL_HEADER_BYTES)
    while not (header_end := HEADER_END_PATTERN.search(prefix)) and (
        chunk := inflater.decompress(inflater.unconsumed_tail, len(prefix))
    ):
        prefix += chunk
    if not header_end or not prefix.startswith(b"WARC/") or len(member) < member_size:
        return None
    headers, _ = next(read_records(io.BytesIO(prefix)))
    length = int(headers["content-length"])
    if header_end.end() + length + len(RECORD_END) != record_size:
        return None

    def read_block() -> bytes:
        remainder = prefix[header_end.end() :] + inflater.decompress(
            inflater.unconsumed_tail
        )
        if not inflater.eof or inflater.unused_data or remainder[length:] != RECORD_END:
            raise MalformedArchiveError(
                f"record {headers.get('warc-record-id')} does not end where its member says"
            )
        return remainder[:length]

    return headers, read_block


def read_compressed_records(
    stream: BinaryIO, stop: float = math.inf
) -> Iterator[Record]:
    """Yield the records of a gzip file. For members with skip lengths, blocks are decompressed only on demand.

    These members are read up to byte offset ``stop``. From the first member without valid skip lengths, the rest of
    the file is decompressed as one stream, since there is no other way to find record boundaries.
    """
    position = stream.tell()
    while position < stop and (record := _read_sized_record(stream)):
        position = stream.tell()
        yield record
    if position < stop:
        stream.seek(position)
        yield from read_records(gzip.GzipFile(fileobj=stream))
