"""Helpers for ``warc`` that encode and parse single WARC records (ISO 28500), uncompressed or as gzip members."""

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_TRAILER = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)\r\n", re.ASCII)
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_CHUNK_BYTES = 8 << 10


class Record(NamedTuple):
    """A parsed WARC record: header fields with lowercase names, content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


def encode(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding control characters in field values."""
    lines = [
        f"{name}: {_CONTROL.sub(lambda match: f'%{ord(match[0]):02X}', str(value))}"
        for name, value in fields.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _TRAILER, block, _TRAILER])
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WINDOW) if compress else record


class _GzipMemberReader(io.RawIOBase):
    """Streaming reader that decompresses the single gzip member starting at the stream's current position."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not (content or self.inflater.eof):
            if not (
                compressed := self.inflater.unconsumed_tail
                or self.stream.read(_CHUNK_BYTES)
            ):
                raise zlib.error("the file ends within a member")
            content = self.inflater.decompress(compressed, len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def end(self) -> int:
        return self.stream.tell() - len(self.inflater.unused_data)


def _read_fields(stream: BinaryIO) -> dict[str, str] | None:
    if not _VERSION.fullmatch(stream.readline(16)):
        return None
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if match := _FIELD.fullmatch(line):
            name = match[1].lower()
            fields[name] = match[2].strip(" \t")
        elif name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        else:
            return None
    length = fields.get("content-length", "")
    return fields if length.isdecimal() and len(length) < 19 else None


def _read_block(stream: BinaryIO, length: int, keep: bool) -> bytes | None:
    """Read a content block, or return ``None`` if it is truncated or not followed by the record trailer.

    Reads in chunks because the declared length may be wrong. If ``keep`` is false, the content is discarded.
    """
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 20))):
        length -= len(chunk)
        chunks += [chunk] if keep else []
    return b"".join(chunks) if stream.read(len(_TRAILER)) == _TRAILER else None


def read_record(
    stream: BinaryIO, offset: int, file_size: int, with_block: bool = True
) -> Record | None:
    """Parse the record at ``offset``, or return ``None`` if malformed. A gzip member must hold exactly one record."""
    stream.seek(offset)
    if stream.peek(1)[:1] == GZIP_MAGIC[:1]:
        reader = io.BufferedReader(member := _GzipMemberReader(stream))
        try:
            fields = _read_fields(reader)
            block = fields and _read_block(
                reader, int(fields["content-length"]), with_block
            )
            return (
                None
                if block is None or reader.read(1)
                else Record(fields, block, member.end())
            )
        except zlib.error:
            return None

    if (fields := _read_fields(stream)) is None:
        return None
    length = int(fields["content-length"])
    if (block_end := stream.tell() + length) > file_size:
        return None
    block = stream.read(length) if with_block else b""
    stream.seek(block_end)
    return (
        Record(fields, block, block_end + len(_TRAILER))
        if stream.read(len(_TRAILER)) == _TRAILER
        else None
    )


def split_http(record: Record) -> tuple[str | None, bytes]:
    """Split a record's block into HTTP header and payload. A non-HTTP block is treated entirely as payload."""
    if not record.fields.get("content-type", "").startswith("application/http"):
        return None, record.block
    header, _, payload = record.block.partition(_TRAILER)
    return header.decode("latin-1"), payload
