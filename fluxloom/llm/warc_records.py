"""Serialize WARC 1.1 records as gzip members and locate records from any file offset."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_BUFFER_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
# Maximum number of bytes DEFLATE stores uncompressed before inserting another block header.
_MAX_STORED_BLOCK_BYTES = 65_535


class WarcRecord(NamedTuple):
    """A record spanning the bytes from ``offset`` to ``end``. Header names are lowercase.

    A corrupt byte range is represented as a record with no headers.
    """

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as written after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def pack_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Pack a record as one gzip member, omitting null headers and escaping control characters."""
    lines = [
        f"{name}: {_CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in headers.items()
        if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


class ArchiveFile:
    """A compressed archive that tasks can read in parallel, each from its own byte range."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, self._size = stream, stream.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in a split. Splits covering a file yield each record once.

        Both ends advance to the next verified record boundary, so adjacent splits agree on their
        boundary even where the file is corrupt.
        """
        offset = self._next_certain_start(start)
        end = self._next_certain_start(end)
        while offset < end:
            record = self._decode(offset)
            if record is None:
                next_offset = next(
                    filter(self._decode, self._candidates(offset + 1, end)), end
                )
                record = WarcRecord(offset, next_offset, {}, b"")
            yield record
            offset = record.end

    def _next_certain_start(self, offset: int) -> int:
        if offset == 0:
            return 0
        return next(
            filter(self._is_certain, self._candidates(offset, self._size)), self._size
        )

    def _is_certain(self, offset: int) -> bool:
        """Check that valid records run from ``offset`` past the stored block size limit, or to EOF.

        One valid member does not prove a record boundary: a payload may itself be an archive, and
        DEFLATE stores already compressed bytes verbatim.
        """
        min_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < min_end and (record := self._decode(offset)):
            offset = record.end
        return offset >= min_end

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        """Yield the offsets in a byte range that match the gzip magic bytes."""
        for base in range(start, end, _INFLATE_BYTES):
            chunk = self._read(
                base, min(_INFLATE_BYTES, end - base) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                base + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
            )

    def _decode(self, offset: int) -> WarcRecord | None:
        """Decode the record at ``offset``.

        Return None if the gzip member is truncated or has an invalid checksum, header or length.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        end = offset
        while not decompressor.eof:
            if not (chunk := self._read(end, _INFLATE_BYTES)):
                return None
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                return None
            end += len(chunk) - len(decompressor.unused_data)

        header_bytes, _, body = b"".join(parts).partition(_BLANK_LINE)
        version, *lines = header_bytes.decode(errors="replace").split("\r\n")
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = headers.get("content-length", "")
        if not (
            version.startswith("WARC/")
            and length.isdecimal()
            and int(length) <= len(body)
        ):
            return None
        return WarcRecord(offset, end, headers, body[: int(length)])

    def _read(self, offset: int, n_bytes: int) -> bytes:
        start = offset - self._buffer_start
        read_end = min(offset + n_bytes, self._size)
        if start < 0 or read_end > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._stream.read_at(_BUFFER_BYTES, offset),
                offset,
            )
            start = 0
        return self._buffer[start : start + n_bytes]
