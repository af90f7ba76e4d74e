"""Serialize and parse WARC records (ISO 28500), either uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
# Matches the version line, header fields and continuation lines, then a blank line or the end of a truncated buffer.
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.\d\r\n((?:(?:[ \t]|[^\r\n:]++:)[^\r\n]*+\r\n){0,999}+)(?:(\r\n)|[^\n]*+\Z)"
)
_CHUNK_BYTES = 2**13


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record: header fields keyed by lowercase name, payload without HTTP headers, and exclusive end offset."""

    fields: dict[str, str]
    payload: bytes
    end: int


def format_record(
    fields: dict[str, object], content_block: bytes, compress: bool
) -> bytes:
    """Serialize a WARC record, omitting fields set to None and percent-encoding line breaks in values."""
    fields = fields | {"Content-Length": len(content_block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines),
        ]
    )
    record = b"".join([header.encode(), _BLANK_LINE, content_block, _BLANK_LINE])
    return zlib.compress(record, level=1, wbits=_GZIP_WBITS) if compress else record


class WarcSplit:
    """A buffered byte range of an archive. A record belongs to the split it starts in, even if it ends beyond it."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file, self._size = file, file.size()
        self._start, self._length = start, end - start
        self._bytes = file.read_at(self._length + _CHUNK_BYTES, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of candidate records. Payload content can produce false positives."""
        for magic in (_PLAIN_MAGIC, _GZIP_MAGIC):
            pos = -1
            while 0 <= (pos := self._bytes.find(magic, pos + 1)) < self._length:
                if record := self.record(self._start + pos, with_payload=False):
                    yield self._start + pos, record.end

    def record(self, offset: int, with_payload: bool = True) -> WarcRecord | None:
        """Parse the record at ``offset``, or return None if no complete record starts there."""
        if self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
            return self._compressed_record(offset, with_payload)
        header = self._header(offset)
        if not header:
            return None
        lines = (
            line.partition(":")
            for line in header[1].decode(errors="replace").split("\r\n")
        )
        fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            return None
        start = offset + header.end()
        length = int(fields["content-length"])
        if self._read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        payload = self._read(start, length) if with_payload else b""
        if fields.get("content-type", "").startswith("application/http"):
            payload = payload.partition(_BLANK_LINE)[2]
        return WarcRecord(fields, payload, start + length + len(_BLANK_LINE))

    def _header(self, offset: int, n_bytes: int = _CHUNK_BYTES) -> re.Match | None:
        header = _HEADER_PATTERN.match(self._read(offset, n_bytes))
        if header and not header[2]:
            return (
                self._header(offset, 4 * n_bytes)
                if offset + n_bytes < self._size
                else None
            )
        return header

    def _compressed_record(self, offset: int, with_payload: bool) -> WarcRecord | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        member = bytearray()
        while not decompressor.eof:
            chunk = self._read(offset, _CHUNK_BYTES)
            try:
                member += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _PLAIN_MAGIC.startswith(member[: len(_PLAIN_MAGIC)]):
                return None
            offset += len(chunk)
        record = WarcSplit(pa.BufferReader(member), 0, 0).record(0, with_payload)
        if not record or record.end != len(member):
            return None
        return WarcRecord(
            record.fields, record.payload, offset - len(decompressor.unused_data)
        )

    def _read(self, offset: int, n_bytes: int) -> bytes:
        pos = offset - self._start
        if pos + n_bytes <= len(self._bytes):
            return self._bytes[pos : pos + n_bytes]
        return (
            self._file.read_at(min(n_bytes, self._size - offset), offset)
            if offset < self._size
            else b""
        )
