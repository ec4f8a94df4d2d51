"""Split a WARC file into records, tolerating incorrect Content-Length headers.

A declared length is accepted only if it is followed by the next record or the end of the file.
Otherwise the record ends where the next one begins, so a wrong length does not affect other
records. The exception is a wrong length that ends exactly where a later record does, which is
indistinguishable from a nested archive.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from io import BufferedIOBase, BufferedReader

from volkeeper.llm.runtime import resolve_filesystem

# Larger records are buffered only after a second reader has validated their declared length.
TRUSTED_BYTES = 32 << 20

_READ_BYTES = 1 << 20
_PEEK_BYTES = 64
_CONTENT_LENGTH = re.compile(
    rb"^content-length:\s*([0-9]{1,40})", re.IGNORECASE | re.MULTILINE
)
_NOT_BLANK = re.compile(rb"\S")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_NEXT_RECORD = re.compile(rb"(?:\r?\n){1,2}WARC/[01]\.[0-9]{1,2}\r?\n[A-Za-z-]{1,40}:")
_RECORD_TERMINATOR = re.compile(rb"(?:\r\n\r\n|\n\n)[\r\n]*WARC/|[\r\n]*\Z")


class _StreamBuffer:
    """A lazily filled buffer of a stream's bytes, starting at ``offset``."""

    def __init__(self, stream: BufferedIOBase):
        self._stream = stream
        self.data = bytearray()
        self.offset = 0

    def search(self, pattern: re.Pattern[bytes], start: int = 0) -> tuple[int, int]:
        """Return the span of the first match of a short pattern, or an empty span at EOF."""
        while not (match := pattern.search(self.data, start)):
            start = max(start, len(self.data) - _PEEK_BYTES)
            if not self._read_on():
                return len(self.data), len(self.data)
        return match.span()

    def reach(self, size: int) -> None:
        """Fill the buffer until it holds ``size`` bytes or the stream ends."""
        while len(self.data) < size and self._read_on():
            pass

    def take(self, size: int) -> bytes:
        """Consume and return up to ``size`` bytes from the front of the buffer."""
        self.reach(size)
        consumed = bytes(self.data[:size])
        del self.data[:size]
        self.offset += len(consumed)
        return consumed

    def ends_record(self, position: int) -> bool:
        self.reach(position + _PEEK_BYTES)
        lookahead = self.data[position : position + _PEEK_BYTES]
        return position <= len(self.data) and bool(_RECORD_TERMINATOR.match(lookahead))

    def _read_on(self) -> bool:
        chunk = b""
        with suppress(EOFError):
            chunk = self._stream.read1(_READ_BYTES)
        self.data += chunk
        return bool(chunk)


def iter_records(name: str) -> Iterator[bytes]:
    """Yield the records of the file at the full path ``name``, decompressing ``.gz`` files."""
    with _open_stream(name) as buffer:
        while True:
            buffer.take(buffer.search(_NOT_BLANK)[0])
            if not buffer.data:
                return
            header_end, block_start = buffer.search(_BLANK_LINE)
            length_match = _CONTENT_LENGTH.search(buffer.data, 0, header_end)
            end = block_start + (int(length_match[1]) if length_match else 0)
            if end <= TRUSTED_BYTES:
                is_length_valid = buffer.ends_record(end)
            else:
                is_length_valid = _is_record_end_at_offset(name, buffer.offset + end)
            yield buffer.take(
                end if is_length_valid else buffer.search(_NEXT_RECORD, header_end)[0]
            )


def _is_record_end_at_offset(name: str, offset: int) -> bool:
    with _open_stream(name) as buffer:
        while skip_bytes := min(offset - buffer.offset, _READ_BYTES):
            if not buffer.take(skip_bytes):
                return False
        return buffer.ends_record(0)


@contextmanager
def _open_stream(name: str) -> Iterator[_StreamBuffer]:
    filesystem, path = resolve_filesystem(name)
    with filesystem.open_input_stream(path, compression=None) as raw:
        try:
            yield _StreamBuffer(
                gzip.open(raw) if name.endswith(".gz") else BufferedReader(raw)
            )
        except (gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{name} is damaged: {error}") from error
