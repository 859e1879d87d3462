"""WARC record framing: serialize records, and iterate over a file while reading content blocks only on demand."""

import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from io import SEEK_CUR, BufferedReader
from math import inf
from urllib.parse import quote

# Gzip header with the "sl" extra field, where crawlers store a member's compressed and uncompressed sizes.
_GZIP_HEADER_FORMAT = "<4s6x6sII"
_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_WITH_EXTRA, _SIZES_FIELD = b"\x1f\x8b\x08\x04", b"\x0c\x00sl\x08\x00"
_RECORD_END = b"\r\n\r\n"
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_MAX_LINE_BYTES = 1 << 24
_GZIP_MAGIC_PATTERN = re.compile(_WITH_EXTRA[:3])
_SCAN_CHUNK_BYTES = 1 << 18
# Maximum number of bytes that DEFLATE stores verbatim before it inserts another block header.
_MAX_STORED_BLOCK_BYTES = 0xFFFF


def serialize_record(fields: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a WARC record, percent-encoding control characters in its fields to prevent header injection."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields),
        f"Content-Length: {len(block)}",
    ]
    header = "\r\n".join(
        _CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), line) for line in lines
    )
    return b"".join([header.encode(), _RECORD_END, block, _RECORD_END])


def compress_gzip_member(record: bytes, level: int) -> bytes:
    body = zlib.compress(record, level, wbits=-15)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    member_size = _HEADER_BYTES + len(body) + len(trailer)
    return (
        struct.pack(
            _GZIP_HEADER_FORMAT, _WITH_EXTRA, _SIZES_FIELD, member_size, len(record)
        )
        + body
        + trailer
    )


def iter_records(
    file: BufferedReader, start: int = 0, end: float = inf
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's header fields, keyed by lowercase name, and a function that reads its block.

    Unread blocks are skipped. Both ends of the byte range are advanced to the next gzip member that starts a record,
    so adjacent ranges yield each record exactly once. For an uncompressed or single-member gzip file, all records
    belong to the range that starts at 0.
    """
    is_gzipped = file.peek(2)[:2] == _WITH_EXTRA[:2]
    if (
        is_gzipped
        and (first_offset := _find_next_record_offset(file, start, end)) < end
    ):
        stream = _GzipMemberReader(
            file, first_offset, _find_next_record_offset(file, end, inf)
        )
    elif not is_gzipped and start == 0:
        stream = _Plain(file)
    else:
        return
    unread_bytes = 0

    def read_block() -> bytes:
        nonlocal unread_bytes
        block, expected_bytes, unread_bytes = stream.read(unread_bytes), unread_bytes, 0
        if len(block) < expected_bytes:
            raise ValueError("the last record is cut short")
        return block

    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        fields = _read_fields(stream)
        if not fields.get("content-length", "").isdigit():
            raise ValueError("a record has no Content-Length")
        unread_bytes = int(fields["content-length"])
        yield fields, read_block
        stream.skip(unread_bytes)


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head and body, decoding chunked transfer encoding if present."""
    head, body = [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""][:2]
    if re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        chunks = []
        offset = 0
        size_pattern = re.compile(rb"\s*([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
        while (match := size_pattern.match(body, offset)) and (
            size := int(match[1], 16)
        ):
            offset = match.end() + size
            chunks.append(body[match.end() : offset])
        # Some crawlers dechunk the body but keep the Transfer-Encoding header.
        body = b"".join(chunks) if chunks or match else body
    return head.decode(errors="replace"), body


def _read_fields(stream: "_Plain | _Inflated") -> dict[str, str]:
    """Parse header fields, joining folded lines with a space and the values of a repeated field with a comma."""
    fields, name = {}, None
    while (line := stream.readline()).strip():
        if line[:1] in b" \t" and name:
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            name, _, value = (
                part.strip().decode(errors="replace") for part in line.partition(b":")
            )
            name = name.lower()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _find_next_record_offset(file: BufferedReader, start: float, end: float) -> float:
    """Return the offset of the first gzip member at or after ``start`` that begins a record.

    If there is none before ``end``, the result is at least ``end``.
    """
    if start == 0:
        return 0
    while start < end:
        file.seek(start)
        data = file.read(_SCAN_CHUNK_BYTES + len(_GZIP_MAGIC_PATTERN.pattern) - 1)
        for match in _GZIP_MAGIC_PATTERN.finditer(data):
            if _is_record_start(file, start + match.start()):
                return start + match.start()
        if len(data) <= _SCAN_CHUNK_BYTES:
            break
        start += _SCAN_CHUNK_BYTES
    return inf


def _is_record_start(file: BufferedReader, offset: int) -> bool:
    """Check whether a gzip member at ``offset`` begins a record.

    A payload may itself be a gzipped archive, but its nested members cannot stay intact beyond one stored block.
    """
    stream = _GzipMemberReader(file, offset, offset + _MAX_STORED_BLOCK_BYTES + 1)
    try:
        if stream.read(5) != b"WARC/":
            return False
        while stream.read(_SCAN_CHUNK_BYTES):
            pass
    except (ValueError, zlib.error):
        return False
    return True


class _Plain:
    def __init__(self, file: BufferedReader):
        self._file, self.read = file, file.read

    def readline(self) -> bytes:
        return self._file.readline(_MAX_LINE_BYTES)

    def skip(self, size: int) -> None:
        if size:
            self._file.seek(size - 1, SEEK_CUR)
            if not self._file.read(1):
                raise ValueError("the last record is cut short")


class _GzipMemberReader:
    """Reader that lazily decompresses the gzip members starting in the byte range ``[start, end)``."""

    def __init__(self, file: BufferedReader, start: int, end: float):
        file.seek(start)
        self._file = file
        self._end = end
        self._ready = bytearray()
        self._inflater = None
        self._member_end = 0
        self._member_left = -1

    def readline(self) -> bytes:
        scanned_bytes = 0
        while (newline_index := self._ready.find(b"\n", scanned_bytes)) < 0:
            scanned_bytes = len(self._ready)
            if scanned_bytes > _MAX_LINE_BYTES or not self._inflate(512):
                return self.read(scanned_bytes)
        return self.read(newline_index + 1)

    def read(self, size: int) -> bytes:
        while len(self._ready) < size and self._inflate(size - len(self._ready)):
            pass
        data = bytes(self._ready[:size])
        del self._ready[:size]
        return data

    def skip(self, size: int) -> None:
        """Seek past the member if its header shows it ends with the record. Otherwise decompress and discard."""
        if (
            size
            and self._member_left > 0
            and len(self._ready) + self._member_left == size + len(_RECORD_END)
        ):
            _Plain(self._file).skip(self._member_end - self._file.tell())
            self._ready.clear()
            self._inflater, self._member_left = None, -1
            return
        while size:
            if not (discarded := len(self.read(min(size, 1 << 20)))):
                raise ValueError("the last record is cut short")
            size -= discarded

    def _inflate(self, max_bytes: int) -> bool:
        """Decompress up to ``max_bytes`` more bytes into the buffer. Return False after the last member."""
        if self._inflater is None:
            start = self._file.tell()
            data = self._file.read(_HEADER_BYTES)
            if not data or start >= self._end:
                return False
            flags, extra, compressed_size, raw_size = struct.unpack(
                _GZIP_HEADER_FORMAT, data.ljust(_HEADER_BYTES)
            )
            self._member_left = (
                raw_size if (flags, extra) == (_WITH_EXTRA, _SIZES_FIELD) else -1
            )
            self._inflater, self._member_end = (
                zlib.decompressobj(wbits=31),
                start + compressed_size,
            )
        elif not (
            data := self._inflater.unconsumed_tail
            or self._file.read(min(max(max_bytes, 4096), 1 << 20))
        ):
            raise ValueError("the last record is cut short")
        inflated = self._inflater.decompress(data, max_bytes)
        self._ready += inflated
        self._member_left -= len(inflated)
        if self._inflater.eof:
            self._file.seek(-len(self._inflater.unused_data), SEEK_CUR)
            self._inflater = None
        return True
