"""WARC format (ISO 28500): serialize records and recover the valid ones from a possibly corrupt file."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
_GZIP_MEMBER = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START = re.compile(b"|".join(map(re.escape, (_GZIP_MEMBER, *_VERSION_LINES))))
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_NAMELESS_LINE = re.compile(rb"\r\n[^ \t:\r][^:\r]*\r\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES, _STEP_BYTES = 1 << 20, 1 << 14


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record."""


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP head and payload. The head is empty if the block is not an HTTP message."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b"", self.block
        http_head, _, payload = self.block.partition(BLANK_LINE)
        return http_head, payload


@dataclass(frozen=True)
class ArchiveSegment:
    """A byte range of an archive, with either a valid record or the first validation error found there."""

    offset: int
    length: int
    record: Record | None = None
    fault: str | None = None


def labelled_sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding the block digest and content length to its header."""
    header_fields = {
        **fields,
        "WARC-Block-Digest": labelled_sha1(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in header_fields.items())
    return b"".join(
        [_VERSION_LINES[-1], header.encode(), BLANK_LINE, block, BLANK_LINE]
    )


def recover_records(
    file: BinaryIO, size: int, max_record_bytes: int
) -> Iterator[ArchiveSegment]:
    """Yield segments, in order, covering every byte of a file of uncompressed records, gzip members or both.

    After a validation error, scanning resumes at the next gzip header or version line. All bytes up to the next valid
    record form one corrupt segment. A gzip member's content is scanned in the same way, and all of its segments report
    the member's offset and length.
    """
    return _scan_segments(_BufferedSource(file, size), _read_at, max_record_bytes)


class _BufferedSource:
    """A file wrapper that supports byte slicing and buffers only the most recently read range."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self.size = file, size
        self._start, self._buffer = 0, b""

    def __getitem__(self, key: slice) -> bytes:
        start = min(key.start, self.size)
        stop = min(key.stop, self.size)
        if start < self._start or stop > self._start + len(self._buffer):
            self._file.seek(start)
            self._start, self._buffer = start, self._file.read(
                max(stop - start, _READ_BYTES)
            )
        return self._buffer[start - self._start : stop - self._start]

    def release(self, offset: int) -> None:
        """Signal that the bytes before ``offset`` are no longer needed."""

    def next_start(self, offset: int) -> int:
        for start in range(offset, self.size, _STEP_BYTES):
            self.release(start)
            if match := _RECORD_START.search(
                self[start : start + _STEP_BYTES + len(_VERSION_LINES[0])]
            ):
                return start + match.start()
        return self.size


class _GzipMemberBuffer(_BufferedSource):
    """A gzip member's content, decompressed lazily as it is sliced and buffered until released."""

    def __init__(self, pieces: Iterable[bytes], size: int):
        self._pieces, self.size = iter(pieces), size
        self._start, self._buffer = 0, bytearray()

    def __getitem__(self, key: slice) -> bytes:
        while self._start + len(self._buffer) < min(key.stop, self.size):
            self._buffer += next(self._pieces)
        return bytes(
            memoryview(self._buffer)[key.start - self._start : key.stop - self._start]
        )

    def release(self, offset: int) -> None:
        count = min(offset - self._start, len(self._buffer))
        del self._buffer[:count]
        self._start += count


def _scan_segments(
    source: _BufferedSource, read_segments: Callable, most_bytes: int
) -> Iterator[ArchiveSegment]:
    offset, pending_fault = 0, None
    while offset < source.size:
        source.release(offset)
        try:
            for segment in read_segments(source, offset, most_bytes):
                if pending_fault:
                    yield ArchiveSegment(
                        pending_fault[0],
                        offset - pending_fault[0],
                        fault=pending_fault[1],
                    )
                yield segment
                offset, pending_fault = segment.offset + segment.length, None
        except CorruptRecordError as error:
            pending_fault = pending_fault or (offset, str(error))
            offset = source.next_start(offset + 1)
    if pending_fault:
        yield ArchiveSegment(
            pending_fault[0], source.size - pending_fault[0], fault=pending_fault[1]
        )


def _read_at(
    source: _BufferedSource, offset: int, most_bytes: int
) -> Iterator[ArchiveSegment]:
    is_gzip = source[offset : offset + len(_GZIP_MEMBER)] == _GZIP_MEMBER
    return (_read_member if is_gzip else _read_plain)(source, offset, most_bytes)


def _read_plain(
    source: _BufferedSource, offset: int, most_bytes: int
) -> Iterator[ArchiveSegment]:
    record, end = _parse_record(source, offset, most_bytes)
    yield ArchiveSegment(offset, end - offset, record)


def _read_member(
    source: _BufferedSource, offset: int, most_bytes: int
) -> Iterator[ArchiveSegment]:
    """Yield the segments of the gzip member at ``offset``.

    A member's length and checksum are known only at its end, so one too large to buffer is decompressed again.
    """
    chunks, size, end, gzip_error = [], 0, offset, None
    try:
        for chunk, next_offset in _inflate(source, offset):
            size, end = size + len(chunk), next_offset
            if size <= _READ_BYTES:
                chunks.append(chunk)
    except CorruptRecordError as error:
        gzip_error = error

    def open_member() -> _GzipMemberBuffer:
        return _GzipMemberBuffer(
            (
                chunks
                if size <= _READ_BYTES
                else (chunk for chunk, _ in _inflate(source, offset))
            ),
            size,
        )

    if gzip_error:
        if (
            last_verified_offset := _find_last_verified_record(
                open_member(), most_bytes
            )
        ) is None:
            raise gzip_error
        end = _find_compressed_offset(source, offset, last_verified_offset)
    segments = _scan_segments(open_member(), _read_plain, most_bytes)
    first_segment = next(segments, ArchiveSegment(0, 0, fault="no version line"))
    if first_segment.fault and first_segment.length == size:
        raise CorruptRecordError(first_segment.fault)
    for segment in chain([first_segment], segments):
        if gzip_error and segment.record and not _has_digest(segment.record):
            yield ArchiveSegment(offset, end - offset, fault=str(gzip_error))
        else:
            yield ArchiveSegment(offset, end - offset, segment.record, segment.fault)
        if gzip_error and segment.offset == last_verified_offset:
            raise gzip_error


def _find_last_verified_record(
    content: _GzipMemberBuffer, most_bytes: int
) -> int | None:
    """Return the offset of the last digest-verified record in a corrupt gzip member, or None.

    The record's digest substitutes for the member's checksum. If the member contains only one record, that record is
    treated as corrupt.
    """
    last_offset = None
    for segment in _scan_segments(content, _read_plain, most_bytes):
        if segment.record and _has_digest(segment.record):
            if (
                segment.offset
                or content[segment.length : segment.length + len(_VERSION_LINES[0])]
                in _VERSION_LINES
            ):
                last_offset = segment.offset
    return last_offset


def _find_compressed_offset(source: _BufferedSource, offset: int, position: int) -> int:
    """Return the file offset reached when the member at ``offset`` is decompressed through byte ``position``."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    remaining = position + 1
    while remaining:
        compressed = source[offset : offset + _STEP_BYTES]
        remaining -= len(decompressor.decompress(compressed, remaining))
        offset += len(compressed) - len(decompressor.unconsumed_tail)
    return offset


def _inflate(source: _BufferedSource, offset: int) -> Iterator[tuple[bytes, int]]:
    """Yield a gzip member's decompressed chunks, each with the file offset reached.

    The read size is halved on error to recover everything before the corruption.
    """
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    read_size = _STEP_BYTES
    while not decompressor.eof:
        if not (compressed := source[offset : offset + read_size]):
            raise CorruptRecordError("truncated gzip member")
        snapshot = decompressor.copy()
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            if read_size == 1:
                raise CorruptRecordError("corrupt gzip member") from error
            decompressor, read_size = snapshot, read_size // 2
            continue
        offset += len(compressed) - len(decompressor.unused_data)
        yield chunk, offset


def _read_header(source: _BufferedSource, offset: int, most_bytes: int) -> bytes:
    """Read the header up to the blank line, doubling the read size until it is complete, invalid or too large."""
    read_size = _STEP_BYTES
    while True:
        header, terminator, _ = source[offset : offset + read_size].partition(
            BLANK_LINE
        )
        if not header.startswith(_VERSION_LINES):
            raise CorruptRecordError("no version line")
        if terminator:
            return header
        if len(header) < read_size or _NAMELESS_LINE.search(header):
            raise CorruptRecordError("malformed header")
        if read_size >= most_bytes:
            raise CorruptRecordError("record too large")
        read_size = min(2 * read_size, most_bytes)


def _parse_record(
    source: _BufferedSource, offset: int, most_bytes: int
) -> tuple[Record, int]:
    header = _read_header(source, offset, most_bytes)
    lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    pairs = [
        (name.lower(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]
    names = [name for name, _ in pairs]
    fields = dict(pairs)
    # A truncated header runs into the next record's header; the two must not be parsed as one.
    is_truncated = any(
        header.find(version + b"WARC-", 1) > 0 for version in _VERSION_LINES
    )
    if (
        is_truncated
        or len(pairs) < len(lines)
        or any(names.count(name) != 1 for name in _MANDATORY_FIELDS)
    ):
        raise CorruptRecordError("malformed header")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("malformed header")
    if (length := int(fields["content-length"])) > most_bytes:
        raise CorruptRecordError("record too large")

    start = offset + len(header) + len(BLANK_LINE)
    content = source[start : start + length + len(BLANK_LINE)]
    if content[length:] != BLANK_LINE:
        raise CorruptRecordError("wrong content length")
    record = Record(fields, content[:length])
    if not _digest_matches(fields.get("warc-block-digest", ""), record.block):
        raise CorruptRecordError("wrong block digest")
    if not _digest_matches(
        _get_fallback_payload_digest(fields), record.split_block()[1]
    ):
        raise CorruptRecordError("wrong payload digest")
    return record, start + len(content)


def _get_fallback_payload_digest(fields: dict[str, str]) -> str:
    """Return the payload digest to verify when there is no block digest, or an empty string if none applies.

    Truncated records are excluded, as are revisits, whose digest describes another record's payload.
    """
    use_fallback = (
        "warc-block-digest" not in fields
        and fields["warc-type"] != "revisit"
        and "warc-truncated" not in fields
    )
    return fields.get("warc-payload-digest", "") if use_fallback else ""


def _has_digest(record: Record) -> bool:
    labelled_digest = record.fields.get(
        "warc-block-digest"
    ) or _get_fallback_payload_digest(record.fields)
    return labelled_digest.lower().partition(":")[0] in _DIGEST_ALGORITHMS


def _digest_matches(labelled_digest: str, content: bytes) -> bool:
    """Verify content against a base32 or hex digest. A missing digest or unknown algorithm always passes."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
