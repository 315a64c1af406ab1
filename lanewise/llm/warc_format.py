"""Serialize and parse WARC records (ISO 28500), with a scanner that resumes after corrupt data.

These are the per-record and per-file steps of :mod:`lanewise.llm.warc`.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Generator, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace

CRLF, RECORD_END = b"\r\n", b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
EXCERPT_BYTES = 1 << 16

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_ANY_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([!-9;-~]+):[ \t]*(.*)", re.DOTALL)
_HEADER_LINES = re.compile(rb"(?:(?:[!-9;-~]++:|[ \t])(?:[^\r]++|\r(?!\n))*+\r\n)*+")
_GZIP = 31
_FEED_BYTES = 1 << 14
_HELD_BYTES = 2 << 20


class CorruptRecordError(ValueError):
    """Raised when there is no valid record or gzip member at the expected offset."""


class TruncatedRecordError(CorruptRecordError):
    """Raised when validation fails only because the input ended early."""


@dataclass(frozen=True)
class Record:
    """A validated WARC record with lowercase field names.

    For a gzipped record, the byte range covers the part of the gzip member read so far. A record recovered from a
    corrupt member has an empty range, since the member's bytes are reported as a corrupt range.
    """

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(RECORD_END)[2] if is_http else self.block


@dataclass(frozen=True)
class CorruptRange:
    """An unparseable byte range of a file, with its first validation error and an excerpt of its leading bytes."""

    start: int
    end: int
    reason: str
    excerpt: bytes = field(default=b"", compare=False, repr=False)


class _ReadBuffer:
    """A sliding buffer that holds a file's bytes from offset ``start`` and reads further chunks on demand."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self.data = b""
        self.start = 0

    def slide(self, start: int) -> bool:
        """Discard bytes before ``start`` and read enough to more than double the remainder. Return False at EOF."""
        retained_bytes = self.start + len(self.data) - start
        new_chunks = []
        while sum(map(len, new_chunks)) <= retained_bytes and (
            chunk := next(self._chunks, b"")
        ):
            new_chunks.append(chunk)
        if new_chunks:
            self.data, self.start = (
                b"".join(
                    [self.data[-retained_bytes:], *new_chunks]
                    if retained_bytes
                    else new_chunks
                ),
                start,
            )
        return bool(new_chunks)

    def read(self, start: int, size: int, keep_from: int) -> bytes:
        while start + size > self.start + len(self.data) and self.slide(keep_from):
            pass
        return self.data[start - self.start : start - self.start + size]

    def record_at(self, start: int) -> Record:
        while True:
            try:
                record = _parse_record(self.data, start - self.start)
                return replace(record, start=start, end=self.start + record.end)
            except TruncatedRecordError:
                if not self.slide(start):
                    raise

    def next_start(self, position: int) -> int:
        """Return the offset of the next gzip member or version line, or the EOF offset if there is none.

        The search begins at ``position``, or at the start of the buffer if that position has been discarded.
        """
        position = max(position, self.start)
        while not (match := _ANY_START.search(self.data, position - self.start)):
            position = max(position, self.start + len(self.data) - _VERSION_BYTES + 1)
            if not self.slide(position):
                return self.start + len(self.data)
        return self.start + match.start()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest. Fields set to None are omitted."""
    integrity = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}".encode()
        for name, value in {**fields, **integrity}.items()
        if value is not None
    ]
    return CRLF.join([b"WARC/1.1", *lines]) + RECORD_END + block + RECORD_END


def gzip_member(data: bytes, level: int = 3) -> bytes:
    return zlib.compress(data, level, _GZIP)


def _digest_matches(digest_header: str, block: bytes) -> bool:
    algorithm, _, expected = digest_header.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == b32encode(
        digest
    ).decode().lower().rstrip("=")


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        if not (match := _FIELD.fullmatch(line)):
            raise CorruptRecordError("malformed header")
        fields[match[1].lower()] = match[2].strip()
    if not all(name in fields for name in REQUIRED_FIELDS) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("malformed header")
    return fields


def _parse_record(data: bytes, start: int) -> Record:
    if not (version := _VERSION_LINE.match(data, start)):
        raise (
            TruncatedRecordError
            if len(data) - start < _VERSION_BYTES
            else CorruptRecordError
        )("no version line")
    header_end = _HEADER_LINES.match(data, version.end()).end()
    if not data.startswith(CRLF, header_end):
        raise (
            TruncatedRecordError
            if data.find(CRLF, header_end) < 0
            else CorruptRecordError
        )("malformed header")
    fields = _parse_fields(data[version.end() : header_end].removesuffix(CRLF))
    block_start = header_end + len(CRLF)
    block_end = block_start + int(fields["content-length"])
    if not data.startswith(RECORD_END, block_end):
        raise (
            TruncatedRecordError
            if block_end + len(RECORD_END) > len(data)
            else CorruptRecordError
        )("wrong length")
    block = data[block_start:block_end]
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise CorruptRecordError("wrong digest")
    return Record(start, block_end + len(RECORD_END), fields, block)


def _parse_decompressed(
    content: bytes, is_all: bool
) -> tuple[list[Record | CorruptRange], bytes]:
    """Return the records and corrupt ranges in decompressed content, plus the remainder that needs more input."""
    items, position = [], 0
    while position < len(content):
        try:
            items.append(_parse_record(content, position))
            position = items[-1].end
        except CorruptRecordError as error:
            if isinstance(error, TruncatedRecordError) and not is_all:
                break
            if not (items and isinstance(items[-1], CorruptRange)):
                items.append(CorruptRange(position, position, str(error)))
            version = _VERSION_LINE.search(content, position + 1)
            position = (
                version.start()
                if version
                else max(position + 1, len(content) - _VERSION_BYTES + 1)
            )
    return items, content[position:]


def _parse_gzip_member(
    window: _ReadBuffer, start: int
) -> Generator[Record | CorruptRange, None, int]:
    """Decompress and parse the gzip member at ``start`` a few MB at a time, and return its end offset.

    If the member is corrupt, the records before the error are still yielded: all of them if it is only truncated,
    and otherwise only those verified by a block digest.
    """
    decompressor, parts, buffered, parse_threshold = (
        zlib.decompressobj(_GZIP),
        [],
        0,
        _HELD_BYTES,
    )
    position = parsed_end = start
    while not decompressor.eof:
        feed = window.read(position, _FEED_BYTES, keep_from=parsed_end)
        snapshot = decompressor.copy() if parts else None
        try:
            parts.append(decompressor.decompress(feed))
        except zlib.error as error:
            parts.append(
                _decompress_until_error(snapshot or zlib.decompressobj(_GZIP), feed)
            )
            yield from (
                record
                for record in _recover_records(parts, start)
                if "warc-block-digest" in record.fields
            )
            raise CorruptRecordError("corrupt member") from error
        if not feed:
            yield from _recover_records(parts, start)
            raise CorruptRecordError("unfinished member")
        position, buffered = position + len(feed) - len(
            decompressor.unused_data
        ), buffered + len(parts[-1])
        if decompressor.eof or buffered >= parse_threshold:
            items, rest = _parse_decompressed(b"".join(parts), decompressor.eof)
            yield from (replace(item, start=start, end=position) for item in items)
            parts, buffered, parse_threshold, parsed_end = (
                [rest],
                len(rest),
                max(_HELD_BYTES, 2 * len(rest)),
                position,
            )
    return position


def _decompress_until_error(decompressor, feed: bytes) -> bytes:
    """Decompress ``feed`` up to the first zlib error, byte by byte because a failed call returns no partial output."""
    parts = []
    with suppress(zlib.error):
        for offset in range(len(feed)):
            parts.append(decompressor.decompress(feed[offset : offset + 1]))
    return b"".join(parts)


def _recover_records(parts: list[bytes], start: int) -> list[Record]:
    items = _parse_decompressed(b"".join(parts), is_all=True)[0]
    return [
        replace(item, start=start, end=start)
        for item in items
        if isinstance(item, Record)
    ]


def _parse_at_offset(
    window: _ReadBuffer, start: int
) -> Generator[Record | CorruptRange, None, int]:
    if window.read(start, len(GZIP_MAGIC), keep_from=start) == GZIP_MAGIC:
        return (yield from _parse_gzip_member(window, start))
    yield (record := window.record_at(start))
    return record.end


def scan_archive(archive: bytes | Iterable[bytes]) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive. There is no record size limit.

    After a validation error, the scan resumes at the next gzip member or version line. Only the corrupt records are
    lost, along with any that follow them in a corrupt gzip member. An archive embedded in a corrupt record is also
    parsed as records. For chunked input, memory use is limited to a few MB plus the current record, at the length
    declared in its header.
    """
    window = _ReadBuffer([archive] if isinstance(archive, bytes) else archive)
    position = 0
    corrupt = None
    while excerpt := window.read(position, EXCERPT_BYTES, keep_from=position):
        items = _parse_at_offset(window, position)
        try:
            while True:
                item = next(items)
                yield from (
                    (_close_corrupt_range(corrupt, position), item)
                    if corrupt
                    else (item,)
                )
                corrupt = None
        except StopIteration as stop:
            position = stop.value
        except CorruptRecordError as error:
            corrupt, position = corrupt or CorruptRange(
                position, position, str(error), excerpt
            ), window.next_start(position + 1)
    if corrupt:
        yield _close_corrupt_range(corrupt, position)


def _close_corrupt_range(corrupt_range: CorruptRange, end: int) -> CorruptRange:
    return replace(
        corrupt_range,
        end=end,
        excerpt=corrupt_range.excerpt[: end - corrupt_range.start],
    )
