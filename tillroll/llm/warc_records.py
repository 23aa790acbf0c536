"""Serialize WARC records (ISO 28500) and parse them from files that may be corrupt at any offset."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_START_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_MAX_HEADER_BYTES = 1 << 22
_READ_BYTES = 1 << 13
_PAGE_BYTES = 1 << 20


class Record(NamedTuple):
    """A valid record with its byte range, or that of its enclosing gzip member. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A quarantined byte range and the validation error at its start."""

    start: int
    end: int
    problem: str


class CorruptRecordError(ValueError):
    """Raised when a record or gzip member fails validation."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``fields`` that are None and adding the length and digest of ``block``."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def compress_gzip_member(record: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    return compressor.compress(record) + compressor.flush()


def scan_records(
    file: BinaryIO,
    size: int,
    max_record_bytes: int,
    start: int = 0,
    stop: int | None = None,
    inflate: bool = True,
) -> Iterator[Record | Gap]:
    """Yield valid records and quarantined gaps that cover every byte of a seekable plain or gzipped file.

    After a validation error, scanning resumes at the next gzip member or version line that passes all checks. The
    search starts at the next byte and never trusts a corrupt record's declared length. Only entries that begin in
    ``[start, stop)`` are read, but a record that extends past ``stop`` is read in full.
    """
    offset = start
    gap = None
    stop = size if stop is None else min(stop, size)
    while offset < stop:
        file.seek(offset)
        is_gzip = inflate and file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        try:
            entries = (
                _read_gzip_member(file, offset, max_record_bytes)
                if is_gzip
                else [_read_record(file, offset, size, max_record_bytes)]
            )
        except CorruptRecordError as error:
            next_start = _find_next_start(file, offset + 1, stop)
            offset, gap = next_start, (
                gap._replace(end=next_start)
                if gap
                else Gap(offset, next_start, str(error))
            )
            continue
        for entry in chain([gap], entries) if gap else entries:
            yield entry
        offset, gap = entry.end, None
    if gap:
        yield gap


def _read_gzip_member(
    file: BinaryIO, start: int, max_bytes: int
) -> Iterator[Record | Gap]:
    """Stream the records and gaps in a gzip member of any size. ``max_bytes`` applies to each record.

    The checksum is in the trailer, so a member larger than one page is decompressed twice: once to validate it
    and once to parse it.
    """
    file.seek(start)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    page = _decompress_next_page(file, decompressor)
    size = len(page)
    while not decompressor.eof:
        size += len(_decompress_next_page(file, decompressor))
    end = file.tell() - len(decompressor.unused_data)
    lookback = max_bytes + _MAX_HEADER_BYTES
    stream = (
        io.BytesIO(page)
        if size == len(page)
        else io.BufferedReader(_SeekableGzipMember(file, start, lookback))
    )
    entries = scan_records(stream, size, max_bytes, inflate=False)
    # Gaps are never consecutive, so if the member has any records, one is among the first two entries.
    first_entries = list(islice(entries, 2))
    if not any(isinstance(entry, Record) for entry in first_entries):
        raise CorruptRecordError(
            first_entries[0].problem if first_entries else "empty gzip member"
        )
    return (
        entry._replace(start=start, end=end)
        for entry in chain(iter(first_entries), entries)
    )


def _decompress_next_page(file: BinaryIO, decompressor: "zlib._Decompress") -> bytes:
    chunks, remaining_bytes = [], _PAGE_BYTES
    while remaining_bytes and not decompressor.eof:
        if not (compressed := decompressor.unconsumed_tail or file.read(_READ_BYTES)):
            raise CorruptRecordError("truncated gzip member")
        try:
            chunks.append(decompressor.decompress(compressed, remaining_bytes))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        remaining_bytes -= len(chunks[-1])
    return b"".join(chunks)


class _SeekableGzipMember(io.RawIOBase):
    """A seekable stream over a valid gzip member that keeps one decompressed page in memory.

    The decompressor state is checkpointed before each page in the last ``lookback`` bytes, so seeking back into a
    corrupt record does not decompress the member from the beginning.
    """

    def __init__(self, file: BinaryIO, start: int, lookback: int):
        self._file = file
        self._pages_saved = lookback // _PAGE_BYTES + 3
        self._saved = {0: (start, zlib.decompressobj(_GZIP_FORMAT))}
        self._at, self._number, self._page = 0, -1, b""

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._at = offset + {io.SEEK_SET: 0, io.SEEK_CUR: self._at}[whence]
        return self._at

    def readinto(self, buffer: memoryview) -> int:
        page_index, offset = divmod(self._at, _PAGE_BYTES)
        if page_index != self._number:
            self._turn_to(page_index)
        chunk = self._page[offset : offset + len(buffer)]
        buffer[: len(chunk)] = chunk
        self._at += len(chunk)
        return len(chunk)

    def _turn_to(self, target_index: int) -> None:
        checkpoint_index = max(
            page_index for page_index in self._saved if page_index <= target_index
        )
        file_offset, checkpoint = self._saved[checkpoint_index]
        decompressor = checkpoint.copy()
        self._file.seek(file_offset)
        for page_index in range(checkpoint_index, target_index + 1):
            self._number, self._page = page_index, _decompress_next_page(
                self._file, decompressor
            )
            self._saved[page_index + 1] = self._file.tell(), decompressor.copy()
            if page_index > self._pages_saved:
                self._saved.pop(page_index - self._pages_saved, None)


def _read_record(file: BinaryIO, start: int, size: int, max_bytes: int) -> Record:
    file.seek(start)
    if not _VERSION_LINE.fullmatch(file.read(_START_BYTES)):
        raise CorruptRecordError("no version line")
    fields = _read_header_fields(file)
    if not _MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("mandatory field missing")
    length = int(fields["content-length"])
    if file.tell() + length + len(_BLANK_LINE) > size:
        raise CorruptRecordError("truncated block")
    if length > max_bytes:
        raise CorruptRecordError("block over the size limit")
    block = file.read(length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("wrong block length")
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise CorruptRecordError("wrong block digest")
    return Record(start, file.tell(), fields, block)


def _read_header_fields(file: BinaryIO) -> dict[str, str]:
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        if not line.endswith(b"\r\n"):
            raise CorruptRecordError("truncated header")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A duplicate mandatory field indicates a truncated header that runs into the next record.
        if not colon or name in fields and name in _MANDATORY_FIELDS:
            raise CorruptRecordError("malformed header")
        fields[name] = value.strip()
    return fields


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Verify a hex or Base32 digest. Missing digests and unsupported algorithms always pass."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _find_next_start(file: BinaryIO, offset: int, stop: int) -> int:
    for start in range(offset, stop, _READ_BYTES):
        file.seek(start)
        match = _RECORD_START_PATTERN.search(file.read(_READ_BYTES + _START_BYTES))
        if match:
            return start + match.start()
    return stop
