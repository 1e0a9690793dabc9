"""Serialization and parsing of compressed WARC files (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**15
_MAX_HEADER_LINE_BYTES = 2**24
_BLANK_LINE = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    """Raised when a record is malformed or does not match its digest."""


class Record(NamedTuple):
    """The record in the gzip member at ``offset``. Header names are lowercase. A corrupt record has only ``error``."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None = None
    error: str | None = None


def format_digest(data: bytes) -> str:
    """Return the Base32 SHA-1 of ``data`` as a digest header value."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(header_value: str) -> tuple[str, bytes]:
    """Parse a Base32 or hex digest header into its algorithm and digest bytes."""
    algorithm, _, value = header_value.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptRecordError(f"unreadable digest {header_value!r}") from error


def gzip_member(content: bytes) -> bytes:
    """Compress ``content`` into a standalone gzip member."""
    return zlib.compress(content, wbits=_GZIP_WBITS)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


class _GzipMemberReader(io.RawIOBase):
    """Streaming decompressor that signals EOF at the end of each gzip member."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._taken = 0
        self._pending = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def _input(self) -> bytes:
        if not self._pending:
            self._pending = self._source.read(_READ_BYTES)
            self._taken += len(self._pending)
        return self._pending

    def begin_member(self) -> int | None:
        """Advance from a fully read member to the next. Return its offset, or None at the end of the file."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._taken - len(self._pending) if self._input() else None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            decompressed = self._inflater.decompress(
                compressed := self._input(), len(buffer)
            )
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed and not self._inflater.eof:
                raise EOFError("the file ends inside a member")
        return 0


def _read_headers(member: BinaryIO) -> dict[str, str]:
    if not member.readline(_MAX_HEADER_LINE_BYTES).startswith(b"WARC/"):
        raise CorruptRecordError("no version line")
    headers, name = {}, None
    while (
        line := member.readline(_MAX_HEADER_LINE_BYTES).decode(errors="replace")
    ) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip(" \t\r\n")
        elif ":" in line:
            name = line.partition(":")[0].strip().lower()
            headers[name] = line.partition(":")[2].strip(" \t\r\n")
        else:
            raise CorruptRecordError("malformed header")
    return headers


def _read_block(member: BinaryIO, headers: dict[str, str]) -> bytes:
    if not headers.get("content-length", "").isdecimal():
        raise CorruptRecordError("no Content-Length")
    # Read in chunks so that an incorrect Content-Length cannot trigger a large allocation.
    remaining = int(headers["content-length"])
    chunks = []
    while remaining and (chunk := member.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining or member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise CorruptRecordError("the member does not end where Content-Length says")
    return b"".join(chunks)


def _verify_digest(headers: dict[str, str], name: str, data: bytes | None) -> None:
    if name in headers:
        algorithm, expected = parse_digest(headers[name])
        if data is not None and hashlib.new(algorithm, data).digest() != expected:
            raise CorruptRecordError(f"{name} does not match")


def _read_record(member: BinaryIO, offset: int) -> Record:
    try:
        headers = _read_headers(member)
        payload = block = _read_block(member, headers)
        if headers.get("warc-type") == "revisit":
            payload = None
        elif headers.get("content-type", "").startswith("application/http"):
            payload = block.partition(_BLANK_LINE)[2]
        _verify_digest(headers, "warc-block-digest", block)
        _verify_digest(headers, "warc-payload-digest", payload)
        return Record(offset, headers, payload)
    except CorruptRecordError as error:
        while member.read(_READ_BYTES):
            pass
        return Record(offset, {}, error=str(error))


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Yield a file's records in order, holding one in memory at a time. Empty members are skipped.

    Reading continues after a corrupt record but stops on a decompression error, because the start of
    the next member is then unknown.
    """
    reader = _GzipMemberReader(source)
    member = io.BufferedReader(reader, _READ_BYTES)
    while (offset := reader.begin_member()) is not None:
        try:
            if member.peek(1):
                yield _read_record(member, offset)
        except (zlib.error, EOFError) as error:
            yield Record(offset, {}, error=f"broken compression: {error}")
            return
