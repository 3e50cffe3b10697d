"""Read and write WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


class MalformedRecordError(Exception):
    """Raised when a gzip member does not contain exactly one well-formed record."""


@dataclass
class WarcRecord:
    """A parsed record and the byte offset of its gzip member. Header names are lowercased.

    ``payload`` is the content block without its HTTP header, if any. ``error`` describes a parsing
    or validation failure.
    """

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    http_status: int | None = None
    http_fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def gzip_record(fields: dict[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member.

    Adds the content length and block digest, and omits fields whose value is None.
    """
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = fields | {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    record = b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _BLANK_LINE])
    return compressor.compress(record) + compressor.flush()


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a seekable file in order, holding only one in memory at a time.

    Each corrupt region yields a single error record, and reading resumes at the next valid member.
    """
    reader = _GzipMemberReader(file)
    in_corrupt_region = False
    while reader.begin():
        offset = reader.position
        try:
            fields, block = _read_header_and_block(reader)
        except (MalformedRecordError, zlib.error) as exc:
            if not in_corrupt_region:
                yield WarcRecord(offset, error=str(exc))
            in_corrupt_region = True
            reader.skip_to_magic(offset + 1)
        else:
            in_corrupt_region = False
            yield _build_validated_record(offset, fields, block)


def parse_digest(labelled_digest: str) -> tuple[str, bytes] | None:
    """Parse a base16 or base32 digest such as ``sha1:...`` into its algorithm and raw bytes.

    Returns None for an unsupported algorithm. A value that cannot be decoded becomes empty bytes.
    """
    algorithm, _, value = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        return algorithm, b""


class _GzipMemberReader:
    """Decompresses a file's gzip members sequentially, in chunks of bounded size."""

    def __init__(self, file: BinaryIO):
        self._file, self._buffer = file, memoryview(b"")
        self._inflater = None
        self.position = 0

    def begin(self) -> bool:
        """Start reading the next member. Return False at end of file."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return bool(self._pending())

    def inflate(self) -> bytes:
        """Return the next decompressed chunk, or ``b""`` once the member's checksum is verified."""
        inflater = self._inflater
        while not inflater.eof:
            compressed = self._pending()[:_FEED_BYTES]
            content = inflater.decompress(compressed, _INFLATE_BYTES)
            remaining = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self._buffer = self._buffer[len(compressed) - len(remaining) :]
            self.position += len(compressed) - len(remaining)
            if content:
                return content
            if not compressed and not inflater.eof:
                raise MalformedRecordError("the file ends inside a record")
        return b""

    def skip_to_magic(self, position: int) -> None:
        """Seek to the first gzip magic number at or after ``position``, or to end of file."""
        while True:
            self._file.seek(position)
            data = self._file.read(_FEED_BYTES)
            magic_index = data.find(_GZIP_MAGIC)
            if magic_index >= 0 or len(data) < len(_GZIP_MAGIC):
                skipped = magic_index if magic_index >= 0 else len(data)
                self._buffer, self.position = (
                    memoryview(data)[skipped:],
                    position + skipped,
                )
                return
            position += len(data) - len(_GZIP_MAGIC) + 1

    def _pending(self) -> memoryview:
        if not self._buffer:
            self._buffer = memoryview(self._file.read(_READ_BYTES))
        return self._buffer


def _read_header_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Read a header, then exactly the announced bytes and the closing blank line."""
    content = bytearray()
    while (header_end := content.find(_BLANK_LINE)) < 0:
        chunk = reader.inflate()
        if not chunk or len(content) > _MAX_HEADER_BYTES:
            raise MalformedRecordError("the header does not end")
        content += chunk
    version, fields = _parse_header(content[:header_end])
    length = fields.get("content-length", "")
    if not version.startswith("WARC/") or not re.fullmatch("[0-9]{1,18}", length):
        raise MalformedRecordError("the header lacks its version or length")
    start = header_end + len(_BLANK_LINE)
    end = start + int(length)
    while len(content) <= end + len(_BLANK_LINE) and (chunk := reader.inflate()):
        content += chunk
    if content[end:] != _BLANK_LINE:
        raise MalformedRecordError("the block does not have the announced length")
    return fields, bytes(memoryview(content)[start:end])


def _parse_header(header: bytes) -> tuple[str, dict[str, str]]:
    first_line, *lines = re.sub(
        "\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first_line, {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _build_validated_record(
    offset: int, fields: dict[str, str], block: bytes
) -> WarcRecord:
    record = WarcRecord(offset, fields, payload=block)
    if fields.get("content-type", "").lower().startswith("application/http"):
        header, _, record.payload = block.partition(_BLANK_LINE)
        status_line, record.http_fields = _parse_header(header)
        if status_match := re.match(r"HTTP/\S+ ([0-9]{3})", status_line):
            record.http_status = int(status_match[1])
    # Revisit and truncated records lack the full payload, so their payload digest is not checked.
    is_partial = fields.get("warc-type") == "revisit" or "warc-truncated" in fields
    if not _matches(fields.get("warc-block-digest", ""), block):
        record.error = "the block digest is wrong"
    elif not is_partial and not _matches(
        fields.get("warc-payload-digest", ""), record.payload
    ):
        record.error = "the payload digest is wrong"
    return record


def _matches(labelled_digest: str, content: bytes) -> bool:
    digest = parse_digest(labelled_digest)
    return digest is None or hashlib.new(digest[0], content).digest() == digest[1]
