"""Record-by-record parsing of ARC and WARC files, and WARC serialization."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import NamedTuple

# Record header fields for each version of the ARC format.
_ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file",
    )
    + ("length",),
}
_VERSION_BLOCK_PREFIX = b"filedesc:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC, _GZIP_FRAMING = b"\x1f\x8b", 31
_READ_CHUNK_BYTES = 1 << 14
_MAX_LINE_BYTES = 1 << 24
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_ARC_DATE_PATTERN = re.compile(r"[0-9]{8,17}")


class CorruptSegment(NamedTuple):
    """A file segment with no readable record. Offsets are in uncompressed bytes."""

    offset: int
    error: str


class ArcRecord(NamedTuple):
    """An ARC record with its WARC-equivalent record ID, timestamp and type."""

    offset: int
    record_id: str
    record_type: str
    url: str
    ip: str
    date: str
    content_type: str
    http_head: bytes
    payload: bytes


class WarcRecord(NamedTuple):
    """A WARC record with lowercase header names."""

    offset: int
    headers: dict[str, str]
    http_head: bytes
    payload: bytes


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for concatenated gzip members that copies less than `gzip` at member boundaries."""

    def __init__(self, content: bytes):
        self._unread = memoryview(content)
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while self._unread or self._member:
            decompressor = self._member or zlib.decompressobj(_GZIP_FRAMING)
            chunk = self._unread[:_READ_CHUNK_BYTES]
            data = decompressor.decompress(chunk, len(buffer))
            remaining = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._unread = self._unread[len(chunk) - len(remaining) :]
            self._member = None if decompressor.eof else decompressor
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not (chunk or decompressor.eof):
                raise zlib.error("the file ends inside a member")
        return 0


class _ArchiveReader:
    """Line and block reader for a plain or gzipped file that tracks the uncompressed offset."""

    def __init__(self, content: bytes):
        is_gzipped = content[:2] == _GZIP_MAGIC
        self._stream = (
            io.BufferedReader(_MultiMemberGzipReader(content))
            if is_gzipped
            else io.BytesIO(content)
        )
        self.offset = 0

    def line(self) -> bytes:
        line = self._stream.readline(_MAX_LINE_BYTES)
        self.offset += len(line)
        return line

    def block(self, length: int) -> bytes | None:
        """Read exactly `length` bytes, or return None if the file ends first.

        Reads are chunked so a corrupt length cannot cause an oversized allocation.
        """
        chunks = []
        while length and (chunk := self._stream.read(min(length, _MAX_LINE_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
            self.offset += len(chunk)
        return None if length else b"".join(chunks)


def read_arc_records(
    content: bytes, source: str
) -> Iterator[ArcRecord | CorruptSegment]:
    """Yield the records of an ARC file, delimited by declared length regardless of content.

    The version block determines the header format. After a malformed header, parsing resumes
    at the next valid one. Record IDs are derived from `source`, the offset and the header.
    """
    reader = _ArchiveReader(content)
    version = 1
    resyncing = False
    try:
        while line := reader.line():
            offset = reader.offset - len(line)
            if not line.strip():
                continue
            is_version_block = line.startswith(_VERSION_BLOCK_PREFIX)
            versions = _ARC_FIELDS if is_version_block else [version]
            header = next(
                filter(None, (_parse_arc_header(line, v) for v in versions)), None
            )
            if header is None and not resyncing:
                yield CorruptSegment(offset, "bad header")
            if resyncing := header is None:
                continue
            block = reader.block(int(header["length"]))
            if block is None:
                yield CorruptSegment(offset, "truncated")
                return
            if is_version_block:
                version = 2 if block.startswith(b"2 ") else 1
            yield _build_arc_record(header, block, offset, source, is_version_block)
    except zlib.error:
        yield CorruptSegment(reader.offset, "bad compression")


def _parse_arc_header(line: bytes, version: int) -> dict[str, str] | None:
    """Parse an ARC header, splitting from the right because old crawlers left spaces in URLs."""
    field_names = _ARC_FIELDS[version]
    header = dict(
        zip(
            field_names,
            _decode_text(line).rstrip("\r\n").rsplit(" ", len(field_names) - 1),
        )
    )
    if not (
        _LENGTH_PATTERN.fullmatch(header.get("length", ""))
        and _ARC_DATE_PATTERN.fullmatch(header["date"])
    ):
        return None
    digits = header["date"].ljust(14, "0")
    try:
        timestamp = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
    except ValueError:
        return None
    return header | {"date": f"{timestamp.isoformat()}Z"}


def _build_arc_record(
    header: Mapping[str, str],
    block: bytes,
    offset: int,
    source: str,
    is_version_block: bool,
) -> ArcRecord:
    http_head, payload = _split_http(block)
    if is_version_block:
        record_type = "metadata"
    else:
        record_type = (
            "response" if http_head or header["url"].startswith("dns:") else "resource"
        )
    record_key = f"{source} {offset} {header['date']} {header['url']}"
    return ArcRecord(
        offset,
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_key)}>",
        record_type,
        escape_url(header["url"]),
        header["ip"],
        header["date"],
        "application/http;msgtype=response" if http_head else header["content_type"],
        http_head,
        payload,
    )


def to_warc_record(
    record: ArcRecord, original: Mapping[str, str] | None = None
) -> bytes:
    """Serialize an ARC record as WARC 1.1. Given `original`, emit a revisit without a payload."""
    block = record.http_head + (b"" if original else record.payload)
    headers = {
        "WARC-Type": "revisit" if original else record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": record.url,
    }
    if record.ip.strip("0.-"):
        headers["WARC-IP-Address"] = record.ip
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = original["record_id"]
        headers["WARC-Refers-To-Target-URI"] = original["url"]
        headers["WARC-Refers-To-Date"] = original["date"]
        headers["WARC-Truncated"] = "length"
    headers["WARC-Payload-Digest"] = _format_sha1_digest(record.payload)
    headers["WARC-Block-Digest"] = _format_sha1_digest(block)
    headers["Content-Type"] = record.content_type
    headers["Content-Length"] = len(block)
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def read_warc_records(content: bytes) -> Iterator[WarcRecord | CorruptSegment]:
    """Yield WARC records by declared length, verifying SHA-1 block digests when present."""
    reader, resyncing = _ArchiveReader(content), False
    try:
        while line := reader.line():
            offset = reader.offset - len(line)
            if not line.strip():
                continue
            headers = _read_warc_headers(reader) if line.startswith(b"WARC/1.") else {}
            length_match = _LENGTH_PATTERN.fullmatch(headers.get("content-length", ""))
            if not (length_match or resyncing):
                yield CorruptSegment(offset, "bad header")
            if resyncing := not length_match:
                continue
            block = reader.block(int(headers["content-length"]))
            expected_digest = parse_sha1_digest(headers.get("warc-block-digest"))
            if block is None:
                yield CorruptSegment(offset, "truncated")
            elif expected_digest and expected_digest != hashlib.sha1(block).hexdigest():
                yield CorruptSegment(offset, "wrong digest")
            elif headers.get("content-type", "").startswith("application/http"):
                yield WarcRecord(offset, headers, *_split_http(block))
            else:
                yield WarcRecord(offset, headers, b"", block)
    except zlib.error:
        yield CorruptSegment(reader.offset, "bad compression")


def _read_warc_headers(reader: _ArchiveReader) -> dict[str, str]:
    headers, name = {}, None
    while line := _decode_text(reader.line()).rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers


def parse_sha1_digest(header_value: str | None) -> str | None:
    """Convert a Base32 or hex SHA-1 digest header to lowercase hex. Return None for other input."""
    algorithm, _, value = (header_value or "").partition(":")
    try:
        digest = (
            bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value, True)
        )
    except ValueError:
        return None
    return digest.hex() if algorithm.lower() == "sha1" else None


def compress_gzip_member(record: bytes, level: int = 1) -> bytes:
    """Compress a record as a separate gzip member so readers can seek to it.

    The output always ends in a zero byte. A member ends with the most significant byte of its
    uncompressed size, so an empty member is appended after a very large record.
    """
    member = zlib.compress(record, level, _GZIP_FRAMING)
    return (
        member if member[-1] == 0 else member + zlib.compress(b"", level, _GZIP_FRAMING)
    )


def escape_url(url: str) -> str:
    """Percent-encode the spaces and control characters that would break a header line."""
    return _UNSAFE_URL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into head and body. Non-HTTP content is returned as the body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head_end = (
        match.end() if (match := _BLANK_LINE_PATTERN.search(block)) else len(block)
    )
    return block[:head_end], block[head_end:]


def _decode_text(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode("latin-1")
