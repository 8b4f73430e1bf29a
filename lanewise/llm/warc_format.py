"""Read and write WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = zlib.MAX_WBITS | 16
BLANK_LINE = b"\r\n\r\n"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

READ_BYTES = 1 << 15

# A header that is not terminated within this many bytes is treated as corrupt.
MAX_HEADER_BYTES = 1 << 24


@dataclass(frozen=True)
class Record:
    """A WARC record and the file offset of its gzip member. Header names are lowercase.

    `status` is "ok" or the error type: "gzip", "framing", "block_digest" or "payload_digest".
    """

    offset: int
    status: str
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None


class FramingError(ValueError):
    """Raised when a gzip member does not contain exactly one record of the declared length."""


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(sha1).decode()


def digest_to_hex(labelled: str) -> str:
    """Convert a base32 or hex `algorithm:value` digest to lowercase hex without the prefix."""
    algorithm, _, value = labelled.lower().partition(":")
    if (
        algorithm not in DIGEST_ALGORITHMS
        or len(value) == 2 * hashlib.new(algorithm).digest_size
        and "=" not in value
    ):
        return value
    try:
        return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    except ValueError:
        return value


def _is_digest_mismatch(labelled: str, content: bytes) -> bool:
    algorithm = labelled.partition(":")[0].lower()
    return algorithm in DIGEST_ALGORITHMS and hashlib.new(
        algorithm, content
    ).hexdigest() != digest_to_hex(labelled)


def build_header_block(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header with its terminating blank line, omitting fields set to None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record as a gzip member, adding the content length and block digest headers."""
    framing = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    return zlib.compress(
        build_header_block("WARC/1.1", {**headers, **framing}) + block + BLANK_LINE,
        wbits=GZIP_FORMAT,
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


class _GzipMemberReader:
    """Decompresses one gzip member incrementally. `unread` buffers input that was read but not yet consumed."""

    def __init__(self, source: BinaryIO, unread: bytes):
        self._source = source
        self._inflater = zlib.decompressobj(GZIP_FORMAT)
        self.unread = unread

    def read(self, size: int) -> bytes:
        """Return the next `size` decompressed bytes, or fewer at the end of the member."""
        chunks = []
        while size > 0 and not self._inflater.eof:
            compressed = self.unread or self._source.read(READ_BYTES)
            if not compressed:
                raise zlib.error("the file ends inside a member")
            chunks.append(self._inflater.decompress(compressed, size))
            self.unread = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)


def _parse_record(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Parse the record in a gzip member into its header fields and content block."""
    buffer = reader.read(READ_BYTES)
    while (
        BLANK_LINE not in buffer
        and len(buffer) < MAX_HEADER_BYTES
        and (chunk := reader.read(len(buffer)))
    ):
        buffer += chunk
    header, _, body = buffer.partition(BLANK_LINE)
    headers = _parse_header_fields(header)
    if not header.startswith(b"WARC/") or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise FramingError
    length = int(headers["content-length"])
    # Request one extra byte so that zlib reaches the end of the member and verifies its CRC.
    body += reader.read(length + len(BLANK_LINE) + 1 - len(body))
    if body[length:] != BLANK_LINE:
        raise FramingError
    return headers, body[:length]


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    http_header, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    is_revisit = headers.get("warc-type") == "revisit"
    has_full_payload = not is_revisit and "warc-truncated" not in headers
    status = "ok"
    if _is_digest_mismatch(headers.get("warc-block-digest", ""), block):
        status = "block_digest"
    elif has_full_payload and _is_digest_mismatch(
        headers.get("warc-payload-digest", ""), payload
    ):
        status = "payload_digest"
    return Record(
        offset,
        status,
        headers,
        _parse_header_fields(http_header),
        None if is_revisit else payload,
    )


def _skip_to_member(source: BinaryIO, position: int) -> bytes:
    """Scan from `position` for the next gzip header and return the buffered bytes starting at that header."""
    source.seek(position)
    buffer = b""
    while chunk := source.read(READ_BYTES):
        buffer = buffer[1 - len(GZIP_MAGIC) :] + chunk
        if (magic_index := buffer.find(GZIP_MAGIC)) >= 0:
            return buffer[magic_index:]
    return b""


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive in file order, holding one in memory at a time.

    Each corrupt byte range yields one empty error record, and reading resumes at the next valid member.
    """
    unread, in_corrupt_range = b"", False
    while unread := unread or source.read(READ_BYTES):
        offset = source.tell() - len(unread)
        reader = _GzipMemberReader(source, unread)
        try:
            headers, block = _parse_record(reader)
        except (zlib.error, FramingError) as error:
            if not in_corrupt_range:
                yield Record(
                    offset, "gzip" if isinstance(error, zlib.error) else "framing"
                )
            unread, in_corrupt_range = _skip_to_member(source, offset + 1), True
        else:
            yield _verify_record(offset, headers, block)
            unread, in_corrupt_range = reader.unread, False
