"""Read and write WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Decompressed size limit. Larger members do not fit in a Spark row and are rejected before they exhaust memory.
MAX_RECORD_BYTES = 2**30

_READ_BYTES = 2**14
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_URL_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(ValueError):
    """Raised when archive data is malformed or inconsistent with its record header."""


class WarcRecord(NamedTuple):
    """A parsed record: WARC `headers` keyed by lowercase name, and the `payload` (the block minus its HTTP header)."""

    headers: dict[str, str]
    payload: bytes


def build_page_record(
    page: tuple[int | None, str | None],
    digest: str,
    date: str,
    payload: bytes = b"",
    original: tuple[int | None, str | None] | None = None,
) -> bytes:
    """Build a gzipped response record for an (id, URL) page, or a revisit record if `original` is given.

    `digest` is the hexadecimal SHA-256 of the full payload.
    """
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": None if original else len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page[1]),
        "WARC-Page-ID": page[0],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original[1]),
            "WARC-Refers-To-Date": date,
        }
    return zlib.compress(
        _format_header("WARC/1.1", fields) + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def iter_gzip_members(
    stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[int, bytes]]:
    """Yield each gzip member's byte offset and decompressed content, holding one member in memory at a time."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        start = offset
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise DamagedArchive(f"the member at byte {start} is cut off")
            try:
                content += decompressor.decompress(pending)
            except zlib.error as error:
                raise DamagedArchive(
                    f"the member at byte {start} is not gzip: {error}"
                ) from error
            if len(content) > max_bytes:
                raise DamagedArchive(
                    f"the member at byte {start} holds over {max_bytes} bytes"
                )
            offset += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield start, bytes(content)


def parse_record(member: bytes) -> WarcRecord:
    """Parse a decompressed member into a record, validating its Content-Length and any declared digests."""
    raw_header, _, body = member.partition(_BLANK_LINE)
    version, *lines = (
        raw_header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not version.startswith("WARC/") or not length.isdecimal():
        raise DamagedArchive("no WARC header with a Content-Length")
    block = body[: int(length)]
    if body[int(length) :] != _BLANK_LINE:
        raise DamagedArchive("the record does not end where its Content-Length says")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(headers, "warc-block-digest", block)
    # Skip revisit and segmented records: their payload digest covers bytes stored in other records.
    if headers.get("warc-type") != "revisit" and "warc-segment-number" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return WarcRecord(headers, payload)


def _verify_digest(headers: dict[str, str], field: str, content: bytes) -> None:
    """Check `content` against the `algorithm:value` digest (base16 or base32) in `field`, if present."""
    if field in headers:
        algorithm, _, expected = headers[field].lower().replace("-", "").partition(":")
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            raise DamagedArchive(f"{field} has the unknown algorithm {algorithm}")
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise DamagedArchive(f"{field} does not match")


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _record_id(page: tuple[int | None, str | None], digest: str, date: str) -> str:
    """Derive a deterministic ID from the content, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((*page, digest, date))).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URL_PUNCTUATION)
