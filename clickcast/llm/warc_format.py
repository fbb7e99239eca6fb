"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_MAX_HEADER_LINE = 2**24
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_GZIP_OR_ZLIB = 32 + zlib.MAX_WBITS

HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def digest(payload: bytes) -> str:
    """Return the SHA-1 digest, unprefixed, in the upper-case base32 customary for WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting fields whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, _CRLF, _CRLF])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lower-case name, and its content block."""
    while line := stream.readline(_MAX_HEADER_LINE):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("bad_record")
        lines = []
        while (line := stream.readline(_MAX_HEADER_LINE)).strip():
            lines.append(line)
        fields = _fields(b"".join(lines))
        length = parse_int64(fields.get("content-length"))
        if length is None or length < 0:
            raise WarcFormatError("bad_record")
        block = stream.read(length)
        if len(block) < length:
            raise WarcFormatError("truncated_file")
        yield fields, block


def parse_int64(text: str | None) -> int | None:
    """Parse a field as a 64-bit integer, returning None if it is missing or invalid."""
    number = int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, skipping chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        end = size_match.end() + size
        if body[end : end + len(_CRLF)] != _CRLF:
            break
        chunks.append(body[size_match.end() : end])
        offset = end + len(_CRLF)
    raise WarcFormatError("bad_chunking")


def extract_http_payload(message: bytes) -> bytes:
    """Extract the body of an HTTP message and decode its transfer encodings."""
    header, *body = _HEADER_END.split(message, maxsplit=1)
    payload = b"".join(body)
    codings = _fields(header).get("transfer-encoding", "").lower().split(",")
    for coding in map(str.strip, reversed(codings)):
        if coding == "chunked":
            payload = decode_chunked(payload)
        elif coding in ("gzip", "deflate"):
            try:
                payload = zlib.decompress(payload, _GZIP_OR_ZLIB)
            except zlib.error:
                raise WarcFormatError("bad_transfer_coding") from None
    return payload


def _fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in pairs
        if colon
    }
