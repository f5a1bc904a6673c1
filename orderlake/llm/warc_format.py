"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator, Mapping

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def sha1(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of ``content``."""
    return base32(hashlib.sha1(content).digest())


def http_head(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for an HTML response."""
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode() + _BLANK_LINE
    )


def http_payload(block: bytes) -> bytes:
    """Extract the body of an HTTP response."""
    return block.partition(_BLANK_LINE)[2]


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a gzipped record with the non-null ``fields`` plus the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=4, mtime=0
    )


def decode_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lowercase name, and block from a plain or gzip archive.

    A corrupt archive raises an error rather than silently dropping records.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(
                f"the WARC record {fields.get('warc-record-id')} is cut off"
            )
        yield fields, block
