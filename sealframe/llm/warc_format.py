"""WARC 1.1 records (ISO 28500), each compressed as an independently readable gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 15


class Record(NamedTuple):
    """A parsed WARC record. `fields` and `http_fields` are keyed by lowercase header name."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize one record as a gzip member."""
    header_bytes = header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return zlib.compress(header_bytes + block + _BLANK_LINE, level, _GZIP_WBITS)


def read_records(file: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, length, record) for each gzip member. Raise on corrupt or truncated input."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_BYTES)):
                raise ValueError(
                    f"the archive ends within the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, _parse_record(b"".join(chunks))
        offset += length


def _parse_record(content: bytes) -> Record:
    fields, body = _split_header(content)
    if (
        not content.startswith(b"WARC/")
        or body[int(fields["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError("a gzip member must hold exactly one WARC record")
    block = body[: -len(_BLANK_LINE)]
    if fields.get("content-type", "").startswith("application/http"):
        return Record(fields, *_split_header(block))
    return Record(fields, {}, block)


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body
