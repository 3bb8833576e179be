"""Serialization and parsing of individual WARC records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_TERMINATOR = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(rb"([^\s:]+):(.*)\r\n")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A parsed WARC record: headers keyed by lower-case name, the content block, and the next record's offset."""

    headers: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_TERMINATOR)[2] if is_http else self.block


def serialize_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record if ``original`` identifies a page with the same payload."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_page_id} {digest} {date}').urn}>"

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
        + _TERMINATOR
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
    }
    if original is None:
        block += payload
    else:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
        }
    headers |= {
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *header_lines]).encode()
        + _TERMINATOR
        + block
        + _TERMINATOR
    )


def read_record(
    file: BinaryIO, offset: int, file_size: int, compressed: bool
) -> Record | None:
    """Read the record at ``offset``, or return None if no well-formed record starts there."""
    file.seek(offset)
    return (
        _read_gzip_member(file)
        if compressed
        else _read_uncompressed_record(file, file_size)
    )


def _read_uncompressed_record(file: BinaryIO, file_size: int) -> Record | None:
    if file.read(10) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        return None
    headers, name = {}, None
    while (line := file.readline()) != b"\r\n":
        if match := _HEADER_FIELD_PATTERN.fullmatch(line):
            name = match[1].decode(errors="replace").lower()
            headers[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            headers[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    if not re.fullmatch(
        r"[0-9]{1,18}", content_length := headers.get("content-length", "")
    ):
        return None
    start = file.tell()
    stop = file.tell() + int(content_length)
    file.seek(min(stop, file_size))
    if file.read(len(_TERMINATOR)) != _TERMINATOR:
        return None
    file.seek(start)
    return Record(headers, file.read(stop - start), stop + len(_TERMINATOR))


def _read_gzip_member(file: BinaryIO) -> Record | None:
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    try:
        while not decompressor.eof and (chunk := file.read(8192)):
            parts.append(decompressor.decompress(chunk))
    except zlib.error:
        return None
    content = b"".join(parts)
    record = _read_uncompressed_record(io.BytesIO(content), len(content))
    if not (decompressor.eof and record and record.successor == len(content)):
        return None
    return record._replace(successor=file.tell() - len(decompressor.unused_data))
