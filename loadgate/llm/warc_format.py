"""Encode and decode WARC 1.1 records. A ``.warc.zst`` file has a dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

import zstandard

# Header of the skippable dictionary frame: magic number and length.
_FRAME_HEADER_FORMAT = "<II"
_DICTIONARY_MAGIC = 0x184D2A5D
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"


def encode_dictionary_frame(dictionary: bytes) -> bytes:
    return (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(dictionary))
        + dictionary
    )


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original_page_id: int | None = None,
) -> bytes:
    """Encode a response record, or a revisit record with only HTTP headers if ``original_page_id`` is set."""
    digest = payload_digest(payload)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = (
        http_headers.encode()
        + _BLANK_LINE
        + (payload if original_page_id is None else b"")
    )
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_PUNCTUATION),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original_page_id is not None:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original_page_id, digest, date),
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def read_dictionary(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Read an archive's leading dictionary frame and return a decompressor for the remaining frames."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("The archive does not begin with a dictionary")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(file.read(size)))


def decode_records(
    frames: BinaryIO | bytes, decompressor: zstandard.ZstdDecompressor
) -> Iterator[dict[str, Any]]:
    """Yield the records in ``frames``. Raise ``ValueError`` if a payload does not match its digest."""
    stream = io.BufferedReader(
        decompressor.stream_reader(frames, read_across_frames=True)
    )
    while stream.readline().startswith(b"WARC/"):
        lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
        fields = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(fields["Content-Length"]))
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = (
            block.partition(_BLANK_LINE)[2]
            if fields["WARC-Type"] == "response"
            else None
        )
        if stream.read(4) != _BLANK_LINE or (
            payload is not None and payload_digest(payload) != digest
        ):
            raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged")
        yield {
            "page_id": (
                int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None
            ),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "record_id": fields["WARC-Record-ID"],
            "refers_to_record": fields.get("WARC-Refers-To"),
            "payload_digest": digest,
            "payload": payload,
        }


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"
