"""Encode and decode WARC 1.1 response and identical-payload revisit records for captured pages."""

import base64
import hashlib
import string
from typing import NamedTuple
from urllib.parse import quote

RECORD_ID_PREFIX = "urn:x-page:"

# Revisit profile URI defined by the WARC standard.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_NO_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A decoded WARC record. A revisit has no ``payload`` but still reports its size and digest."""

    page_id: int
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    url: str | None
    payload: bytes | None


CAPTURE_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string,"
    " refers_to bigint, url string, payload binary"
)


def encode_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    """Encode a response record, or a revisit record (HTTP header only) if ``refers_to`` is set."""
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _header("HTTP/1.1 200 OK", http_fields) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID_PREFIX}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _NO_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD
        fields["WARC-Refers-To"] = f"<{RECORD_ID_PREFIX}{refers_to}>"
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _header("WARC/1.1", fields) + block + _BLANK_LINE


def decode_record(record: bytes) -> Capture:
    """Decode a WARC record, raising ValueError on a length or digest mismatch."""
    fields, body = _split_header(record)
    if body[int(fields["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError(
            f"Record {fields['WARC-Record-ID']} doesn't have its stated length"
        )
    http_fields, payload = _split_header(body.removesuffix(_BLANK_LINE))
    size = int(http_fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(
            f"Record {fields['WARC-Record-ID']} doesn't have its stated payload"
        )
    return Capture(
        page_id=_page_id(fields["WARC-Record-ID"]),
        payload_bytes=size,
        payload_digest=digest,
        record_type=fields["WARC-Type"],
        refers_to=None if is_response else _page_id(fields["WARC-Refers-To"]),
        url=None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"],
        payload=payload if is_response else None,
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _page_id(record_id: str) -> int:
    return int(record_id.strip("<>").removeprefix(RECORD_ID_PREFIX))


def _header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
