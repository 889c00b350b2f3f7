"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records."""

import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_NOT_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Unique key for a record. ``repeat`` counts earlier captures that are otherwise identical."""

    url: str | None
    page_id: int | None
    content_hash: bytes
    repeat: int = 0

    @property
    def record_id(self) -> str:
        """Deterministic record ID, stable across runs."""
        name = (
            f"{self.target_uri} {self.page_id} {self.content_hash.hex()} {self.repeat}"
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    @property
    def target_uri(self) -> str:
        """The URL, percent-encoded to prevent header injection."""
        return _NOT_IN_URI.sub(lambda match: quote(match[0]), self.url or _NO_URL)


def format_record(
    capture: Capture, payload: bytes, original: Capture | None, warc_date: str
) -> bytes:
    """Serialize ``payload`` as a response record, or as a revisit if ``original`` is given."""
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    block = http_headers.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": capture.target_uri,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target_uri,
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{headers}\r\n".encode(), block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the pages in an uncompressed archive, raising on truncated or corrupt records."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {version[:40]!r}."
            )
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(4) != _BLANK_LINE or _digest(block) != fields.get(
            "WARC-Block-Digest"
        ):
            raise ValueError(f"Record {fields.get('WARC-Record-ID')} is damaged.")
        yield _parse_page(fields, block)


def _parse_page(fields: dict[str, str], block: bytes) -> dict:
    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} is damaged."
        )
    return {
        "page_id": get_int_field("WARC-Page-ID"),
        "url": (
            None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
        ),
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers.rpartition(b" ")[2])
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": get_int_field("WARC-Refers-To-Page-ID"),
        "refers_to_record": fields.get("WARC-Refers-To"),
    }


def _digest(content: bytes) -> str:
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"
