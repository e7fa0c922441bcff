"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500)."""

from base64 import b32decode, b32encode
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, "
    "payload_digest string, refers_to_record string, payload binary"
)

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _BLANK_LINE
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


class Record(NamedTuple):
    """A WARC record for one capture. ``payload_digest`` is a hex SHA-1; revisits have a digest but no ``payload``."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    date: str
    payload_digest: str
    refers_to_record: str | None
    payload: bytes | None


def format_record(record: Record) -> bytes:
    """Serialize a record to bytes. Invalid URI characters in the URL, such as line breaks, are percent-encoded."""
    block = _HTTP_HEAD + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": record.date,
        "WARC-Target-URI": quote(record.url or _PLACEHOLDER_URL, safe=_URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(record.payload_digest)).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if record.record_type == REVISIT else None,
        "WARC-Refers-To": record.refers_to_record and f"<{record.refers_to_record}>",
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return _VERSION + header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_records(data: bytes) -> Iterator[Record]:
    """Parse complete, concatenated WARC records and yield the responses and revisits.

    Raises ``ValueError`` on unexpected bytes between records.
    """
    position = 0
    while position < len(data):
        if not data.startswith(_VERSION, position):
            raise ValueError(f"no WARC record starts at byte {position}")
        block_start = data.index(_BLANK_LINE, position) + len(_BLANK_LINE)
        lines = data[position + len(_VERSION) : block_start].decode().split("\r\n")
        fields = {
            name.lower(): value.strip(" <>")
            for name, _, value in (line.partition(":") for line in lines)
        }
        block_end = block_start + int(fields["content-length"])
        if not data.startswith(_BLANK_LINE, block_end):
            raise ValueError(
                f"the WARC record at byte {position} does not have its stated length"
            )
        position = block_end + len(_BLANK_LINE)

        if (record_type := fields["warc-type"]) in (RESPONSE, REVISIT):
            yield Record(
                fields["warc-record-id"],
                record_type,
                int(fields["page-id"]) if "page-id" in fields else None,
                (
                    None
                    if fields["warc-target-uri"] == _PLACEHOLDER_URL
                    else fields["warc-target-uri"]
                ),
                fields["warc-date"],
                b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex(),
                fields.get("warc-refers-to"),
                (
                    data[block_start:block_end].partition(_BLANK_LINE)[2]
                    if record_type == RESPONSE
                    else None
                ),
            )
