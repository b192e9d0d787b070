"""Serialize and parse WARC 1.1 records of HTTP responses, one gzip member each. Serialization is deterministic."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields for the page's id and, in a revisit record, the original page's id.
_PAGE_ID = "WARC-Page-ID"
_REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
_NO_URL = "urn:x-no-url"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 4
_GZIP_WRAPPING = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or does not match its digests or manifest."""


class PageKey(NamedTuple):
    """Identifies a record among those with the same payload. ``repeat`` is a sequence number for duplicate rows."""

    page_id: int | None
    url: str | None
    repeat: int = 0

    def record_id(self, payload_digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((*self, payload_digest))).urn}>"

    def uri(self) -> str:
        return _NO_URL if self.url is None else quote(self.url, _URI_SAFE_CHARS)


def info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file."""
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{file_name}').urn}>"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Filename": file_name,
    }
    return _build_gzip_member(
        fields,
        "application/warc-fields",
        b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n",
    )


def page_record(
    page: PageKey, payload: bytes, original: PageKey | None, date: str
) -> bytes:
    """Build a response record with the payload or, if ``original`` is given, a revisit with only the HTTP header."""
    digest = _sha1(payload)
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri(),
        "WARC-Payload-Digest": digest,
        _PAGE_ID: page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri(),
            "WARC-Refers-To-Date": date,
            _REFERS_TO_PAGE_ID: original.page_id,
        }
    return _build_gzip_member(
        fields,
        "application/http; msgtype=response",
        header + _BLANK_LINE + (b"" if original else payload),
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a decompressed stream, verifying their digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record starts with {version[:20]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _sha1(block) != fields["WARC-Block-Digest"]
        ):
            raise CorruptArchiveError(
                f"The block of {fields['WARC-Record-ID']} is damaged"
            )
        if fields["WARC-Type"] in (RESPONSE, REVISIT):
            yield _parse_page(fields, block)


def _parse_page(fields: dict[str, str], block: bytes) -> dict:
    header, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == RESPONSE
    if is_response and _sha1(payload) != fields["WARC-Payload-Digest"]:
        raise CorruptArchiveError(
            f"The payload of {fields['WARC-Record-ID']} is damaged"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in (_PAGE_ID, _REFERS_TO_PAGE_ID)
    )
    return {
        "page_id": page_id,
        "url": (
            None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
        ),
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": fields["WARC-Payload-Digest"],
        "payload_bytes": (
            len(payload)
            if is_response
            else int(header.rpartition(b"Content-Length: ")[2])
        ),
        "payload": payload if is_response else None,
    }


def _build_gzip_member(
    fields: dict[str, object], content_type: str, block: bytes
) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _sha1(block),
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *[
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ],
        ]
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WRAPPING)
    return (
        compressor.compress(header.encode() + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
