"""Convert archives in the ARC format, versions 1 and 2, to WARC records.

An ARC record starts with a header line of space-separated fields, the last of which is the length
of the block that follows. A file's first record declares the version, which determines the fields.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame

from tillhouse.llm.warc import (
    HTTP_RESPONSE,
    Record,
    open_archive,
    read_records,
    split_http,
)

_COMMON_FIELDS = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,14}) (?P<type>\S.*?)"
_VERSION_2_FIELDS = rb" (?P<status>\d{3}|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<file>\S+)"
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"

HEADER_LINES = {
    b"1": re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    b"2": re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD),
}

_VERSION_RECORD_PREFIX = b"filedesc:"
_NULL_MARKERS = (b"-", b"0", b"0.0.0.0", b"no-type")
_DEFAULT_DATE = b"19700101"
_READ_BYTES = 1 << 24


def arc_to_warc(archives: DataFrame) -> DataFrame:
    """Convert each ARC record to a WARC record in the schema that `warc.write_warc` expects.

    The version record becomes `warcinfo`, HTTP and DNS responses become `response`, and all others
    become `resource`. Ids are derived from the archive path, record offset and content, so they are
    stable across reruns and duplicate archive rows. Null or empty content yields no records, and a
    null path is allowed. Blocks of any length are converted in full, other columns are ignored, and
    empty input produces no rows.

    Corrupt data is preserved and flagged in `problem`. A block that is truncated or fails its
    checksum is converted as is, and lines outside any record become a `metadata` record. If a gzip
    stream is truncated, the readable records are followed by the whole file as a `metadata` record.

    Args:
        archives: each file's `path` and `content` (plain or gzipped), as returned by
            `warc.read_archive_files`.
    """
    return read_records(archives, _parse_records_with_recovery)


def _parse_records_with_recovery(path: str, content: bytes) -> Iterator[Record]:
    try:
        yield from _parse_records(path, content)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield from _wrap_unparsed_bytes(path, len(content), _DEFAULT_DATE, content)


def _parse_records(path: str, content: bytes) -> Iterator[Record]:
    stream = open_archive(content)
    version = b"1"
    date = _DEFAULT_DATE
    offset, unparsed = 0, bytearray()
    while line := stream.readline():
        if line.startswith(_VERSION_RECORD_PREFIX):
            version = stream.peek(1)[:1]
        header = (
            HEADER_LINES[version].fullmatch(line) if version in HEADER_LINES else None
        )
        if header:
            yield from _wrap_unparsed_bytes(path, offset, date, unparsed)
            block, length = bytearray(), int(header["length"])
            while chunk := stream.read(min(length - len(block), _READ_BYTES)):
                block += chunk
            yield _to_warc_record(path, offset, header.groupdict(), bytes(block))
            date = header["date"]
            offset = offset + len(block)
            unparsed = bytearray()
        else:
            unparsed += line
        offset += len(line)
    yield from _wrap_unparsed_bytes(path, offset, date, unparsed)


def _to_warc_record(
    path: str, offset: int, header: dict[str, bytes], block: bytes
) -> Record:
    url = header["url"]
    declared_type = _parse_optional_field(header["type"]) or "application/octet-stream"
    http_head, payload = split_http(block)
    if url.startswith(_VERSION_RECORD_PREFIX):
        record_type = "warcinfo"
        content_type = declared_type
        url = None
    elif http_head:
        record_type = "response"
        content_type = HTTP_RESPONSE
    else:
        record_type = "response" if url.startswith(b"dns:") else "resource"
        content_type = declared_type

    problem = None
    if len(block) < int(header["length"]):
        problem = "truncated"
    elif re.fullmatch(
        rb"[0-9a-f]{32}", checksum := header.get("checksum", b"").lower()
    ):
        md5s = (
            hashlib.md5(part, usedforsecurity=False).hexdigest()
            for part in (block, payload)
        )
        problem = None if checksum.decode() in md5s else "checksum"

    digest = hashlib.sha1(payload).hexdigest()
    return Record(
        record_id=_make_record_id(path, offset, http_head, digest),
        record_type=record_type,
        date=_to_warc_date(header["date"]),
        url=url
        and re.sub(rb"[^!-~]", lambda m: b"%" + base64.b16encode(m[0]), url).decode(),
        ip_address=_parse_optional_field(header["ip"]) if url else None,
        content_type=content_type,
        http_head=http_head,
        payload=payload,
        payload_digest=digest,
        problem=problem,
    )


def _wrap_unparsed_bytes(
    path: str, end: int, date: bytes, unparsed: bytes
) -> Iterator[Record]:
    if unparsed.strip():
        digest = hashlib.sha1(unparsed).hexdigest()
        yield Record(
            record_id=_make_record_id(path, end - len(unparsed), b"", digest),
            record_type="metadata",
            date=_to_warc_date(date),
            content_type="application/octet-stream",
            payload=bytes(unparsed),
            payload_digest=digest,
            problem="unparsed",
        )


def _make_record_id(
    path: str, offset: int, http_head: bytes, payload_digest: str
) -> str:
    return uuid5(
        NAMESPACE_URL, f"{path}#{offset}:{payload_digest}".encode() + http_head
    ).urn


def _to_warc_date(arc_date: bytes) -> str:
    """Format an ARC date (UTC) as ISO 8601, zero-filling time fields omitted by early crawlers."""
    return "{}{}-{}-{}T{}:{}:{}Z".format(
        *re.findall("..", arc_date.decode().ljust(14, "0"))
    )


def _parse_optional_field(field: bytes) -> str | None:
    return None if field in _NULL_MARKERS else " ".join(field.decode("latin-1").split())
