"""Read and write WARC 1.1 archives (ISO 28500), and deduplicate payloads using revisit records.

A records DataFrame has one column per `Record` field. I/O uses Spark's built-in sources and sinks,
so any file system is supported and failed tasks leave no partial files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.operators.joins import fits_broadcast
from tillhouse.sources import files
from tillhouse.sources.scratch import distilled, materialize

HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Approximate chunk size for transferring records between Spark and Python.
CHUNK_BYTES = 1 << 20


class Record(NamedTuple):
    """A WARC record. Its content block is the optional `http_head` followed by the `payload`.

    Attributes:
        payload_digest: Hex-encoded SHA-1 of the payload. A revisit has no payload and carries the
            digest of the record it `refers_to`.
        problem: The type of corruption, if any.
    """

    record_id: str
    record_type: str
    date: str
    content_type: str | None
    payload_digest: str
    url: str | None = None
    ip_address: str | None = None
    http_head: bytes = b""
    payload: bytes = b""
    refers_to: str | None = None
    refers_to_url: str | None = None
    refers_to_date: str | None = None
    problem: str | None = None


# Maps `Record` fields to WARC header names.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
    "problem": "X-Source-Problem",
}
_REFERENCE_FIELDS = ("refers_to", "refers_to_url", "refers_to_date")
_BRACKETED_FIELDS = ("record_id", "refers_to")
_BLOCK_FIELDS = ("http_head", "payload")
_SCHEMA = pa.schema(
    {
        name: pa.binary() if name in _BLOCK_FIELDS else pa.string()
        for name in Record._fields
    }
)


def with_revisits(
    records: DataFrame, precedence: Column, min_bytes: int = 1000
) -> DataFrame:
    """Deduplicate responses by payload, keeping one original and converting the rest to revisits.

    Corrupt records are left unchanged, as are payloads under `min_bytes`, where a revisit saves no
    space. The aggregation uses digests rather than payloads. Its result is joined back on record
    ID, and is broadcast when small enough to avoid shuffling the payloads.

    Args:
        precedence: The response with the highest value is kept as the original. Ties go to the
            highest record ID, and nulls rank lowest.
    """

    def build_references() -> DataFrame:
        original = F.struct(precedence.alias("precedence"), "record_id", "url", "date")
        captures = materialize(
            records.where("record_type = 'response' AND problem IS NULL")
            .where(F.length("payload") >= min_bytes)
            .select("record_id", "payload_digest", original.alias("original"))
        )
        originals = captures.groupBy("payload_digest").agg(
            F.max("original").alias("original")
        )
        return (
            captures.drop("original")
            .join(materialize(originals), "payload_digest")
            .where("record_id <> original.record_id")
            .select("record_id", "original.record_id", "original.url", "original.date")
            .toDF("record_id", *[f"new_{name}" for name in _REFERENCE_FIELDS])
            .distinct()
        )

    references = distilled(records.sparkSession, build_references)
    if fits_broadcast(references):
        references = F.broadcast(references)
    updates = {"record_type": F.lit("revisit"), "payload": F.lit(b"")}
    updates |= {name: F.col(f"new_{name}") for name in _REFERENCE_FIELDS}
    return (
        records.select(*Record._fields)
        .join(references, "record_id", "left")
        .withColumns(
            {name: F.nvl2("new_refers_to", new, name) for name, new in updates.items()}
        )
        .select(*Record._fields)
    )


def write_warc(
    records: DataFrame, out_dir: str, max_file_mb: int = 32, level: int = 1
) -> None:
    """Write records to `.warc.gz` files in a new directory, one gzip member per record.

    Args:
        max_file_mb: Approximate maximum file size. Spark reads each file as a single value.
        level: The gzip compression level, from 1 (fastest) to 9 (smallest).
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (Record(*values) for batch in batches for values in _iter_rows(batch))
        members = (
            zlib.compress(_serialize_record(record), level, wbits=31) for record in rows
        )
        for chunk in _iter_chunks(members, len):
            if chunk[-1][-1]:
                chunk.append(zlib.compress(b"", wbits=31))
            yield pa.record_batch({"chunk": [b"".join(chunk)[:-1]]})

    # The text sink accepts arbitrary bytes but appends a separator to each row. A gzip member under
    # 16 MB ends in a zero byte, so each row omits that byte and the separator restores it.
    chunks = records.select(*Record._fields).mapInArrow(
        compress_batches, "chunk binary"
    )
    writer = chunks.select(F.col("chunk").cast("string")).write
    writer.option("maxRecordsPerFile", max_file_mb).text(out_dir, "none", lineSep="\0")

    spark = records.sparkSession
    file_system, part_glob = files.resolve_hadoop_path(
        spark, files.build_glob_pattern(out_dir, "part-*.txt")
    )
    for part_file in file_system.globStatus(part_glob):
        name = part_file.getPath().getName().removesuffix(".txt")
        _, target = files.resolve_hadoop_path(
            spark, files.join(out_dir, f"{name}.warc.gz")
        )
        if not file_system.rename(part_file.getPath(), target):
            raise OSError(f"could not give {name} in {out_dir} its final name")


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `path` and binary `content` of each file in a directory."""
    return spark.read.format("binaryFile").load(input_dir).select("path", "content")


def read_warc(archives: DataFrame) -> DataFrame:
    """Parse records from plain or gzipped WARC files, as returned by `read_archive_files`.

    Payload digests are recomputed. If a block fails its SHA-1 check, `problem` is set to `digest`.
    """
    return read_records(archives, _parse_records)


def read_records(
    archives: DataFrame, parse: Callable[[str, bytes], Iterator[Record]]
) -> DataFrame:
    """Extract records from each file with `parse`, buffering one chunk of records per task."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for file in _iter_rows(batch)
            for record in parse(*file)
        )
        for chunk in _iter_chunks(records, lambda record: len(record.payload) + 1024):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=_SCHEMA
            )

    non_null_archives = archives.select("path", "content").where(
        F.col("content").isNotNull()
    )
    return non_null_archives.mapInArrow(parse_batches, from_arrow_schema(_SCHEMA))


def http_header(name: str) -> Column:
    """Extract a header value from `http_head`, or null if it is missing or empty."""
    pattern = rf"(?im)^{re.escape(name)}:[ \t]*(.*?)[ \t]*$"
    return F.nullif(
        F.regexp_extract(F.decode("http_head", "ISO-8859-1"), pattern, 1), F.lit("")
    )


def open_archive(content: bytes) -> io.BufferedReader:
    """Open file content as a byte stream, decompressing on read if it is gzipped."""
    raw = io.BytesIO(content)
    return io.BufferedReader(
        gzip.GzipFile(fileobj=raw) if content.startswith(b"\x1f\x8b") else raw
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP head (with its blank line; empty if not a response) and body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = re.search(rb"\n\r?\n", block)
    end = blank_line.end() if blank_line else len(block)
    return block[:end], block[end:]


def _serialize_record(record: Record) -> bytes:
    block = record.http_head + record.payload
    headers = {
        header: f"<{value}>" if field in _BRACKETED_FIELDS else value
        for field, header in _HEADERS.items()
        if (value := getattr(record, field)) is not None
    }
    if record.record_type == "revisit":
        headers["WARC-Profile"] = REVISIT_PROFILE
    if record.problem == "truncated":
        headers["WARC-Truncated"] = "unspecified"
    if record.record_type not in ("warcinfo", "metadata"):
        headers["WARC-Payload-Digest"] = _format_digest(
            bytes.fromhex(record.payload_digest)
        )
    headers["WARC-Block-Digest"] = _format_digest(hashlib.sha1(block).digest())
    headers["Content-Length"] = len(block)
    lines = "".join(f"{header}: {value}\r\n" for header, value in headers.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _parse_records(path: str, content: bytes) -> Iterator[Record]:
    stream = open_archive(content)
    for first_line in filter(bytes.strip, stream):
        if not first_line.startswith(b"WARC/"):
            raise ValueError(
                f"{path}: expected a WARC record, found {first_line[:40]!r}"
            )
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))

        fields = {
            field: headers.get(header.lower()) for field, header in _HEADERS.items()
        }
        fields |= {
            field: fields[field].strip("<>")
            for field in _BRACKETED_FIELDS
            if fields[field]
        }
        is_http = (fields["content_type"] or "").startswith("application/http")
        http_head, payload = split_http(block) if is_http else (b"", block)
        expected_digest = _parse_digest(headers.get("warc-block-digest"))
        if expected_digest not in (None, hashlib.sha1(block).digest()):
            fields["problem"] = "digest"
        if fields["record_type"] == "revisit":
            digest = _parse_digest(headers.get("warc-payload-digest")) or b""
        else:
            digest = hashlib.sha1(payload).digest()
        yield Record(
            **fields, http_head=http_head, payload=payload, payload_digest=digest.hex()
        )


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _parse_digest(value: str | None) -> bytes | None:
    match = re.fullmatch("sha1:([A-Z2-7]{32})", value or "")
    return base64.b32decode(match[1]) if match else None


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield a batch's rows, copying about `CHUNK_BYTES` out of Arrow at a time."""
    step = max(len(batch) * CHUNK_BYTES // max(batch.nbytes, 1), 1)
    for start in range(0, len(batch), step):
        columns = batch.slice(start, step).columns
        yield from zip(*(column.to_numpy(zero_copy_only=False) for column in columns))


def _iter_chunks[Item](
    items: Iterable[Item], size_fn: Callable[[Item], int]
) -> Iterator[list[Item]]:
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= CHUNK_BYTES:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk
