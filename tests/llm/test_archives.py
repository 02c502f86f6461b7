"""Test that ARC records round-trip through WARC files. Archives and corruption are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import zlib

from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.making import create_df
from tillhouse.llm import jobs, warc
from tillhouse.llm.arc import arc_to_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"

# Every byte value, plus lines a parser would misread as headers if it ignored declared lengths.
EDGE_CASE_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://x.test/ 192.0.2.9 19990101 text/html 5\nWARC/1.1\r\n\r\n"
)


def make_arc_record(
    fields: str, block: bytes, declared_length: int | None = None
) -> bytes:
    return b"%b %d\n%b\n" % (
        fields.encode(),
        len(block) if declared_length is None else declared_length,
        block,
    )


def make_arc_v1_file(*records: bytes) -> bytes:
    version_block = (
        b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    )
    return make_arc_record(
        "filedesc://a.arc 0.0.0.0 19960923142103 text/plain", version_block
    ) + b"".join(records)


def create_archives_df(spark, *contents: bytes | None):
    rows = [
        (f"{i}.arc" if i else None, content, "extra")
        for i, content in enumerate(contents)
    ]
    return create_df(spark, "path STRING, content BINARY, payload STRING", rows)


def round_trip(spark, records, output_dir):
    warc.write_warc(records, str(output_dir))
    return warc.read_warc(warc.read_archive_files(spark, str(output_dir)))


def test_arc_v1_and_v2_round_trip_through_warc(spark, tmp_path):
    v1_file = make_arc_v1_file(
        make_arc_record(
            "http://a.test/two words/é 192.0.2.1 199611041421 text/html",
            HTTP_HEADERS + EDGE_CASE_PAYLOAD,
        ),
        make_arc_record(
            "dns:a.test 192.0.2.2 19961104142104 text/dns", b"a.test. A 192.0.2.1"
        ),
        make_arc_record("ftp://a.test/empty 0 19961104142105 no-type", b""),
    )
    checksum = hashlib.md5(HTTP_HEADERS + b"page").hexdigest()
    v2_records = [
        make_arc_record(
            "filedesc://b.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 b.arc",
            b"2 0 test\n",
        ),
        make_arc_record(
            f"http://b.test/ 192.0.2.3 19970102030405 text/html 200 {checksum} - 81 b.arc",
            HTTP_HEADERS + b"page",
        ),
    ]
    records = arc_to_warc(
        create_archives_df(
            spark, v1_file, b"".join(map(gzip.compress, v2_records)), None, b""
        )
    )
    assert collect_sorted_rows(
        records, "date", "record_type", "url", "ip_address", "content_type"
    ) == [
        ("1996-09-23T14:21:03Z", "warcinfo", None, None, "text/plain"),
        (
            "1996-11-04T14:21:00Z",
            "response",
            "http://a.test/two%20words/%C3%A9",
            "192.0.2.1",
            warc.HTTP_RESPONSE,
        ),
        ("1996-11-04T14:21:04Z", "response", "dns:a.test", "192.0.2.2", "text/dns"),
        (
            "1996-11-04T14:21:05Z",
            "resource",
            "ftp://a.test/empty",
            None,
            "application/octet-stream",
        ),
        ("1997-01-01T00:00:00Z", "warcinfo", None, None, "text/plain"),
        (
            "1997-01-02T03:04:05Z",
            "response",
            "http://b.test/",
            "192.0.2.3",
            warc.HTTP_RESPONSE,
        ),
    ]
    http_responses = records.filter(warc.http_header("server") == "old")
    assert collect_sorted_rows(
        http_responses, "payload", "payload_digest", "problem"
    ) == [
        (payload, hashlib.sha1(payload).hexdigest(), None)
        for payload in (EDGE_CASE_PAYLOAD, b"page")
    ]
    assert len(set(collect_sorted_rows(records, "record_id"))) == 6
    assert collect_sorted_rows(
        round_trip(spark, records, tmp_path / "out")
    ) == collect_sorted_rows(records)


def test_corrupt_records_are_flagged_without_data_loss(spark):
    header = "http://a.test/ 192.0.2.1 19961104142103 text/html"
    malformed_file = make_arc_v1_file(
        b"no header here\n",
        make_arc_record(header, b"sound"),
        make_arc_record(header, b"cut", 10**15),
    )
    bad_checksum_file = make_arc_record(
        "filedesc://b.arc 0 19970101 text/plain 200 - - 0 b.arc", b"2 0 test\n"
    )
    bad_checksum_file += make_arc_record(
        f"{header} 200 {'0' * 32} - 70 b.arc", b"altered"
    )
    truncated_gzip = gzip.compress(make_arc_v1_file())[:-12]
    records = arc_to_warc(
        create_archives_df(spark, malformed_file, bad_checksum_file, truncated_gzip)
    ).filter("record_type <> 'warcinfo'")
    assert collect_sorted_rows(records, "problem", "payload") == [
        (None, b"sound"),
        ("checksum", b"altered"),
        ("truncated", b"cut\n"),
        ("unparsed", b"\nno header here\n"),
        ("unparsed", truncated_gzip),
    ]


def test_duplicate_payloads_become_revisits_and_each_record_is_a_gzip_member(
    spark, tmp_path
):
    payloads = [b"x" * 1000] * 3 + [b"y" * 999] * 2 + [b"z" * 17_000_000]
    pages = [
        make_arc_record(
            f"http://a.test/{i} 192.0.2.1 1999010{i + 1} text/html",
            HTTP_HEADERS + payload,
        )
        for i, payload in enumerate(payloads)
    ]
    records = warc.with_revisits(
        arc_to_warc(create_archives_df(spark, make_arc_v1_file(*pages))), F.col("date")
    )
    result = round_trip(spark, records, tmp_path / "out").filter("url IS NOT NULL")
    assert collect_sorted_rows(
        result.select("url", "record_type", "refers_to_url", F.length("payload"))
    ) == [
        ("http://a.test/0", "revisit", "http://a.test/2", 0),
        ("http://a.test/1", "revisit", "http://a.test/2", 0),
        ("http://a.test/2", "response", None, 1000),
        ("http://a.test/3", "response", None, 999),
        ("http://a.test/4", "response", None, 999),
        ("http://a.test/5", "response", None, 17_000_000),
    ]
    assert len(set(collect_sorted_rows(result, "payload_digest", "problem"))) == 3

    members = []
    for path in (tmp_path / "out").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert [member[:10] for member in members if member] == [b"WARC/1.1\r\n"] * 7


def test_convert_archives_keeps_earliest_capture(spark, tmp_path):
    for year in (1998, 1997):
        page = make_arc_record(
            f"http://a.test/ 192.0.2.1 {year}0101 text/html", HTTP_HEADERS + b"x" * 2000
        )
        (tmp_path / f"{year}.arc.gz").write_bytes(gzip.compress(make_arc_v1_file(page)))
    index = jobs.convert_archives(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_rows(
        index.dropna(subset="url"), "date", "record_type", "refers_to_date"
    ) == [
        ("1997-01-01T00:00:00Z", "response", None),
        ("1998-01-01T00:00:00Z", "revisit", "1997-01-01T00:00:00Z"),
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    records = warc.with_revisits(arc_to_warc(create_archives_df(spark)), F.col("date"))
    assert collect_sorted_rows(round_trip(spark, records, tmp_path / "out")) == []
