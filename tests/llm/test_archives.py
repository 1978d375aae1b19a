"""Tests for ARC-to-WARC conversion and read-back. All captures and corruption are synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib

from fleetlens.llm.arc import parse_arc, to_warc_records
from fleetlens.llm.jobs import convert_archives
from fleetlens.llm.warc import mark_revisits, read_warc, write_warc
from tests.llm.corpus import make_df

FILES_SCHEMA = "path string, content binary"
HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
# Contains every byte value, plus lines that resemble ARC and WARC record headers.
EDGE_CASE_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://x/ 1.2.3.4 19990101000000 a/b 3\nabc\r\n\r\nWARC/1.1\r\n"
)


def record(
    url: str, block: bytes, version: int = 1, date: str = "19961104142103", length=None
):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    header = f"{url} 192.0.2.7 {date} text/html{v2_fields} {length or len(block)}\n"
    return header.encode() + block + b"\n"


def make_arc_file(version: int, *records: bytes) -> bytes:
    description = f"{version} 0 Archive\nURL IP-address and so on\n".encode()
    return record("filedesc://old.arc", description, version) + b"".join(records)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def test_arc_v1_and_v2_records_round_trip_through_warc(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    v1_file = make_arc_file(
        1,
        record("http://a/x y", HTTP_OK_HEADER + EDGE_CASE_PAYLOAD),
        record("ftp://a/f", EDGE_CASE_PAYLOAD),
    )
    v2_records = [
        make_arc_file(2),
        record(
            "http://b/", b"HTTP/1.0 200 OK\n\n" + EDGE_CASE_PAYLOAD, 2, "20010203040506"
        ),
        record("dns:b", b"b. 60 IN A 192.0.2.7", 2, "200102030405"),
        record("http://b/large", HTTP_OK_HEADER + bytes(17 << 20), 2),
    ]
    (tmp_path / "arc/1.arc").write_bytes(v1_file)
    (tmp_path / "arc/2.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    assert convert_archives(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc")
    ).isEmpty()

    warc_rows = read_warc(spark, str(tmp_path / "warc")).collect()
    rows_by_url = {row.url: row for row in warc_rows}
    assert sorted((row.url or "", row.record_type, row.date) for row in warc_rows) == [
        ("", "warcinfo", "1996-11-04T14:21:03Z"),
        ("", "warcinfo", "1996-11-04T14:21:03Z"),
        ("dns:b", "response", "2001-02-03T04:05:00Z"),
        ("ftp://a/f", "resource", "1996-11-04T14:21:03Z"),
        ("http://a/x%20y", "response", "1996-11-04T14:21:03Z"),
        ("http://b/", "revisit", "2001-02-03T04:05:06Z"),
        ("http://b/large", "response", "1996-11-04T14:21:03Z"),
    ]
    original = rows_by_url["http://a/x%20y"]
    revisit = rows_by_url["http://b/"]
    assert (original.http_headers, original.payload) == (
        HTTP_OK_HEADER,
        EDGE_CASE_PAYLOAD,
    )
    assert (
        original.payload_digest == revisit.payload_digest == digest(EDGE_CASE_PAYLOAD)
    )
    assert (revisit.refers_to, revisit.refers_to_date) == (
        original.record_id,
        original.date,
    )
    assert (revisit.http_headers, revisit.payload) == (b"HTTP/1.0 200 OK\n\n", b"")
    assert len(rows_by_url["http://b/large"].payload) == 17 << 20
    assert all(
        row.block_digest == digest(row.http_headers + row.payload) for row in warc_rows
    )
    uuid_name = f"1.arc {len(make_arc_file(1))} http://a/x y {original.date} {digest(EDGE_CASE_PAYLOAD)}"
    assert original.record_id == f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"

    files = (tmp_path / "warc").glob("*.warc.gz")
    members = [
        member
        for file in files
        for member in split_members(file.read_bytes())
        if member
    ]
    assert len(members) == 7
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )


def test_reports_corrupt_records_without_dropping_valid_ones(spark):
    valid_records = [
        record(f"http://a/{n}", HTTP_OK_HEADER + b"fine") for n in range(4)
    ]
    corrupt_file = make_arc_file(
        1,
        *[record("http://a/long", b"abc", length=20), valid_records[0]],
        *[record("http://a/short", b"abcdef", length=2), valid_records[1]],
        *[record("http://a/date", b"abc", date="19961399000000"), valid_records[2]],
        *[
            b"noise\nmore noise\n",
            valid_records[3],
            record("http://a/cut", b"abcdef")[:-4],
        ],
    )
    files = [
        ("a", corrupt_file),
        ("b", gzip.compress(make_arc_file(1))[:-12]),
        ("c", b""),
        (None, None),
    ]
    parsed_rows = parse_arc(
        make_df(spark, files, FILES_SCHEMA).selectExpr("*", "1 AS url")
    ).collect()
    sorted_rows = sorted(
        (row for row in parsed_rows if row.path == "a"), key=lambda row: row.offset
    )
    assert [row.url for row in sorted_rows[2::2]] == [f"http://a/{n}" for n in range(4)]
    assert [bool(row.error) for row in sorted_rows] == [False, True] * 5
    assert all(
        corrupt_file[row.offset :].startswith(row.url.encode())
        for row in sorted_rows[::2]
    )
    assert {row.path for row in parsed_rows if row.error} == {"a", "b"}


def test_mark_revisits_handles_ties_small_payloads_and_duplicate_files(spark):
    captures = [
        record("http://a/", HTTP_OK_HEADER + payload)
        for payload in [b"shared"] * 3 + [b"", b""]
    ]
    records = to_warc_records(
        parse_arc(
            make_df(spark, [("a", make_arc_file(1, *captures))] * 2, FILES_SCHEMA)
        )
    )
    records = records.selectExpr("*", "7 AS key", "7 AS record")
    marked_rows = mark_revisits(records, min_bytes=1).collect()
    assert {(row.key, row.record) for row in marked_rows} == {(7, 7)}
    duplicates = [row for row in marked_rows if row.payload_digest == digest(b"shared")]
    original_id = min(row.record_id for row in duplicates)
    assert (
        sorted(row.refers_to or "" for row in duplicates)
        == [""] * 2 + [original_id] * 4
    )
    empty_record_types = [
        row.record_type for row in marked_rows if row.payload_digest == digest(b"")
    ]
    assert empty_record_types == ["response"] * 4


def test_empty_input_produces_empty_archive(spark, tmp_path):
    records = to_warc_records(parse_arc(make_df(spark, [], FILES_SCHEMA)))
    write_warc(mark_revisits(records), str(tmp_path / "w"))
    assert read_warc(spark, str(tmp_path / "w")).collect() == []
