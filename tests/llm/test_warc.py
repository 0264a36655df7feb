"""Tests for WARC archives and capture assembly. All pages, records and file corruption are synthetic."""

import gzip
import zlib
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carewalk.llm.captures import assemble_captures
from carewalk.llm.queries import archive_round_trip
from carewalk.llm.warc import list_archives, read_records, write_archives
from tests.llm.support import assert_matches_reference_sql, with_conflicting_columns
from tests.support import assert_rows_equal, data_dir

LARGE = "é" * 500
TRAP = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "http://a.example/x?y#z", LARGE),
    (2, "http://b.example", LARGE),
    (3, None, LARGE),
    (4, "http://c.example/ü\r\nWARC-Type: request", "x" * 999),
    (5, "", "x" * 999),
    (6, "http://d.example", None),
    (7, "http://d.example", ""),
    (8, "http://e.example", TRAP),
    (9, "http://f.example", "long " * 1_000_000),
]


def make_pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_warc_record(record_type, record_id, *headers, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_payloads(spark, many_tasks, tmp_path):
    archive_dir = str(tmp_path / "new folder 100%")
    rows = [*PAGES, (None, "http://g.example", LARGE)]
    write_archives(
        with_conflicting_columns(make_pages(spark, [*rows, PAGES[0], PAGES[2]])),
        archive_dir,
    )
    captures = assemble_captures(
        read_records(list_archives(spark, archive_dir))
    ).collect()

    actual = []
    for capture in captures:
        (request,), (metadata,) = capture.requests, capture.metadata
        assert request.target_uri == metadata.target_uri == capture.response.target_uri
        payload = (capture.original or capture.response).payload.decode()
        actual.append(
            (metadata.fields.get("page-id"), capture.response.record_type, payload)
        )
    record_types = dict.fromkeys([None, 1, 2], "revisit")
    assert_rows_equal(
        actual,
        [
            (
                page_id and str(page_id),
                record_types.get(page_id, "response"),
                html or "",
            )
            for page_id, _, html in rows
        ],
    )


def test_writes_each_record_as_gzip_member_in_warc_format(spark, output):
    timestamp = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    (archive,) = write_archives(
        make_pages(spark, [(1, "http://a.example/x?y#z", "abc")]), output, timestamp
    ).collect()
    data = Path(archive.path).read_bytes()
    members = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data).decode())
        data = decompressor.unused_data

    prefixes = [
        f"WARC/1.1\r\nWARC-Type: {record_type}\r\n"
        for record_type in ("warcinfo", "response", "request", "metadata")
    ]
    assert all(
        member.startswith(prefix)
        for member, prefix in zip(members, prefixes, strict=True)
    )
    assert all("WARC-Date: 2025-01-02T03:04:05Z\r\n" in member for member in members)
    assert (
        "WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n" in members[1]
    )
    assert members[1].endswith("Content-Length: 3\r\n\r\nabc\r\n\r\n")
    assert "GET /x?y HTTP/1.1\r\nHost: a.example\r\n" in members[2]
    assert [path.name for path in Path(output).iterdir()] == [Path(archive.path).name]


def test_joins_third_party_records_across_files(spark, many_tasks, tmp_path):
    def concurrent_to_header(record_id):
        return f"WARC-Concurrent-To:\r\n <{record_id}>"

    first_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "ask-1"),
        make_warc_record("metadata", "note-2", concurrent_to_header("ask-2")),
        make_warc_record("response", "answer-2"),
        make_warc_record("request", "ask-3", concurrent_to_header("lost")),
        make_warc_record("resource", "alone"),
    ]
    second_records = [
        make_warc_record(
            "response",
            "answer-1",
            concurrent_to_header("ask-1"),
            concurrent_to_header("note-1b"),
        ),
        make_warc_record("metadata", "note-1b"),
        make_warc_record(
            "metadata",
            "note-1a",
            concurrent_to_header("answer-1"),
            concurrent_to_header("ask-1"),
        ),
        make_warc_record("request", "ask-2", concurrent_to_header("answer-2")),
        make_warc_record("metadata", "note-3", concurrent_to_header("lost")),
        make_warc_record("request", "ask-1"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_records)))

    records = read_records(list_archives(spark, str(tmp_path))).drop("payload")
    captures = assemble_captures(
        with_conflicting_columns(records, "record", "response")
    )
    assert_rows_equal(
        captures.select(
            "capture_id",
            "response.record_id",
            "requests.record_id",
            "metadata.record_id",
        ),
        [
            ("answer-1", "answer-1", ["ask-1"], ["note-1a", "note-1b"]),
            ("answer-2", "answer-2", ["ask-2"], ["note-2"]),
            ("lost", None, ["ask-3"], ["note-3"]),
            ("alone", "alone", [], []),
        ],
    )


def test_splits_large_capture_across_rows(spark):
    metadata_ids = [f"note-{i:03}" for i in range(300)]
    rows = [("answer", "response", None, None), (None, "request", [None], None)]
    rows += [(record_id, "metadata", ["answer"], None) for record_id in metadata_ids]
    schema = "record_id string, record_type string, concurrent_to array<string>, refers_to string"
    parts = assemble_captures(
        spark.createDataFrame(rows, schema), records_per_row=50
    ).collect()
    assert sorted((part.capture_id, part.part) for part in parts) == [
        ("answer", i) for i in range(6)
    ]
    assert (
        sorted(record.record_id for part in parts for record in part.metadata)
        == metadata_ids
    )


@pytest.mark.parametrize(
    "damage",
    [
        b"junk",
        b"WARC/1.0\r\nContent-Length: x\r\n\r\n",
        b"WARC/1.0\r\nContent-Length: 99999999999\r\n\r\nab",
    ],
)
def test_corrupt_archive_yields_preceding_records_and_error_row(
    spark, tmp_path, damage
):
    (tmp_path / "plain.warc").write_bytes(make_warc_record("resource", "a") + damage)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_warc_record("resource", "b")) + gzip.compress(damage)[:-9]
    )
    records = read_records(list_archives(spark, str(tmp_path))).selectExpr(
        "record_id", "error IS NOT NULL"
    )
    assert_rows_equal(records, [("a", False), ("b", False), (None, True), (None, True)])


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_round_trip_report_matches_reference_sql_on_edge_cases(spark, tmp_path, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, tmp_path / "pages.parquet")
    assert_matches_reference_sql(
        archive_round_trip(spark, str(tmp_path)),
        "archive_round_trip",
        str(tmp_path),
        "pages",
    )


def test_round_trip_report_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert_matches_reference_sql(
        archive_round_trip(spark, folder), "archive_round_trip", folder, "pages"
    )
