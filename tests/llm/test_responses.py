"""Tests for decoding pages from archived HTTP responses. Both valid and corrupt responses are synthetic."""

import gzip
import zlib

import pyarrow as pa

from carewalk.llm.main_text import extract_main_text
from carewalk.llm.responses import decode_pages
from carewalk.llm.warc import RECORD_COLUMNS, list_archives, read_records
from tests.llm.test_warc import make_warc_record
from tests.support import assert_rows_equal, get_physical_plan

PAGE = "<p>Un café, 2 €.</p>"
BODY = PAGE.encode()


def encode_chunked(body):
    chunks = [body[start : start + 11] for start in range(0, len(body), 11)]
    return b"".join(
        b"%X;note\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def decoded(spark, responses, **options):
    """Decode (headers, body) pairs and return the pages keyed by input index."""
    rows = [
        {
            "record_id": str(i),
            "record_type": "response",
            "http_headers": f"HTTP/1.1 200 OK\r\n{headers}",
            "payload": body,
        }
        for i, (headers, body) in enumerate(responses)
    ]
    records = spark.createDataFrame(rows, RECORD_COLUMNS).selectExpr(
        "*", "0 AS html", "0 AS status", "0 AS codings"
    )
    pages = decode_pages(records, **options)
    assert "Exchange" not in get_physical_plan(pages)
    return {int(page.record_id): page for page in pages.collect()}


def test_decodes_charsets_and_content_and_transfer_encodings(spark):
    responses = [
        ("Content-Type: text/html", BODY),
        ("Content-Type: text/html", BODY),
        ("Content-Encoding: none", PAGE.encode("cp1252")),
        ('content-type: TEXT/HTML; charset="ISO-8859-1"', PAGE.encode("cp1252")),
        ("Content-Type: text/html; charset=iso-8859-15", PAGE.encode("iso-8859-15")),
        ("Content-Type: text/html; charset=latin1", PAGE.encode("utf-16")),
        ("Content-Type: text/html; charset=zlib", BODY),
        ("Transfer-Encoding: chunked", encode_chunked(BODY)),
        ("Transfer-Encoding: chunked", BODY),
        (
            "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
            encode_chunked(gzip.compress(BODY)),
        ),
        ("Content-Encoding: deflate", zlib.compress(BODY)),
        (
            "Content-Encoding: zstd, br",
            pa.compress(pa.compress(BODY, "zstd"), "brotli", asbytes=True),
        ),
        ("X-Crawler-Content-Encoding: gzip", BODY),
    ]
    assert {
        i: page.html for i, page in decoded(spark, responses).items()
    } == dict.fromkeys(range(len(responses)), PAGE)


def test_edge_case_payloads_do_not_affect_other_rows(spark):
    meta_charset_page = '<meta charset="koi8-r">Привет'
    long_page = PAGE * 200_000
    cases = [
        ("", meta_charset_page.encode("koi8-r"), meta_charset_page),
        ("", long_page.encode(), long_page),
        ("Content-Encoding: gzip", None, ""),
        ("Content-Encoding: gzip", gzip.compress(BODY)[:-12], None),
        ("Content-Encoding: gzip", gzip.compress(bytes(1001)), None),
        ("Transfer-Encoding: chunked", encode_chunked(BODY)[:25], None),
    ]
    pages = decoded(spark, [case[:2] for case in cases], max_unpacked_bytes=1000)
    assert [pages[i].html for i in range(len(cases))] == [case[2] for case in cases]
    assert all((page.html is None) == bool(page.error) for page in pages.values())
    assert (
        decoded(spark, [("Content-Type: image/png", BODY)]) == decoded(spark, []) == {}
    )


def test_extracts_main_text_from_warc_archive(spark, tmp_path):
    block = b"HTTP/1.1 404 Not Found\r\nContent-Encoding: gzip\r\n\r\n" + gzip.compress(
        BODY
    )
    headers = ["WARC-Target-URI: http://a.example", "Content-Type: application/http"]
    records = [
        make_warc_record(record_type, f"urn:{record_type}", *headers, block=block)
        for record_type in ("request", "response")
    ]
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(
            [*records, make_warc_record("response", "urn:dns", block=b"a.example")]
        )
    )
    texts = extract_main_text(
        decode_pages(read_records(list_archives(spark, str(tmp_path))))
    )
    assert_rows_equal(
        texts.select("url", "status", "text"),
        [("http://a.example", 404, "Un café, 2 €.")],
    )
