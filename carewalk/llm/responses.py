"""Decode web pages from archived HTTP responses. Crawlers store bodies as sent: chunked, compressed and encoded."""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carewalk.llm.texts import SLICE_BYTES, text_slices

_PAGE_COLUMNS = (
    "record_id string, url string, date string, status int, html string, error string"
)
# Arrow codec for each HTTP content encoding. The gzip codec also reads the zlib format.
_CODECS = {
    "br": "brotli",
    "deflate": "gzip",
    "gzip": "gzip",
    "x-gzip": "gzip",
    "zstd": "zstd",
}
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_BE: "utf-16",
    codecs.BOM_UTF16_LE: "utf-16",
}
# Charsets that browsers decode using a superset.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}
# Ignore UTF-16 declarations: a meta tag that is readable as ASCII cannot be in UTF-16.
_META_CHARSET = re.compile(
    rb"<meta[^<>]*?charset\s*=[\s\"']*(?!utf-16)([\w.:-]+)", re.IGNORECASE
)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


def decode_pages(records: DataFrame, max_unpacked_bytes: int = 128 << 20) -> DataFrame:
    """Return the `record_id`, `url`, `date`, HTTP `status` and `html` of each web page response from `read_records`.

    A response is a page if its media type is HTML or missing. Bodies are dechunked and decompressed. The charset is
    taken from the byte order mark, the headers or a meta tag, in that order, falling back to UTF-8 if valid and
    Windows-1252 otherwise. Undecodable bytes become U+FFFD, and a null body is treated as empty.

    If a body is corrupt or decompresses to more than `max_unpacked_bytes`, its row is kept with a null `html` and
    an `error` message. Pages are never truncated, and no shuffle is required.
    """
    content_type = _get_header("content-type")
    responses = records.where(
        (F.col("record_type") == "response")
        & content_type.rlike(r"^(text/html|application/xhtml\+xml|$)")
    ).select(
        "record_id",
        F.col("target_uri").alias("url"),
        "date",
        F.regexp_extract("http_headers", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.coalesce("payload", F.lit(b"")).alias("payload"),
        F.concat_ws(
            ",", _get_header("content-encoding"), _get_header("transfer-encoding")
        ).alias("codings"),
        F.regexp_extract(content_type, r"""charset\s*=[\s"']*([\w.:-]+)""", 1).alias(
            "charset"
        ),
    )
    schema = StructType.fromDDL(_PAGE_COLUMNS)
    return responses.mapInArrow(
        partial(_decode_partition, to_arrow_schema(schema), max_unpacked_bytes), schema
    )


def _get_header(name: str) -> Column:
    """Return the lowercased value of an HTTP header, or an empty string if it is missing."""
    return F.lower(
        F.regexp_extract("http_headers", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    )


def _decode_partition(
    schema: pa.Schema, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages, buffered_bytes = [], 0
    for row in (
        row
        for batch in batches
        for row_slice in text_slices(batch["payload"])
        for row in batch[row_slice].to_pylist()
    ):
        try:
            row["html"] = _to_utf8(
                _decode_http_body(row.pop("payload"), row["codings"], max_bytes),
                row["charset"],
            )
        except (ValueError, OSError) as error:
            row["error"] = str(error)
        pages.append(row)
        buffered_bytes += 1000 + len(row.get("html", b""))
        if buffered_bytes > SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(pages, schema)
            pages, buffered_bytes = [], 0
    if pages:
        yield pa.RecordBatch.from_pylist(pages, schema)


def _decode_http_body(body: bytes, encodings: str, max_bytes: int) -> bytes:
    """Decode transfer and content encodings. Skip unknown values, since servers also send "none" or a charset name."""
    for encoding in reversed(encodings.replace(",", " ").split()):
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif encoding in _CODECS and body:
            body = _decompress(body, _CODECS[encoding], max_bytes)
    return body


def _decode_chunked(body: bytes) -> bytes:
    """Dechunk a body only if it starts with a chunk size, since some crawlers dechunk it but keep the header."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_SIZE.match(body, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : position])
    if chunks:
        raise ValueError("the body ends before its last chunk")
    return body


def _decompress(body: bytes, codec: str, max_bytes: int) -> bytes:
    decompressed = io.BytesIO()
    with pa.CompressedInputStream(pa.BufferReader(body), codec) as stream:
        while decompressed.write(stream.read(SLICE_BYTES)):
            if decompressed.tell() > max_bytes:
                raise ValueError(f"the body unpacks to more than {max_bytes} bytes")
    return decompressed.getvalue()


def _to_utf8(body: bytes, header_charset: str) -> bytes:
    for charset in _declared_charsets(body, header_charset):
        with suppress(LookupError, UnicodeError):
            codec_name = codecs.lookup(charset).name
            return body.decode(
                _CHARSET_SUPERSETS.get(codec_name, codec_name), "replace"
            ).encode(errors="replace")
    with suppress(UnicodeError):
        return body.decode().encode()
    return body.decode("cp1252", "replace").encode()


def _declared_charsets(body: bytes, header_charset: str) -> Iterator[str]:
    yield from (
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    )
    yield header_charset
    yield from (match[1].decode() for match in _META_CHARSET.finditer(body))
