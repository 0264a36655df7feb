"""Read and write WARC 1.1 archives.

Tasks stream files through Arrow filesystems one record at a time, so file size is not limited by memory. Folders
must be URIs or absolute paths accessible from every executor.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carewalk.llm.texts import SLICE_BYTES, text_or_empty, text_slices
from carewalk.operators.joins import lookup_join
from carewalk.operators.parallelism import spread
from carewalk.sources.scratch import store

RECORD_COLUMNS = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, "
    "date string, stated_digest string, http_headers string, fields map<string,string>, payload binary, "
    "path string, error string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PARTS = re.compile(r"(?:[^:/?#]+:)?(?://(?P<host>[^/?#]*))?/?(?P<target>[^#]*)")
_UNSAFE_IN_URL = re.compile(r"[^!-~]+|[<>]")
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_READ_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) to WARC files in `folder`. Return each file's `path` and `pages` count.

    Each page produces a response record, plus request and metadata records linked to it by WARC-Concurrent-To.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest `page_id` (nulls
    lowest, ties broken by URL) gets the response record, and the others get revisit records that refer to it.

    Null `html` and `url` values are treated as empty, and a null ID is omitted from the metadata. Record IDs are
    derived from the page, so duplicate rows produce duplicate records. Other columns are ignored, and empty input
    produces no files.

    Each task writes one hidden staging file, with one gzip member per record. Only files from task attempts that Spark
    accepted are then renamed to their final paths, since a failed attempt cannot tell whether its input was truncated.
    """
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    page_key = F.struct("page_id", "url")
    # Materialize first so Spark knows whether the table of duplicate payloads is small enough to broadcast.
    originals = store(
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(page_key).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "originals",
    )
    original = F.when(F.col("original") != page_key, F.col("original")).alias(
        "original"
    )
    captures = lookup_join(pages, originals, ["content"]).select(
        "page_id", "url", "payload", original
    )
    write_partition = partial(_write_file, folder.rstrip("/"), uuid.uuid4().hex, date)
    staged_files = store(
        captures.mapInArrow(write_partition, "draft string, path string, pages long"),
        "drafts",
    )
    return store(
        staged_files.mapInArrow(_commit_files, "path string, pages long"), "archives"
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc` and `.warc.gz` file under `folder`."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def read_records(archives: DataFrame) -> DataFrame:
    """Read the files in the `path` column into one row per record, with schema `RECORD_COLUMNS`.

    `payload` is the record's content block, or the raw body for an HTTP message. `fields` holds the parsed fields of
    a warc-fields block. A corrupt file yields the records before the corruption, then one row with `error` set.
    """
    schema = StructType.fromDDL(RECORD_COLUMNS)
    return spread(archives.select("path")).mapInArrow(
        partial(_read_files, to_arrow_schema(schema)), schema
    )


def _record_ids(page: dict, date: str, digest: str) -> list[str]:
    """Generate deterministic version 8 UUIDs for the three records of a page capture."""
    key = hashlib.sha256(
        f"{date} {digest} {page['page_id']} {page['url']}".encode()
    ).hexdigest()
    return [
        f"<urn:uuid:{key[:8]}-{key[8:12]}-8{key[12:15]}-8{key[15:18]}-{key[18:29]}{index}>"
        for index in range(3)
    ]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and path. Arrow requires escaped URIs and `s3:` instead of `s3a:`."""
    return FileSystem.from_uri(
        uri if uri.startswith("/") else quote(re.sub("^s3a:", "s3:", uri), safe=":/@")
    )


def _write_file(
    folder: str, run: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for part in text_slices(batch["payload"])
        for page in batch[part].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, directory = _resolve_filesystem(folder)
    filename = f"{run}-{TaskContext.get().partitionId():05d}.warc.gz"
    staging_name = f".{filename}.{uuid.uuid4().hex}.open"
    fs.create_dir(directory)
    with fs.open_output_stream(
        f"{directory}/{staging_name}", compression=None, buffer_size=_READ_BYTES
    ) as stream:
        headers = {
            "WARC-Date": date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        stream.write(
            _serialize_record(
                "warcinfo",
                f"<{uuid.uuid4().urn}>",
                headers,
                b"format: WARC File Format 1.1\r\n",
            )
        )
        page_count = 0
        for page in chain([first_page], pages):
            stream.write(_serialize_capture(page, date))
            page_count += 1
    yield pa.record_batch(
        {
            "draft": [f"{folder}/{staging_name}"],
            "path": [f"{folder}/{filename}"],
            "pages": [page_count],
        }
    )


def _commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rename staging files to their final paths. Idempotent: files that are already committed are skipped."""
    for batch in batches:
        for row in batch.to_pylist():
            (fs, staging_path), (_, path) = _resolve_filesystem(
                row["draft"]
            ), _resolve_filesystem(row["path"])
            if fs.get_file_info(path).type == FileType.NotFound:
                fs.move(staging_path, path)
        yield batch.drop_columns(["draft"])


def _serialize_capture(page: dict, date: str) -> bytes:
    """Serialize a page's response (or revisit), request and metadata records."""
    payload = page["payload"]
    url = _escape_url(page["url"])
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    response_id, request_id, metadata_id = _record_ids(page, date, digest)
    base_headers = {"WARC-Date": date, "WARC-Target-URI": url}

    headers = base_headers | {
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if page["original"] is None:
        response = _serialize_record(
            "response", response_id, headers, http_headers + payload
        )
    else:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_ids(page["original"], date, digest)[0],
            "WARC-Refers-To-Target-URI": _escape_url(page["original"]["url"]),
            "WARC-Refers-To-Date": date,
        }
        response = _serialize_record("revisit", response_id, headers, http_headers)

    base_headers["WARC-Concurrent-To"] = response_id
    url_parts = _URL_PARTS.match(url)
    http_request = f"GET /{url_parts['target']} HTTP/1.1\r\nHost: {url_parts['host'] or ''}\r\n\r\n".encode()
    fields = b"" if page["page_id"] is None else b"page-id: %d\r\n" % page["page_id"]
    request = _serialize_record(
        "request",
        request_id,
        base_headers | {"Content-Type": "application/http;msgtype=request"},
        http_request,
    )
    metadata = _serialize_record(
        "metadata",
        metadata_id,
        base_headers | {"Content-Type": "application/warc-fields"},
        fields,
    )
    return response + request + metadata


def _escape_url(url: str) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)


def _serialize_record(
    record_type: str, record_id: str, headers: dict[str, str], block: bytes
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **headers,
        "Content-Length": len(block),
    }
    header_lines = "".join([f"{name}: {value}\r\n" for name, value in headers.items()])
    return gzip.compress(
        f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=3,
        mtime=0,
    )


def _read_files(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for row in chain.from_iterable(
            map(_read_file, batch["path"].drop_null().to_pylist())
        ):
            rows.append(row)
            buffered_bytes += 1000 + len(row.get("payload", b""))
            if buffered_bytes > 2 * SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file(path: str) -> Iterator[dict]:
    """Yield a file's records. Corrupt content yields an error row; I/O errors fail the task so Spark retries it."""
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), _READ_BYTES
    ) as raw:
        stream = gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw
        try:
            while line := stream.readline(_READ_BYTES):
                if line.startswith(b"WARC/"):
                    yield _read_record(stream) | {"path": path}
                elif line.strip():
                    raise ValueError("no WARC record starts here")
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            yield {"path": path, "error": str(error)}


def _read_record(stream: io.BufferedIOBase) -> dict:
    header_lines = []
    while (line := stream.readline(_READ_BYTES)).strip():
        header_lines.append(line)
    header_pairs = _parse_headers(b"".join(header_lines))
    headers = dict(header_pairs)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    block = _read_exactly(stream, int(headers["content-length"]))

    content_type = headers.get("content-type", "").lower()
    http_headers = None
    if content_type.startswith("application/http"):
        raw_http_headers, block = [*_END_OF_HEADERS.split(block, maxsplit=1), b""][:2]
        http_headers = raw_http_headers.decode("latin-1")
    return {
        "record_id": headers.get("warc-record-id", "").strip("<>") or None,
        "record_type": headers.get("warc-type", "").lower() or None,
        "concurrent_to": [
            value.strip("<>")
            for name, value in header_pairs
            if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": headers.get("warc-target-uri", "").strip("<>") or None,
        "date": headers.get("warc-date"),
        "stated_digest": headers.get("warc-payload-digest"),
        "http_headers": http_headers,
        "fields": (
            _as_map(_parse_headers(block))
            if content_type.startswith("application/warc-fields")
            else None
        ),
        "payload": block,
    }


def _read_exactly(stream: io.BufferedIOBase, size: int) -> bytes:
    """Read exactly `size` bytes, in chunks so that a corrupt length cannot trigger an oversized allocation."""
    chunks = []
    while size:
        chunks.append(stream.read(min(size, _READ_BYTES)))
        if not chunks[-1]:
            raise EOFError("the file ends within a record")
        size -= len(chunks[-1])
    return b"".join(chunks)


def _parse_headers(data: bytes) -> list[tuple[str, str]]:
    """Parse `name: value` lines into pairs with lowercase names. Indented lines continue the previous value."""
    pairs = []
    for line in data.decode(errors="replace").split("\n"):
        name, colon, value = line.partition(":")
        if pairs and line.startswith((" ", "\t")):
            pairs[-1] = (pairs[-1][0], f"{pairs[-1][1]} {line.strip()}".strip())
        elif colon:
            pairs.append((name.lower(), value.strip()))
    return pairs


def _as_map(pairs: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Return one map entry per name, joining the values of duplicate names with newlines."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in pairs:
        values_by_name.setdefault(name, []).append(value)
    return [(name, "\n".join(values)) for name, values in values_by_name.items()]
