"""Grouping of WARC records into captures: a response with its related request and metadata records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.operators.joins import lookup_join
from carewalk.sources.scratch import store

_RESPONSE_TYPES = ("response", "revisit", "resource")
_RELATED_RECORD_COLUMNS = {"request": "requests", "metadata": "metadata"}


def assemble_captures(records: DataFrame, records_per_row: int = 1000) -> DataFrame:
    """Join records into captures on their concurrent-to ids, regardless of source file or order.

    `records` must have `record_id`, `record_type`, `concurrent_to` and `refers_to`. All input columns are nested in
    the result, regardless of name, so drop `payload` first if it is not needed. Each capture has:

    - `capture_id`: the id of its response.
    - `response`: the response, revisit or resource record.
    - `original`: the record that a revisit refers to, if present in `records`.
    - `requests`, `metadata`: the records that reference or are referenced by the response, sorted by id. Records
      linked only to one of these, such as metadata for a request, are also included.

    Orphaned requests and metadata form captures with a null `response`, keyed by the smallest id they reference,
    or else their own id. A record linked to several responses is assigned to the nearest, with deterministic
    tie-breaking. Records are deduplicated by id; those with a null id or any other type are dropped. Empty input
    gives an empty result.

    A capture with more than `records_per_row` related records is split into rows of roughly that size, numbered by
    `part`. All other captures are a single row with `part` 0.
    """
    record_type = F.col("record_type")
    records = store(
        records.filter(
            F.col("record_id").isNotNull()
            & record_type.isin(*_RESPONSE_TYPES, *_RELATED_RECORD_COLUMNS)
        )
        .select(
            _key(F.col("record_id")).alias("key"),
            record_type.isin(*_RESPONSE_TYPES).alias("is_answer"),
            F.struct("*").alias("record"),
        )
        .dropDuplicates(["key"]),
        "records",
    )
    responses = records.filter("is_answer").select(
        "key", F.col("record").alias("response")
    )
    related = _collect_related_records(records, records_per_row)
    captures = responses.join(related, "key", "full").select(
        F.coalesce("response.record_id", "named_id").alias("capture_id"),
        F.coalesce("part", F.lit(0)).alias("part"),
        "response",
        *[
            F.coalesce(name, F.array()).alias(name)
            for name in _RELATED_RECORD_COLUMNS.values()
        ],
    )
    return _resolve_revisits(captures, responses)


def _key(record_id: Column) -> Column:
    """Hash a record id to a 16-byte join key to reduce shuffle size."""
    return F.unhex(F.md5(record_id))


def _collect_related_records(records: DataFrame, records_per_row: int) -> DataFrame:
    """Aggregate related records into `requests` and `metadata` arrays per capture `key` and `part`."""
    fallback_id = F.coalesce(F.array_min("record.concurrent_to"), "record.record_id")
    capture_keys = store(_resolve_capture_keys(records, fallback_id), "owners")
    oversized = store(
        capture_keys.groupBy("capture")
        .agg(F.ceil(F.count("*") / records_per_row).alias("parts"))
        .filter("parts > 1"),
        "parts",
    )
    part = F.pmod(F.xxhash64("key"), F.coalesce("parts", F.lit(1))).cast("int")
    related = lookup_join(
        records.filter("NOT is_answer").join(capture_keys, "key"),
        oversized,
        ["capture"],
    )

    def collect_sorted(kind: str) -> Column:
        collected = F.collect_list(
            F.when(F.col("record.record_type") == kind, F.col("record"))
        )
        return F.array_sort(
            collected,
            lambda left, right: F.when(left.record_id < right.record_id, -1).otherwise(
                1
            ),
        )

    return related.groupBy(F.col("capture").alias("key"), part.alias("part")).agg(
        F.min(fallback_id).alias("named_id"),
        *[
            collect_sorted(kind).alias(name)
            for kind, name in _RELATED_RECORD_COLUMNS.items()
        ],
    )


def _resolve_capture_keys(records: DataFrame, fallback_id: Column) -> DataFrame:
    """Map each related record's `key` to a `capture` key: a response one hop away, then two, then `fallback_id`."""
    refs = records.select(
        "key", F.explode("record.concurrent_to").alias("other")
    ).withColumn("other", _key("other"))
    edges = refs.union(refs.select("other", "key"))
    one_hop = lookup_join(
        edges,
        records.filter("is_answer").select(F.col("key").alias("other")),
        ["other"],
        "inner",
    )
    direct = one_hop.groupBy("key").agg(F.min("other").alias("capture"))
    related = records.filter("NOT is_answer").select(
        "key", _key(fallback_id).alias("named")
    )
    assignments = store(related.join(direct, "key", "left"), "ties")

    unmatched = assignments.filter(F.col("capture").isNull()).select("key", "named")
    matched = assignments.filter(F.col("capture").isNotNull()).select("key", "capture")
    unmatched_edges = lookup_join(edges, unmatched.select("key"), ["key"], "inner")
    two_hop = lookup_join(
        unmatched_edges, matched.toDF("other", "capture"), ["other"], "inner"
    )
    indirect = unmatched.join(
        two_hop.groupBy("key").agg(F.min("capture").alias("capture")), "key", "left"
    )
    return matched.union(indirect.select("key", F.coalesce("capture", "named")))


def _resolve_revisits(captures: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the `original` record for each revisit. Other captures join on their own id to avoid null-key skew."""
    target_keys = (
        responses.filter("response.refers_to IS NOT NULL")
        .select(_key("response.refers_to").alias("key"))
        .distinct()
    )
    originals = store(
        responses.join(target_keys, "key").select(
            F.lit(True).alias("refers"),
            F.col("response.record_id").alias("target"),
            F.col("response").alias("original"),
        ),
        "originals",
    )
    keyed = captures.withColumns(
        {
            "refers": F.col("response.refers_to").isNotNull(),
            "target": F.coalesce("response.refers_to", "capture_id"),
        }
    )
    return lookup_join(keyed, originals, ["refers", "target"]).drop("refers", "target")
