"""Extraction audits: pending and stale pages, token usage and reply quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.enforcement.fields import (
    AMOUNT,
    DATE,
    REQUESTED_KEYS,
    TEXT,
    cleaned,
    get_field_names,
    subjects,
)
from carewalk.enforcement.records import get_latest_valid_replies, page_text
from carewalk.enforcement.replay import REPLY_ORDER
from carewalk.functions.json_values import json_type
from carewalk.functions.numbers import dollar_figures, sum_or_zero
from carewalk.functions.text import folded
from carewalk.inference.calls import TOKEN_COUNTS
from carewalk.inference.triage import parse_replies, filter_valid_replies
from carewalk.operators.joins import lookup_join
from carewalk.operators.ordering import latest_per_key
from carewalk.operators.statistics import aggregate_to_rows
from carewalk.sources.scratch import materialize
from carewalk.sources.table import publish


def classify_replies(replies: DataFrame, quarantine_path: str) -> DataFrame:
    """Return `json_text`, `error` and `n_keys` per distinct reply, and write invalid replies to `quarantine_path`."""
    classified = materialize(
        parse_replies(
            replies.select("reply_id", "page_url", "reply").distinct()
        ).select(
            "reply_id",
            "page_url",
            "json_text",
            "error",
            F.array_size(F.map_keys(_record_entries())).alias("n_keys"),
            F.when(F.col("error").isNotNull(), F.col("reply")).alias("reply"),
        )
    )
    publish(
        classified.filter(F.col("error").isNotNull()).select(
            "reply_id", "page_url", "reply", "error"
        ),
        quarantine_path,
    )
    return classified.drop("reply")


def find_pending_pages(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Return pages that have no valid reply, with their number of `attempts` and `last_error`."""
    attempt_stats = (
        parse_replies(replies)
        .select("page_url", *REPLY_ORDER, "error")
        .distinct()
        .groupBy("page_url")
        .agg(
            F.count("*").alias("attempts"),
            F.count("error").alias("failures"),
            F.max_by("error", F.struct(*REPLY_ORDER)).alias("last_error"),
        )
    )
    return (
        articles.groupBy("page_url")
        .agg(F.max("fetched_at").alias("fetched_at"))
        .join(attempt_stats, "page_url", "left")
        .filter(F.col("attempts").eqNullSafe(F.col("failures")))
        .select(
            "page_url",
            "fetched_at",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            "last_error",
        )
    )


def summarize_usage_by_outcome(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Aggregate call and token counts by outcome: in use, superseded, unknown page or error."""
    calls = materialize(
        parse_replies(replies)
        .select("page_url", *REPLY_ORDER, "error", *TOKEN_COUNTS)
        .distinct()
    )
    current_replies = (
        calls.filter(F.col("error").isNull())
        .groupBy("page_url")
        .agg(F.max_by("reply_id", F.struct(*REPLY_ORDER)).alias("reply_in_use"))
        .join(articles.select("page_url").distinct(), "page_url")
    )
    outcome = F.coalesce(
        "error",
        F.when(F.col("reply_in_use").isNull(), "unknown_page")
        .when(F.col("reply_in_use") == F.col("reply_id"), "in_use")
        .otherwise("superseded"),
    )
    return (
        lookup_join(calls, current_replies, ["page_url"])
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.count("*").alias("n_calls"),
            *[sum_or_zero(name).alias(name) for name in TOKEN_COUNTS],
        )
    )


def find_changed_pages(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Return pages whose latest fetch differs from the one their latest valid reply was based on."""
    # Compare hashes to avoid shuffling the full text.
    versions = articles.select(
        "page_url",
        "fetched_at",
        F.sha2("title", 256).alias("title"),
        F.sha2("content", 256).alias("content"),
    )
    version = F.struct("fetched_at", "title", "content")
    return (
        lookup_join(versions, get_latest_valid_replies(replies), ["page_url"], "inner")
        .groupBy("page_url", "reply_id")
        .agg(
            F.max(F.when(F.col("fetched_at") <= F.col("received_at"), version)).alias(
                "seen"
            ),
            F.max(version).alias("latest"),
        )
        .selectExpr(
            "page_url",
            "reply_id",
            "seen.fetched_at AS seen_fetched_at",
            "latest.fetched_at AS latest_fetched_at",
            "seen.title IS DISTINCT FROM latest.title AS title_changed",
            "seen.content IS DISTINCT FROM latest.content AS content_changed",
        )
        .filter("seen_fetched_at IS NOT NULL AND (title_changed OR content_changed)")
    )


def audit_reply_schema(replies: DataFrame) -> DataFrame:
    """Count valid replies by key and JSON type, including requested keys that are missing."""
    field_types = F.transform_values(
        _record_entries(), lambda _, value: json_type(value)
    )
    # Most replies share a few schemas, so aggregate by schema before exploding into fields.
    schema_counts = materialize(
        filter_valid_replies(replies)
        .select("reply_id", F.map_entries(field_types).alias("shape"))
        .distinct()
        .groupBy("shape")
        .count()
    )
    missing_keys = F.array_except(F.lit(REQUESTED_KEYS), "shape.key")
    missing_entries = F.transform(
        missing_keys,
        lambda key: F.struct(key.alias("key"), F.lit("missing").alias("value")),
    )
    return (
        schema_counts.select(
            "count",
            F.inline(F.concat("shape", missing_entries)).alias("field", "json_type"),
        )
        .groupBy(
            "field", "json_type", F.col("field").isin(REQUESTED_KEYS).alias("expected")
        )
        .agg(F.sum("count").alias("n_replies"))
        .withColumn(
            "share", F.col("n_replies") / schema_counts.agg(F.sum("count")).scalar()
        )
    )


def measure_reply_agreement(replies: DataFrame) -> DataFrame:
    """Compute, per field, how often all valid replies agree for pages that have more than one."""
    fields = get_field_names(TEXT, AMOUNT, DATE)

    def check_agreement(field: str) -> Column:
        all_null = F.count(field) == 0
        all_equal = (F.count(field) == F.count("*")) & (F.min(field) == F.max(field))
        return F.struct(
            (all_null | all_equal).alias("agrees"), all_null.alias("all_null")
        ).alias(field)

    def count_agreements(field: str) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            F.count("*").alias("n_pages"),
            F.count_if(f"{field}.agrees").alias("n_agree"),
            F.count_if(f"{field}.all_null").alias("n_all_null"),
        )

    pages = (
        filter_valid_replies(replies)
        .select("page_url", "reply_id", *cleaned(fields))
        .groupBy("page_url")
        .agg(
            (F.min("reply_id") != F.max("reply_id")).alias("repeated"),
            *map(check_agreement, fields),
        )
        .filter("repeated")
    )
    return aggregate_to_rows(pages, map(count_agreements, fields)).withColumn(
        "agreement", F.try_divide("n_agree", "n_pages")
    )


def measure_field_drift(articles: DataFrame, fetch_replies: DataFrame) -> DataFrame:
    """Count, per field, the pages whose value differs between their first and last fetches with a valid reply.

    Counts are grouped by whether the page text changed between the two fetches. Differences on unchanged text are
    model noise, so only drift above that baseline shows the benefit of re-extracting changed pages. Uses the latest
    valid reply for each fetch.
    """
    fields = get_field_names(TEXT, AMOUNT, DATE)
    fetch_key = ["page_url", "fetched_at"]
    versions = articles.select(
        *fetch_key, F.sha2(F.to_json(F.struct("title", "content")), 256).alias("text")
    ).distinct()
    extractions = latest_per_key(
        filter_valid_replies(fetch_replies).select(
            *fetch_key, *REPLY_ORDER, *cleaned(fields)
        ),
        fetch_key,
        REPLY_ORDER,
    )
    extraction = F.struct("fetched_at", "text", *fields)
    first_and_last = F.min(extraction).alias("old"), F.max(extraction).alias("new")
    pages = (
        extractions.join(versions, fetch_key).groupBy("page_url").agg(*first_and_last)
    )

    def has_changed(name: str) -> Column:
        return ~F.col("old")[name].eqNullSafe(F.col("new")[name])

    field_diffs = F.array(
        *[
            F.struct(F.lit(name).alias("field"), has_changed(name).alias("differs"))
            for name in fields
        ]
    )
    return (
        pages.filter(has_changed("fetched_at"))
        .select(has_changed("text").alias("text_changed"), F.inline(field_diffs))
        .groupBy("field", "text_changed")
        .agg(F.count("*").alias("n_pages"), F.count_if("differs").alias("n_different"))
    )


def check_grounding(records: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Check whether each record's subjects, city and amounts appear in the text of its source page."""
    text = F.col("text")
    city = folded("location_city")

    def is_amount_in_text(amount_col: str) -> Column:
        has_match = F.exists(
            "figures",
            lambda figure: F.abs(figure - F.col(amount_col))
            <= tolerance * F.abs(amount_col),
        )
        return F.when(F.col(amount_col).isNotNull(), has_match)

    return (
        records.withColumns({"text": F.lower(page_text()), "subjects": subjects()})
        .withColumn("figures", dollar_figures(text))
        .select(
            "page_url",
            F.size("subjects").alias("n_subjects"),
            F.size(F.filter("subjects", lambda subject: text.contains(subject))).alias(
                "n_subjects_found"
            ),
            F.when(city != "", text.contains(city)).alias("city_found"),
            is_amount_in_text("settlement_amount").alias("settlement_found"),
            is_amount_in_text("restitution_amount").alias("restitution_found"),
        )
    )


def _record_entries() -> Column:
    return F.col("record").cast("map<string, variant>")
