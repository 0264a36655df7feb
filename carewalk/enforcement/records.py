"""Deduplicate page fetches, render model requests and build records from a reply log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.enforcement.fields import cleaned
from carewalk.enforcement.replay import REPLY_ORDER
from carewalk.functions.text import render
from carewalk.inference.triage import filter_valid_replies
from carewalk.operators.ordering import latest_per_key, with_row_numbers

DOCUMENT_TEMPLATE = "article_id: {article_id}\n\n{title}\n{content}\n"
INSTRUCTION = "Fill in one JSON object, in the schema of the system prompt, from the notice below.\n\n"


def get_latest_fetches(articles: DataFrame) -> DataFrame:
    """Return the latest fetch of each page."""
    return latest_per_key(articles, ["page_url"], ["fetched_at"])


def assign_article_ids(articles: DataFrame, start: int = 0) -> DataFrame:
    """Assign a consecutive `article_id` to each distinct `page_url`, in URL order."""
    return with_row_numbers(
        articles.select("page_url").distinct(), ["page_url"], "article_id", start
    )


def get_pages_with_ids(articles: DataFrame) -> DataFrame:
    """Return the latest title and content of each page, with its `article_id`."""
    pages = get_latest_fetches(
        articles.select("page_url", "fetched_at", "title", "content")
    )
    return pages.join(assign_article_ids(articles), "page_url")


def page_text() -> Column:
    """Concatenate a page's title and content."""
    return render("{title}\n{content}")


def extraction_prompt() -> Column:
    """Build the extraction prompt for a page that has an `article_id`."""
    return F.concat(F.lit(INSTRUCTION), render(DOCUMENT_TEMPLATE))


def render_requests(articles: DataFrame) -> DataFrame:
    """Return each page's `article_id`, rendered `document` and full `prompt`."""
    return get_pages_with_ids(articles).select(
        "page_url",
        "article_id",
        render(DOCUMENT_TEMPLATE).alias("document"),
        extraction_prompt().alias("prompt"),
    )


def get_latest_valid_replies(
    replies: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Return `fields` from each page's latest valid reply, selecting them first to avoid shuffling the reply text."""
    return latest_per_key(
        filter_valid_replies(replies).select(
            "page_url", *REPLY_ORDER, *cleaned(fields)
        ),
        ["page_url"],
        REPLY_ORDER,
    )


def build_records_from_log(
    articles: DataFrame,
    replies: DataFrame,
    fields: Sequence[str],
    page_columns: Sequence[str] = (),
) -> DataFrame:
    """Build error-free records with the given `fields` and `page_columns` from a reply log.

    The rows match those the extraction job stores when it replays the log, but are computed without calling a
    model or writing a table.
    """
    source_fields = [name for name in fields if name in articles.columns]
    reply_fields = [name for name in fields if name not in source_fields]
    pages = get_latest_fetches(
        articles.select(
            "page_url",
            "fetched_at",
            *page_columns,
            *cleaned(source_fields, source_fields),
        )
    )
    return pages.join(
        get_latest_valid_replies(replies, reply_fields), "page_url"
    ).select("page_url", *page_columns, *fields)
