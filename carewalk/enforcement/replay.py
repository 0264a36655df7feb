"""Models that replay logged replies, for rebuilding records or testing changes without inference costs.

Spark joins the log to the requests, so the log can be as large as the articles table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.inference.model import Completion, Limits, Model, Request
from carewalk.inference.triage import accept_repeated_keys, parse_replies
from carewalk.operators.joins import semi_join
from carewalk.operators.ordering import latest_per_key, top_per_group
from carewalk.sources.scratch import materialize

REPLY_ORDER = ["received_at", "reply_id"]


def best_reply_model(replies: DataFrame) -> Model:
    """Build a model that replays each page's latest valid reply, falling back to its latest reply.

    Calls fail for pages that are missing from the log.
    """
    accept_repeated_keys(replies.sparkSession)
    parsed_replies = parse_replies(replies).select(
        "page_url",
        *REPLY_ORDER,
        F.col("error").isNull().alias("usable"),
        _logged_completion(),
    )
    best_replies = latest_per_key(
        parsed_replies, ["page_url"], ["usable", *REPLY_ORDER]
    )
    return Model(
        lambda: _replay_logged_reply,
        wave_size=None,
        context=best_replies.select("page_url", "context"),
    )


def latest_fetch_model(fetch_replies: DataFrame, articles: DataFrame) -> Model:
    """Build a `best_reply_model` from only the replies to each page's latest fetch, matched on `fetched_at`."""
    latest_fetches = articles.groupBy("page_url").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return best_reply_model(
        semi_join(fetch_replies, latest_fetches, ["page_url", "fetched_at"])
    )


def call_sequence_model(replies: DataFrame, max_attempts: int, limits: Limits) -> Model:
    """Build a model that replays a page's k-th logged reply on its k-th attempt, including failures."""
    first_attempts = top_per_group(
        replies.distinct(), ["page_url"], REPLY_ORDER, max_attempts
    )
    context = first_attempts.select(
        "page_url", F.col("position").alias("attempt"), _logged_completion()
    )
    return Model(
        lambda: _replay_logged_reply,
        limits,
        wave_size=None,
        context=materialize(context),
    )


def _logged_completion() -> Column:
    return F.struct(*Completion._fields).alias("context")


def _replay_logged_reply(request: Request) -> Completion:
    if request.context is None:
        raise LookupError("the log holds no reply to this call")
    return Completion(**request.context)
