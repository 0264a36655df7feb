"""Join streaming page fetches to the replies received within the following hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewalk.sources.table import Table
from carewalk.streaming.runner import epoch_hour


def union_page_events(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Union fetches and non-null replies into `page_url`, event time `at` and `reply_id` (null for fetches)."""
    fetches = articles.select("page_url", F.col("fetched_at").alias("at"))
    answers = replies.filter(F.col("reply").isNotNull()).select(
        "page_url", F.col("received_at").alias("at"), "reply_id"
    )
    return fetches.unionByName(answers, allowMissingColumns=True)


def match_answers(fetches: DataFrame, answers: DataFrame) -> DataFrame:
    """Left join each fetch to the replies within the following hour. Both inputs come from `union_page_events`.

    Adding the hour bucket to the join key avoids comparing every pair of events for a frequently fetched page.
    A reply can only match a fetch in the same or the previous hour bucket.
    """
    hour = epoch_hour("at")
    fetches = fetches.select(
        "page_url", F.col("at").alias("fetched_at"), hour.alias("hour")
    )
    answers = answers.select(
        F.col("page_url").alias("answered_url"),
        F.explode(F.array(hour, hour - 1)).alias("answered_hour"),
        "at",
        "reply_id",
    )
    join_condition = F.expr(
        "page_url = answered_url AND hour = answered_hour AND at BETWEEN fetched_at AND fetched_at + INTERVAL 1 HOUR"
    )
    return fetches.join(answers, join_condition, "left").select(
        "page_url",
        "fetched_at",
        "reply_id",
        (F.col("at") - F.col("fetched_at")).cast("long").alias("wait_seconds"),
    )


class AnswerMatches:
    """Maintains `output/matches` from batches of `union_page_events`. Late replies update unmatched fetches.

    Events and matches are partitioned by hour, and each batch recomputes only the fetch hours that it can affect.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._events = Table(spark, f"{output}/events", partition_by=epoch_hour("at"))
        self.result = Table(
            spark, f"{output}/matches", partition_by=epoch_hour("fetched_at")
        )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        event_hours = set(map(int, self._events.append_distinct(events)))
        is_answer = F.col("reply_id").isNotNull()
        fetch_hours = event_hours | {
            int(hour) - 1
            for hour in self._events.partitions_of(events.filter(is_answer))
        }
        fetches = self._events.read(map(str, fetch_hours)).filter(~is_answer)
        answers = self._events.read(
            str(hour + offset) for hour in fetch_hours for offset in (0, 1)
        ).filter(is_answer)
        self.result.replace_partitions(match_answers(fetches, answers))
