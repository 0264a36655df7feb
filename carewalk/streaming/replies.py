"""Streaming sinks for model replies: the latest record per page and hourly usage metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewalk.enforcement.fields import cleaned
from carewalk.enforcement.replay import REPLY_ORDER
from carewalk.functions.numbers import sum_or_zero
from carewalk.inference.calls import TOKEN_COUNTS
from carewalk.inference.triage import accept_repeated_keys, parse_replies
from carewalk.operators.ordering import latest_per_key
from carewalk.sources.scratch import materialize
from carewalk.sources.table import Table, bucketed_table
from carewalk.streaming.runner import epoch_hour

RECORD_FIELDS = [
    "case_status",
    "subject_name",
    "location_state",
    "violation_types",
    "settlement_amount",
    "restitution_amount",
    "resolution_date",
]


class LatestRecords:
    """Upserts each page's latest valid reply into `output/records` and writes invalid replies to `output/quarantine`.

    Both tables are hash-bucketed by page URL, and each batch reads only the affected buckets. Quarantined replies
    are deduplicated across deliveries.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        accept_repeated_keys(spark)
        self._fields = cleaned(RECORD_FIELDS)
        self.quarantine = bucketed_table(
            spark, f"{output}/quarantine", ["page_url"], buckets
        )
        self.result = bucketed_table(spark, f"{output}/records", ["page_url"], buckets)

    def __call__(self, replies: DataFrame, batch_id: int) -> None:
        metadata_cols = ["page_url", "reply_id", "received_at"]
        has_error = F.col("error").isNotNull()
        invalid_reply = F.when(has_error, F.col("reply")).alias("reply")
        parsed_df = materialize(
            parse_replies(replies).select(
                *metadata_cols, *self._fields, invalid_reply, "error"
            )
        )
        self.quarantine.append_distinct(
            parsed_df.filter(has_error).select(*metadata_cols, "reply", "error")
        )
        deduplicate = partial(latest_per_key, keys=["page_url"], order_by=REPLY_ORDER)
        self.result.upsert(
            parsed_df.filter(~has_error).drop("reply", "error"), deduplicate
        )


class HourlyUsage:
    """Maintains hourly call, failure and token counts in `output/hours`, based on deduplicated calls.

    Duplicates of a call share a timestamp, so they land in the same partition of `output/calls` however late they
    arrive. Each batch reads only the affected hourly partitions.
    """

    def __init__(self, spark: SparkSession, output: str):
        accept_repeated_keys(spark)
        self._calls = Table(
            spark, f"{output}/calls", partition_by=epoch_hour("hour_start")
        )
        self.result = Table(
            spark, f"{output}/hours", partition_by=F.to_date("hour_start")
        )

    def __call__(self, replies: DataFrame, batch_id: int) -> None:
        # Avoid `date_trunc`: it converts through the session time zone, which may have DST gaps.
        hour_start = F.to_date("received_at").cast(
            "timestamp_ntz"
        ) + F.make_dt_interval(hours=F.hour("received_at"))
        calls = materialize(
            parse_replies(replies).select(
                "reply_id", hour_start.alias("hour_start"), "error", *TOKEN_COUNTS
            )
        )
        usage = (
            self._calls.read(self._calls.append_distinct(calls))
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("n_calls"),
                F.count_if(F.col("error") == "call_failed").alias("n_failed"),
                F.count_if(F.col("error") != "call_failed").alias("n_unusable"),
                *[sum_or_zero(name).alias(name) for name in TOKEN_COUNTS],
            )
            .withColumn(
                "cached_share",
                F.try_divide(
                    "cached_tokens", F.col("input_tokens") + F.col("cached_tokens")
                ),
            )
        )
        if self.result.exists:
            existing = self.result.read(self.result.partitions_of(calls))
            usage = usage.unionByName(
                existing.join(
                    calls.select("hour_start").distinct(), "hour_start", "left_anti"
                )
            )
        self.result.replace_partitions(usage)
