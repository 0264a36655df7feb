"""Streaming sinks that incrementally aggregate enrollment into member totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewalk.operators.joins import lookup_join, drop_nulls
from carewalk.plans.crosswalk import to_entries, deduplicate_entries
from carewalk.plans.enrollment import (
    ENROLLMENT_KEY,
    open_enrollment_table,
    with_plan_keys,
)
from carewalk.plans.study import PLAN_KEY
from carewalk.sources.scratch import materialize
from carewalk.sources.table import Table
from carewalk.streaming.runner import is_new_batch


class EnrollmentTotals:
    """Maintains member and cell counts per snapshot and contract in `output/totals`. Restated cells count once.

    `output/cells` holds the latest count for each cell (enrollment key). A batch reads and rewrites only the affected
    buckets, recording each count's previous value, and then applies the deltas to the totals. Both tables commit the
    batch ID with their data, which makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        self._cells = open_enrollment_table(spark, f"{output}/cells", buckets)
        self.result = Table(
            spark, f"{output}/totals", partition_by=F.col("snapshot_date")
        )

    def __call__(self, enrollment: DataFrame, batch_id: int) -> None:
        updates = drop_nulls(enrollment, ENROLLMENT_KEY).select(
            *ENROLLMENT_KEY, F.struct("loaded_at", "enrollment").alias("count")
        )
        partitions = self._cells.partitions_of(updates)
        if is_new_batch(batch_id, self._cells):
            existing = (
                self._cells.read(partitions) if self._cells.exists else updates.limit(0)
            )
            self._cells.replace_partitions(
                _merge_latest_counts(self._cells, existing, updates), mark=batch_id
            )
        if is_new_batch(batch_id, self.result):
            subtotals = _compute_deltas(self._cells.read(partitions))
            if self.result.exists:
                subtotals = subtotals.unionByName(
                    self.result.read(self.result.partitions_of(updates))
                )
            self.result.replace_partitions(
                _sum_by_key(subtotals, ["snapshot_date", "contract_id"]), mark=batch_id
            )


class StatusTotals:
    """Maintains member counts per snapshot, plan type and crosswalk status in `output/totals`, without deduplication.

    Each batch is added to the existing totals. The batch ID is committed with them, so it is applied exactly once.
    """

    def __init__(self, crosswalk: DataFrame, output: str):
        entries = deduplicate_entries(to_entries(crosswalk))
        self._statuses = materialize(
            entries.groupBy("from_year", *PLAN_KEY, "cw_status").count()
        )
        self.result = Table(crosswalk.sparkSession, f"{output}/totals")

    def __call__(self, enrollment: DataFrame, batch_id: int) -> None:
        if not is_new_batch(batch_id, self.result):
            return
        plan_totals = (
            with_plan_keys(enrollment)
            .groupBy(*PLAN_KEY, "snapshot_date", "plan_type")
            .agg(
                F.sum("enrollment").alias("members"),
                F.year("snapshot_date").alias("from_year"),
            )
        )
        keys = ["snapshot_date", "plan_type", "cw_status"]
        members = F.col("members") * F.coalesce("count", F.lit(1))
        subtotals = lookup_join(
            plan_totals, self._statuses, ["from_year", *PLAN_KEY]
        ).select(*keys, members.alias("members"))
        if self.result.exists:
            subtotals = subtotals.unionByName(self.result.read())
        self.result.replace(_sum_by_key(subtotals, keys), mark=batch_id)


def _merge_latest_counts(
    table: Table, existing: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each cell's latest `count`, with its value before the updates as `old`."""
    df = updates.unionByName(
        existing.withColumn("old", F.col("count")), allowMissingColumns=True
    )
    return (
        table.group(df, ENROLLMENT_KEY)
        .agg(F.max("count").alias("count"), F.max("old").alias("old"))
        .drop("part")
    )


def _compute_deltas(cells: DataFrame) -> DataFrame:
    """Compute each changed cell's deltas to its contract's member, cell and suppressed-cell counts."""
    return cells.filter("count IS DISTINCT FROM old").selectExpr(
        "snapshot_date",
        "contract_id",
        "coalesce(count.enrollment, 0) - coalesce(old.enrollment, 0) AS members",
        "bigint(old IS NULL) AS n_cells",
        "bigint(count.enrollment IS NULL) - bigint(old IS NOT NULL AND old.enrollment IS NULL) AS hidden_cells",
    )


def _sum_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )
