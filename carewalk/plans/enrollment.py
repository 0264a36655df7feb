"""Select the latest monthly enrollment snapshot and upsert deliveries into one record per enrollment key."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from carewalk.functions.numbers import sum_or_zero
from carewalk.operators.joins import all_not_null, lookup_join, drop_nulls
from carewalk.operators.ordering import latest_snapshot
from carewalk.plans.study import COUNTY_KEY, PLAN_KEY, UNKNOWN_STATE
from carewalk.sources.inputs import SCHEMAS, rename_columns, require_types
from carewalk.sources.table import Table, bucketed_table

ENROLLMENT_KEY = ["snapshot_date", "contract_id", "plan_id", "state", "county"]
PLAN_ATTRIBUTES = [
    "plan_type",
    "offers_part_d",
    "parent_organization",
    "organization_marketing_name",
]


def with_plan_keys(enrollment: DataFrame) -> DataFrame:
    """Rename the contract and plan ID columns to the study's current-plan key."""
    return rename_columns(
        enrollment, {"contract_id": "cid_curr", "plan_id": "pid_curr"}, "enrollment"
    )


def to_study_members(enrollment: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Convert enrollment to the study's key names, with full state names to match the landscape."""
    renamed_df = rename_columns(
        with_plan_keys(enrollment), {"state": "state_code"}, "enrollment"
    )
    return (
        lookup_join(
            renamed_df, state_codes.select("state_code", "state_name"), ["state_code"]
        )
        .withColumn("state", F.coalesce("state_name", F.lit(UNKNOWN_STATE)))
        .select(
            "snapshot_date",
            *PLAN_KEY,
            "state_code",
            *COUNTY_KEY,
            *PLAN_ATTRIBUTES,
            "enrollment",
        )
    )


def get_latest_members(enrollment: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Apply `to_study_members` to the latest snapshot, keeping duplicate and restated rows."""
    return to_study_members(latest_snapshot(enrollment), state_codes)


def settled_cells(enrollment: DataFrame) -> DataFrame:
    """Keep the most recently loaded record per month, plan and county, breaking ties by highest enrollment."""
    return _aggregate_latest(
        _select_enrollment_records(enrollment).groupBy(*ENROLLMENT_KEY)
    )


def audit_deliveries(enrollment: DataFrame) -> DataFrame:
    """Count null-key, late-arriving and duplicate rows per snapshot, with raw and deduplicated member totals.

    The study counts every row, so `raw_members` minus `settled_members` is its potential overcount.
    """
    has_key = all_not_null(ENROLLMENT_KEY)
    key_stats = enrollment.groupBy(*ENROLLMENT_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.to_date("loaded_at") > F.last_day("snapshot_date")).alias(
            "late_rows"
        ),
        F.sum("enrollment").alias("raw"),
        F.max(F.struct("loaded_at", "enrollment"))["enrollment"].alias("settled"),
    )
    return key_stats.groupBy("snapshot_date").agg(
        F.sum("n_rows").alias("n_rows"),
        sum_or_zero(F.when(~has_key, F.col("n_rows"))).alias("keyless_rows"),
        F.sum("late_rows").alias("late_rows"),
        sum_or_zero(F.when(has_key, F.col("n_rows") - 1)).alias("repeated_rows"),
        sum_or_zero("raw").alias("raw_members"),
        sum_or_zero(F.when(has_key, F.col("settled"))).alias("settled_members"),
    )


def open_enrollment_table(spark: SparkSession, path: str, buckets: int | None) -> Table:
    """Open the deduplicated enrollment table, hash-bucketed per month. Written rows must come from its `group` method."""
    return bucketed_table(
        spark, path, ENROLLMENT_KEY, buckets, within=["snapshot_date"], cluster=False
    )


class SnapshotStore:
    """Maintains the deduplicated enrollment table under `output` by upserting deliveries.

    Upserts are commutative and idempotent, so deliveries can arrive out of order or be replayed. Only
    the buckets affected by a delivery are read and rewritten.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        self.cells = open_enrollment_table(spark, f"{output}/cells", buckets)
        self.quarantine = Table(spark, f"{output}/quarantine")

    def apply(self, name: str, delivery: DataFrame) -> None:
        """Upsert a delivery and quarantine its null-key rows under `name`.

        A name can be reused: new rows are merged, and rows already delivered under it are not duplicated.
        """
        require_types(delivery, SCHEMAS["plan_enrollment"], f"delivery {name}")
        self.cells.upsert(
            _select_enrollment_records(delivery),
            lambda df: _aggregate_latest(self.cells.group(df, ENROLLMENT_KEY)),
        )
        null_keys = F.concat_ws(
            ", ", *[F.when(F.col(key).isNull(), key) for key in ENROLLMENT_KEY]
        )
        audit_columns = {
            "delivery": F.lit(name),
            "reason": F.concat(F.lit("null in "), null_keys),
        }
        rejected_df = (
            delivery.filter(~all_not_null(ENROLLMENT_KEY))
            .select(*SCHEMAS["plan_enrollment"])
            .withColumns(audit_columns)
        )
        if name in self.quarantine.partitions:
            rejected_df = rejected_df.union(
                self.quarantine.read([name]).exceptAll(rejected_df)
            )
        self.quarantine.put(name, rejected_df)


def _select_enrollment_records(enrollment: DataFrame) -> DataFrame:
    return drop_nulls(enrollment, ENROLLMENT_KEY).select(
        *ENROLLMENT_KEY,
        "enrollment",
        "loaded_at",
        F.col("loaded_at").alias("first_loaded_at"),
    )


def _aggregate_latest(grouped_records: GroupedData) -> DataFrame:
    return grouped_records.agg(
        F.max(F.struct("loaded_at", "enrollment")).alias("winner"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    ).select(
        *ENROLLMENT_KEY, "winner.enrollment", "winner.loaded_at", "first_loaded_at"
    )
