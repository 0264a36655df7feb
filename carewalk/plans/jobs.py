"""End-to-end jobs that run the plan study for the latest month or backfill it for all months."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewalk.operators.parallelism import rebalance_by_keys
from carewalk.plans.crosswalk import to_entries
from carewalk.plans.crosswalk_store import lines_to_entries, load_crosswalk_files
from carewalk.plans.deductibles import deductible_changes, publish_detail
from carewalk.plans.disruption import count_members_by_status
from carewalk.plans.enrollment import get_latest_members, to_study_members
from carewalk.plans.study import COUNTY_KEY, PLAN_KEY, Study
from carewalk.plans.summaries import average_change, headline_averages
from carewalk.sources.inputs import resolve_table_location, read_input
from carewalk.sources.table import Table, publish

_MEASURES = ["members", "avg_change_max", "avg_change_min"]
# Each snapshot in a batch uses one bit of a bitmask stored as a long.
_SNAPSHOTS_PER_BATCH = 62


@dataclass(frozen=True)
class StudyInputs:
    """Input locations for the study. `crosswalk_files` is a directory or a table of raw files."""

    enrollment: str
    crosswalk_files: str
    landscape: str
    state_codes: str

    @classmethod
    def within(cls, data_dir: str, crosswalk_files: str | None = None) -> StudyInputs:
        """Resolve the default input locations under `data_dir`, optionally overriding `crosswalk_files`."""
        return cls(
            enrollment=resolve_table_location(data_dir, "plan_enrollment"),
            crosswalk_files=crosswalk_files
            or resolve_table_location(data_dir, "crosswalk_files"),
            landscape=resolve_table_location(data_dir, "plan_landscape"),
            state_codes=resolve_table_location(data_dir, "state_codes"),
        )


def run_transition_study(
    spark: SparkSession, year: int, next_year: int, inputs: StudyInputs, output: str
) -> DataFrame:
    """Run the full study on the latest enrollment month and return the stored summary.

    Writes `crosswalk/lines`, `crosswalk/quarantine`, `detail` and finally `summary` under `output`. Each
    table is overwritten atomically, so the job is safe to rerun after an interruption.
    """
    enrollment = read_input(spark, inputs.enrollment, "plan_enrollment")
    landscape = read_input(spark, inputs.landscape, "plan_landscape")
    members = get_latest_members(
        enrollment, read_input(spark, inputs.state_codes, "state_codes")
    )
    entries = lines_to_entries(
        load_crosswalk_files(spark, inputs.crosswalk_files, f"{output}/crosswalk"), year
    )

    changes = deductible_changes(members, entries, landscape, Study(year, next_year))
    stored_detail = publish_detail(changes, f"{output}/detail")

    averages = headline_averages(
        stored_detail.withColumn("copies", F.lit(1))
    ).withColumnRenamed("cohort", "section")
    status_counts = count_members_by_status(members, entries).withColumnRenamed(
        "count", "members"
    )
    summary = status_counts.withColumn("section", F.lit("discontinuation")).unionByName(
        averages, allowMissingColumns=True
    )
    return publish(
        summary.select("section", "plan_type", "cw_status", *_MEASURES),
        f"{output}/summary",
    )


def backfill_changes(
    enrollment: DataFrame,
    crosswalk: DataFrame,
    landscape: DataFrame,
    state_codes: DataFrame,
    path: str,
    redo: Iterable[date] = (),
) -> DataFrame:
    """Backfill the average deductible change per snapshot and plan type, and return the full results table.

    Only snapshots missing from the table at `path` or listed in `redo` are computed. Snapshots from the
    same year share lookup tables, so they are processed and committed as a batch: each plan and county is
    joined once, regardless of how many months it appears in.
    """

    def compute_averages(year: int, batch_dates: list[date]) -> DataFrame:
        members = to_study_members(
            enrollment.filter(F.col("snapshot_date").isin(batch_dates)), state_codes
        )
        entries = to_entries(crosswalk, year)
        study = Study(year, year + 1)
        changes = _unpivot_snapshots(
            deductible_changes(
                _pivot_snapshots(members, batch_dates), entries, landscape, study
            ),
            batch_dates,
        )
        return average_change(changes, ["snapshot_date", "plan_type"]).select(
            "snapshot_date", "plan_type", *_MEASURES
        )

    results = Table(enrollment.sparkSession, path, partition_by=F.col("snapshot_date"))
    snapshot_dates = {
        snapshot_date
        for (snapshot_date,) in enrollment.select("snapshot_date").distinct().collect()
    }
    pending_dates = (
        snapshot_dates - set(map(date.fromisoformat, results.partitions))
    ) | set(redo)
    for year, year_group in groupby(
        sorted(pending_dates), key=lambda snapshot_date: snapshot_date.year
    ):
        year_dates = list(year_group)
        for start in range(0, len(year_dates), _SNAPSHOTS_PER_BATCH):
            batch_dates = year_dates[start : start + _SNAPSHOTS_PER_BATCH]
            results.replace_partitions(
                compute_averages(year, batch_dates), map(date.isoformat, batch_dates)
            )
    return (
        results.read()
        if results.exists
        else results.replace(compute_averages(Study().year, []))
    )


def _pivot_snapshots(members: DataFrame, snapshot_dates: list[date]) -> DataFrame:
    """Pivot to one row per plan, county and plan type, with a `counts` array and `present` bitmask indexed by snapshot."""
    date_conditions = [
        F.col("snapshot_date") == snapshot_date for snapshot_date in snapshot_dates
    ]
    counts = F.array(
        *[
            F.sum(F.when(condition, F.col("enrollment")))
            for condition in date_conditions
        ]
    )
    snapshot_bit = F.coalesce(
        *[
            F.when(condition, 1 << index)
            for index, condition in enumerate(date_conditions)
        ],
        F.lit(0),
    ).cast("long")
    return (
        rebalance_by_keys(
            members.select(
                "snapshot_date", *PLAN_KEY, *COUNTY_KEY, "plan_type", "enrollment"
            ),
            PLAN_KEY,
        )
        .groupBy(*PLAN_KEY, *COUNTY_KEY, "plan_type")
        .agg(counts.alias("counts"), F.bit_or(snapshot_bit).alias("present"))
    )


def _unpivot_snapshots(pivoted_df: DataFrame, snapshot_dates: list[date]) -> DataFrame:
    """Unpivot each `_pivot_snapshots` row into one row per `snapshot_date` present, with its `enrollment`."""
    return (
        pivoted_df.select("*", F.posexplode("counts").alias("place", "enrollment"))
        .filter(F.bit_get("present", "place") == 1)
        .withColumn(
            "snapshot_date", F.get(F.lit(snapshot_dates).cast("array<date>"), "place")
        )
    )
