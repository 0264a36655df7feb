"""Transformations for the crosswalk, which maps each plan to its successors in the next year.

An *entry* is a crosswalk row with the study's column names: `from_year`, the predecessor plan, the successor and
`cw_status`. A *link* is a distinct entry with no nulls in either plan key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.operators.joins import lookup_join, drop_nulls
from carewalk.plans.study import PLAN_KEY, SUCCESSOR_KEY, TERMINATED
from carewalk.sources.inputs import rename_columns

ENTRY_KEY = ["from_year", *PLAN_KEY, *SUCCESSOR_KEY]

# In the source data, "current" refers to the next year's plan.
_ENTRY_COLUMN_MAPPING = {
    "previous_contract_id": "cid_curr",
    "previous_plan_id": "pid_curr",
    "current_contract_id": "cid_next",
    "current_plan_id": "pid_next",
    "status": "cw_status",
}


def to_entries(crosswalk: DataFrame, year: int | None = None) -> DataFrame:
    """Convert crosswalk rows to entries, optionally filtered to one year."""
    entries = rename_columns(crosswalk, _ENTRY_COLUMN_MAPPING, "crosswalk").select(
        *ENTRY_KEY, "cw_status"
    )
    return entries if year is None else entries.filter(F.col("from_year") == year)


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by year, predecessor and successor, keeping the minimum status regardless of row order."""
    return entries.groupBy(*ENTRY_KEY).agg(F.min("cw_status").alias("cw_status"))


def deduplicate_entries_with_counts(entries: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_entries`, adding counts of source rows and distinct statuses per entry."""
    return (
        entries.groupBy(*ENTRY_KEY, "cw_status")
        .count()
        .groupBy(*ENTRY_KEY)
        .agg(
            F.min("cw_status").alias("cw_status"),
            F.sum("count").alias("n_rows"),
            F.count("cw_status").alias("n_statuses"),
        )
    )


def get_successor_links(entries: DataFrame) -> DataFrame:
    """Return the distinct entries with non-null predecessor and successor keys, regardless of status."""
    return drop_nulls(entries, PLAN_KEY + SUCCESSOR_KEY).select(*ENTRY_KEY).distinct()


def get_links_with_counts(entries: DataFrame) -> DataFrame:
    """Return the links from `get_successor_links`, each with its predecessor's `n_successors`."""
    links = get_successor_links(entries)
    successor_counts = links.groupBy("from_year", *PLAN_KEY).agg(
        F.count("*").alias("n_successors")
    )
    return lookup_join(links, successor_counts, ["from_year", *PLAN_KEY], "inner")


def get_terminated_plans(
    entries: DataFrame, terminated_status: str = TERMINATED
) -> DataFrame:
    """Return the distinct predecessor plans that any entry marks as terminated."""
    return (
        entries.filter(F.col("cw_status") == terminated_status)
        .select(*PLAN_KEY)
        .distinct()
    )


def flag_terminated(
    df: DataFrame, entries: DataFrame, terminated_status: str = TERMINATED
) -> DataFrame:
    """Add a boolean `terminated` column for each row's plan, without duplicating rows."""
    terminated_plans = get_terminated_plans(entries, terminated_status).withColumn(
        "terminated", F.lit(True)
    )
    return lookup_join(df, terminated_plans, PLAN_KEY).withColumn(
        "terminated", F.col("terminated").isNotNull()
    )


def has_id_change() -> Column:
    """Return whether the successor's contract ID or plan ID differs from the predecessor's."""
    return (F.col("cid_next") != F.col("cid_curr")) | (
        F.col("pid_next") != F.col("pid_curr")
    )


def classify_transitions(
    entries: DataFrame, terminated_status: str = TERMINATED
) -> DataFrame:
    """Classify each predecessor plan and year as ended, split, merged, renumbered or continued."""
    distinct_entries = (
        drop_nulls(entries, PLAN_KEY)
        .groupBy(*ENTRY_KEY)
        .agg(
            F.max(F.col("cw_status").eqNullSafe(terminated_status)).alias("terminated")
        )
    )
    predecessor_counts = distinct_entries.groupBy("from_year", *SUCCESSOR_KEY).agg(
        F.count("*").alias("n_predecessors")
    )
    n_successors = F.count("n_predecessors")
    transition_type = (
        F.when(n_successors == 0, "ended")
        .when(n_successors > 1, "split")
        .when(F.max("n_predecessors") > 1, "merged")
        .when(
            F.max(F.col("n_predecessors").isNotNull() & has_id_change()), "renumbered"
        )
        .otherwise("continued")
    )
    return (
        lookup_join(distinct_entries, predecessor_counts, ["from_year", *SUCCESSOR_KEY])
        .groupBy("from_year", *PLAN_KEY)
        .agg(
            n_successors.alias("n_successors"),
            transition_type.alias("shape"),
            F.max("terminated").alias("marked_terminated"),
        )
    )
