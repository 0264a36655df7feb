"""Project next year's enrollment assuming all members follow the crosswalk, and backtest that assumption."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.functions.numbers import sum_or_zero
from carewalk.operators.joins import lookup_join, drop_nulls
from carewalk.plans.crosswalk import to_entries, has_id_change, get_links_with_counts
from carewalk.plans.enrollment import settled_cells, with_plan_keys
from carewalk.plans.study import PLAN_KEY, SUCCESSOR_KEY


def project_members(snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """Allocate each plan's enrollment in a snapshot evenly across its successors, by state.

    Members without a successor are grouped under a null plan key, so the total is preserved.
    """
    plan_totals = (
        with_plan_keys(snapshot)
        .groupBy(*PLAN_KEY, "state")
        .agg(sum_or_zero("enrollment").alias("members"))
    )
    allocation = F.col("members") / F.coalesce("n_successors", F.lit(1))
    return (
        lookup_join(plan_totals, get_links_with_counts(entries), PLAN_KEY)
        .groupBy(*SUCCESSOR_KEY, "state")
        .agg(
            F.sum(allocation).alias("members"),
            sum_or_zero(F.when(has_id_change(), allocation)).alias("moved_members"),
        )
    )


def sponsor_flows(snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """Count members the crosswalk moves to another contract, by source and destination parent organisation.

    The destination is the parent with the most members in that contract in the snapshot, or null for a new contract.
    """
    plan_totals = (
        with_plan_keys(snapshot)
        .groupBy(*PLAN_KEY, "parent_organization")
        .agg(sum_or_zero("enrollment").alias("members"))
    )
    owners = (
        drop_nulls(snapshot, ["parent_organization"])
        .groupBy(
            F.col("contract_id").alias("cid_next"),
            F.col("parent_organization").alias("parent"),
        )
        .agg(sum_or_zero("enrollment").alias("members"))
        .groupBy("cid_next")
        .agg(
            F.min_by("parent", F.struct(-F.col("members"), "parent")).alias("to_parent")
        )
    )
    transfers = lookup_join(
        plan_totals,
        get_links_with_counts(entries).filter("cid_next != cid_curr"),
        PLAN_KEY,
        "inner",
    )
    return (
        lookup_join(transfers, owners, ["cid_next"])
        .groupBy(F.col("parent_organization").alias("from_parent"), "to_parent")
        .agg(
            F.count("*").alias("n_links"),
            F.sum(F.col("members") / F.col("n_successors")).alias("members"),
        )
    )


def backtest(enrollment: DataFrame, crosswalk: DataFrame, year: int) -> DataFrame:
    """Project December enrollment for `year` into the following January and compare it with actual enrollment."""

    def count_members_on(snapshot_date: date) -> DataFrame:
        snapshot = settled_cells(
            enrollment.filter(F.col("snapshot_date") == snapshot_date)
        )
        return snapshot.groupBy("contract_id", "plan_id").agg(
            sum_or_zero("enrollment").alias("members")
        )

    december_totals = with_plan_keys(count_members_on(date(year, 12, 1)))
    allocations = (
        lookup_join(
            december_totals,
            get_links_with_counts(to_entries(crosswalk, year)),
            PLAN_KEY,
            "inner",
        )
        .select(*SUCCESSOR_KEY, F.col("members") / F.col("n_successors"))
        .toDF("contract_id", "plan_id", "received")
    )
    return (
        allocations.unionByName(
            count_members_on(date(year + 1, 1, 1)), allowMissingColumns=True
        )
        .groupBy("contract_id", "plan_id")
        .agg(
            F.count("received").alias("n_predecessors"),
            sum_or_zero("received").alias("projected"),
            sum_or_zero("members").alias("actual"),
        )
        .withColumn("ratio", F.try_divide("actual", "projected"))
    )
