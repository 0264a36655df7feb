"""Market analysis: enrollment trends, ownership history, concentration and parent organisation footprint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewalk.functions.numbers import sum_or_zero
from carewalk.operators.joins import lookup_join, drop_nulls
from carewalk.plans.crosswalk import flag_terminated
from carewalk.plans.enrollment import ENROLLMENT_KEY, settled_cells
from carewalk.plans.study import DRUG_PLAN, COUNTY_KEY, UNKNOWN_STATE, Study
from carewalk.sources.table import Table

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def monthly_trend(enrollment: DataFrame) -> DataFrame:
    """Count members and counties per plan and snapshot, with member changes since the prior snapshot and year."""
    monthly_totals = (
        settled_cells(enrollment)
        .groupBy("contract_id", "plan_id", "snapshot_date")
        .agg(
            sum_or_zero("enrollment").alias("members"),
            F.count("*").alias("n_counties"),
            F.count_if(F.col("enrollment").isNull()).alias("hidden_counties"),
        )
    )
    # The number of snapshot dates bounds both the collected list and each plan's window partition.
    calendar = (
        drop_nulls(enrollment, ENROLLMENT_KEY)
        .select("snapshot_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("snapshot_date")).alias("dates"))
        .select(F.posexplode("dates").alias("snapshot_number", "snapshot_date"))
    )
    date_key = (
        F.year("snapshot_date") * 10_000
        + F.month("snapshot_date") * 100
        + F.day("snapshot_date")
    )

    def member_change(order_col: Column, offset: int) -> Column:
        prior_window = (
            Window.partitionBy("contract_id", "plan_id")
            .orderBy(order_col)
            .rangeBetween(-offset, -offset)
        )
        return F.col("members") - F.max("members").over(prior_window)

    return lookup_join(monthly_totals, calendar, ["snapshot_date"]).select(
        *monthly_totals.columns,
        member_change(F.col("snapshot_number"), 1).alias("month_change"),
        member_change(date_key, 10_000).alias("year_change"),
    )


def owner_history(enrollment: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each contract's parent organisation."""
    newest_first = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - loaded_at")
    owners = (
        drop_nulls(enrollment, ["contract_id", "parent_organization"])
        .groupBy("contract_id", "snapshot_date", "parent_organization")
        .agg(F.max("loaded_at").alias("loaded_at"))
        .groupBy("contract_id", F.col("snapshot_date").alias("valid_from"))
        .agg(
            F.min_by(
                "parent_organization", F.struct(newest_first, "parent_organization")
            ).alias("owner")
        )
    )
    # After aggregation, each contract's window partition has one row per snapshot, regardless of input size.
    contract_window = Window.partitionBy("contract_id")
    history_window = contract_window.orderBy("valid_from")
    period_starts = owners.withColumns(
        {
            "number": F.row_number().over(history_window),
            "end_number": F.count("*").over(contract_window) + 1,
            "same_owner": F.lag("owner")
            .over(history_window)
            .eqNullSafe(F.col("owner")),
        }
    ).filter("NOT same_owner")
    return period_starts.select(
        "contract_id",
        "valid_from",
        F.lead("valid_from").over(history_window).alias("valid_to"),
        F.col("owner").alias("parent_organization"),
        (
            F.coalesce(F.lead("number").over(history_window), "end_number")
            - F.col("number")
        ).alias("n_snapshots"),
    )


def compute_hhi(members: DataFrame, entries: DataFrame, study: Study) -> DataFrame:
    """Compute each county's Herfindahl-Hirschman index over parent organisations, with and without terminated plans."""
    market_members = drop_nulls(members, ["county", "parent_organization"]).filter(
        (F.col("enrollment") > 0)
        & (F.col("state") != UNKNOWN_STATE)
        & (F.col("plan_type") != DRUG_PLAN)
    )
    parent_totals = (
        flag_terminated(market_members, entries, study.terminated)
        .groupBy(*COUNTY_KEY, "parent_organization")
        .agg(
            F.sum("enrollment").alias("now"),
            F.sum(F.when(~F.col("terminated"), F.col("enrollment"))).alias("after"),
        )
    )

    def hhi(members_col: str) -> Column:
        return F.sum(F.pow(members_col, 2)) / F.pow(F.sum(members_col), 2)

    return parent_totals.groupBy(*COUNTY_KEY).agg(
        F.sum("now").alias("members"),
        F.count("*").alias("n_parents"),
        hhi("now").alias("hhi"),
        F.min_by(
            "parent_organization", F.struct(-F.col("now"), "parent_organization")
        ).alias("top_parent"),
        F.count("after").alias("n_parents_after"),
        hhi("after").alias("hhi_after"),
    )


def store_footprint_summaries(enrollment: DataFrame, path: str) -> DataFrame:
    """Write HyperLogLog sketches per parent organisation and snapshot, and return all stored summaries.

    `enrollment` only needs new or restated months, but each must be complete. Other partitions are preserved.
    """
    summaries = (
        drop_nulls(enrollment, ["parent_organization", *ENROLLMENT_KEY])
        .groupBy("parent_organization", "snapshot_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*COUNTY_KEY), _SKETCH_PRECISION).alias(
                "counties"
            ),
            F.hll_sketch_agg(
                F.xxhash64("contract_id", "plan_id"), _SKETCH_PRECISION
            ).alias("plans"),
        )
    )
    table = Table(enrollment.sparkSession, path, partition_by=F.col("snapshot_date"))
    table.replace_partitions(summaries)
    return table.read()


def estimate_footprint(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counties and plans per parent organisation, by quarter and overall (null quarter)."""
    grouping_sets = [["parent_organization", "quarter_start"], ["parent_organization"]]
    return (
        summaries.withColumn("quarter_start", F.trunc("snapshot_date", "quarter"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("counties")).alias("approx_counties"),
            F.hll_sketch_estimate(F.hll_union_agg("plans")).alias("approx_plans"),
        )
    )
