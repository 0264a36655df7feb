"""Measure plan losses by region and find replacement plans for displaced members.

In this module, `entries` is the crosswalk for the study's first year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.functions.numbers import sum_or_zero
from carewalk.operators.joins import lookup_join, drop_nulls
from carewalk.operators.ordering import top_per_group
from carewalk.plans.crosswalk import (
    deduplicate_entries,
    flag_terminated,
    get_successor_links,
    get_terminated_plans,
)
from carewalk.plans.landscape import get_listings, statewide
from carewalk.plans.study import (
    DRUG_PLAN,
    COUNTY_KEY,
    PLAN_KEY,
    SUCCESSOR_KEY,
    UNKNOWN_STATE,
    Study,
)


def count_members_by_status(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Sum members by plan type and crosswalk status as `count`. A plan is counted in full for each successor."""
    plan_totals = members.groupBy(*PLAN_KEY, "plan_type").agg(
        F.sum("enrollment").alias("members")
    )
    status_counts = (
        deduplicate_entries(entries)
        .groupBy(*PLAN_KEY, "cw_status")
        .agg(F.count("*").alias("matches"))
    )
    return (
        lookup_join(plan_totals, status_counts, PLAN_KEY)
        .groupBy("plan_type", "cw_status")
        .agg(F.sum(F.col("members") * F.coalesce("matches", F.lit(1))).alias("count"))
    )


def count_members_losing_plans(
    members: DataFrame, entries: DataFrame, landscape: DataFrame, study: Study
) -> DataFrame:
    """Count members whose plan has no successor and no listing next year, by state and parent organization."""
    continuing_plans = (
        drop_nulls(entries, SUCCESSOR_KEY)
        .select(*PLAN_KEY)
        .union(get_listings(landscape, study.next_year, PLAN_KEY).select(*PLAN_KEY))
        .distinct()
        .withColumn("survives", F.lit(True))
    )
    is_discontinued = F.col("survives").isNull()
    return (
        lookup_join(drop_nulls(members, PLAN_KEY), continuing_plans, PLAN_KEY)
        .groupBy("state", "parent_organization")
        .agg(
            sum_or_zero("enrollment").alias("members"),
            sum_or_zero(F.when(is_discontinued, F.col("enrollment"))).alias(
                "lost_members"
            ),
            F.count_if(is_discontinued & F.col("enrollment").isNull()).alias(
                "hidden_lost_rows"
            ),
        )
        .withColumn("lost_share", F.try_divide("lost_members", "members"))
    )


def rank_counties_by_termination_share(
    members: DataFrame, entries: DataFrame, study: Study, count: int = 10
) -> DataFrame:
    """Return the top `count` counties per state by share of members in terminated plans."""
    members_with_location = members.filter(
        F.col("county").isNotNull() & (F.col("state") != UNKNOWN_STATE)
    )
    county_totals = (
        flag_terminated(members_with_location, entries, study.terminated)
        .groupBy(*COUNTY_KEY)
        .agg(
            F.sum("enrollment").alias("members"),
            F.sum(F.when(F.col("terminated"), F.col("enrollment"))).alias(
                "terminated_members"
            ),
        )
        .filter("members > 0 AND terminated_members > 0")
        .withColumn("terminated_share", F.try_divide("terminated_members", "members"))
    )
    sort_order = [F.desc("terminated_share"), F.desc("terminated_members"), "county"]
    return top_per_group(county_totals, ["state"], sort_order, count).select(
        "state",
        "position",
        "county",
        "members",
        "terminated_members",
        "terminated_share",
    )


def find_service_area_exits(
    members: DataFrame, entries: DataFrame, landscape: DataFrame, study: Study
) -> DataFrame:
    """Count members of continuing plans that are listed in their county but have no successor offered there."""
    member_counts = members.groupBy(*COUNTY_KEY, *PLAN_KEY).agg(
        sum_or_zero("enrollment").alias("members")
    )
    listed_plans = member_counts.join(
        get_listings(landscape, study.year, PLAN_KEY).drop("dd").distinct(),
        COUNTY_KEY + PLAN_KEY,
    )
    next_listings = (
        get_listings(landscape, study.next_year, SUCCESSOR_KEY).drop("dd").distinct()
    )
    statewide_listings = statewide(next_listings, study.next_statewide)

    transitions = lookup_join(
        listed_plans, get_successor_links(entries), PLAN_KEY, "inner"
    )
    transitions = lookup_join(
        transitions,
        next_listings.withColumn("in_county", F.lit(True)),
        COUNTY_KEY + SUCCESSOR_KEY,
    )
    transitions = lookup_join(
        transitions,
        statewide_listings.withColumn("in_state", F.lit(True)),
        ["state", *SUCCESSOR_KEY],
    )
    return (
        transitions.groupBy(*COUNTY_KEY, *PLAN_KEY, "members")
        .agg(
            F.count("*").alias("n_successors"),
            F.count(F.coalesce("in_county", "in_state")).alias("n_offered"),
        )
        .filter(F.col("n_offered") == 0)
        .select(*COUNTY_KEY, *PLAN_KEY, "n_successors", "members")
    )


def find_replacement_plans(
    members: DataFrame,
    entries: DataFrame,
    landscape: DataFrame,
    study: Study,
    count: int = 3,
) -> DataFrame:
    """Return up to `count` alternatives with the lowest deductibles for each terminated plan and county."""
    candidates = (
        drop_nulls(
            get_listings(landscape, study.next_year, SUCCESSOR_KEY),
            [*SUCCESSOR_KEY, "dd"],
        )
        .groupBy("state", F.col("county").alias("market"), *SUCCESSOR_KEY)
        .agg(F.min("dd").alias("dd_next"))
    )
    # Only the terminated plan itself can be filtered out, so the top `count + 1` per market give an exact result.
    top_candidates = (
        top_per_group(
            candidates, ["state", "market"], ["dd_next", *SUCCESSOR_KEY], count + 1
        )
        .groupBy("state", "market")
        .agg(
            F.sort_array(F.collect_list(F.struct("dd_next", *SUCCESSOR_KEY))).alias(
                "shortlist"
            )
        )
    )
    market = F.when(
        F.max(F.col("plan_type") == DRUG_PLAN), study.next_statewide
    ).otherwise(F.col("county"))
    terminated_plans = (
        lookup_join(
            drop_nulls(members, ["county"]),
            get_terminated_plans(entries, study.terminated),
            PLAN_KEY,
            "inner",
        )
        .groupBy(*COUNTY_KEY, *PLAN_KEY)
        .agg(market.alias("market"))
    )
    alternatives = F.filter(
        "shortlist",
        lambda plan: (plan["cid_next"] != F.col("cid_curr"))
        | (plan["pid_next"] != F.col("pid_curr")),
    )
    return (
        lookup_join(terminated_plans, top_candidates, ["state", "market"], "inner")
        .select(
            *COUNTY_KEY,
            *PLAN_KEY,
            F.posexplode(F.slice(alternatives, 1, count)).alias("index", "offer"),
        )
        .withColumn("position", F.col("index") + 1)
        .select(
            *COUNTY_KEY,
            *PLAN_KEY,
            "position",
            "offer.cid_next",
            "offer.pid_next",
            "offer.dd_next",
        )
    )
