"""Compute changes in members' drug deductibles from one plan year to the next.

Members of a continuing plan get its successor's deductible. Members whose plan is terminated or missing
from the crosswalk could choose any plan in their region, so only lower and upper bounds on their change
are known. Members are assumed not to switch plans voluntarily.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.functions.numbers import sum_or_zero
from carewalk.operators.copies import expand_copies, publish_expanded_rows
from carewalk.operators.joins import lookup_join
from carewalk.plans.crosswalk import deduplicate_entries
from carewalk.plans.enrollment import PLAN_ATTRIBUTES
from carewalk.plans.landscape import (
    get_listings_with_counts,
    deductible_range,
    in_year,
    get_listings,
    statewide,
)
from carewalk.plans.study import (
    COUNTY_KEY,
    PLAN_KEY,
    SUCCESSOR_KEY,
    UNKNOWN_STATE,
    Study,
)
from carewalk.sources.scratch import materialize, store

BOUNDS = ("max", "min")


def deductible_changes(
    members: DataFrame, entries: DataFrame, landscape: DataFrame, study: Study
) -> DataFrame:
    """Join member rows to their successors and matching listings, and compute deductible change bounds.

    `entries` is the crosswalk for the study's first year. Duplicate listings each count as a match, but
    the multiplicity is tracked in `copies` to avoid join fan-out. This keeps every summary linear in its
    input size, regardless of the number of duplicates.

    The statewide listings and regional ranges are materialized first so that Spark has size statistics and,
    when they are small enough, can broadcast them instead of shuffling the members.
    """
    listings = materialize(get_listings_with_counts(landscape, study))
    current_listings, next_listings = (
        listings.filter(F.col("year") == year)
        .drop("year")
        .toDF(*COUNTY_KEY, *plan_key, "dd", "listed")
        for year, plan_key in ((study.year, PLAN_KEY), (study.next_year, SUCCESSOR_KEY))
    )

    df = lookup_join(
        members.withColumn("copies", F.lit(1).cast("long")),
        deduplicate_entries(entries),
        PLAN_KEY,
    )
    df = _with_deductible(df, current_listings, PLAN_KEY, study.statewide, "dd_curr")
    df = _with_deductible(
        df, next_listings, SUCCESSOR_KEY, study.next_statewide, "dd_next"
    )
    df = lookup_join(
        df,
        store(deductible_range(next_listings, COUNTY_KEY, "county"), "county-ranges"),
        COUNTY_KEY,
    )
    df = lookup_join(
        df,
        store(deductible_range(next_listings, ["state"], "state"), "state-ranges"),
        ["state"],
    )
    return with_deductible_bounds(
        df,
        study,
        {bound: F.coalesce(f"county_{bound}", f"state_{bound}") for bound in BOUNDS},
    )


def with_deductible_bounds(
    df: DataFrame, study: Study, fallback_bounds: dict[str, Column]
) -> DataFrame:
    """Add `dd_next_*` and `dd_diff_*`, given the 'max' and 'min' deductibles available to displaced members."""
    is_continuing = F.col("cw_status") != study.terminated
    columns = {}
    for bound, fallback in fallback_bounds.items():
        deductible = F.when(is_continuing, F.col("dd_next")).otherwise(fallback)
        columns[f"dd_next_{bound}"] = deductible
        columns[f"dd_diff_{bound}"] = deductible - F.col("dd_curr")
    return df.withColumns(columns)


def build_detail(changes: DataFrame) -> DataFrame:
    """The published form of `deductible_changes`: every copy as a row, with the member-weighted changes."""
    return expand_copies(_select_detail_columns(changes))


def publish_detail(changes: DataFrame, path: str) -> DataFrame:
    """Write the detail table (see `build_detail`) without a shuffle and return the stored table."""
    return publish_expanded_rows(_select_detail_columns(changes), path)


def audit_deductible_matches(
    members: DataFrame, landscape: DataFrame, study: Study
) -> DataFrame:
    """Count members per state by the grain of their current deductible match, or the reason they are unmatched."""
    listings = (
        get_listings(landscape, study.year, PLAN_KEY)
        .groupBy(*COUNTY_KEY, *PLAN_KEY)
        .agg((F.count("dd") > 0).alias("priced"))
    )
    plans = (
        landscape.filter(in_year(study.year) | in_year(study.next_year))
        .groupBy("contract_id", "plan_id")
        .agg(F.max(in_year(study.year)))
        .toDF(*PLAN_KEY, "listed_now")
    )
    joined_df = lookup_join(
        members,
        listings.withColumnRenamed("priced", "by_county"),
        COUNTY_KEY + PLAN_KEY,
    )
    joined_df = lookup_join(
        joined_df,
        statewide(listings, study.statewide).withColumnRenamed("priced", "by_state"),
        ["state", *PLAN_KEY],
    )
    outcome = (
        F.when(F.col("state") == UNKNOWN_STATE, "unknown_state")
        .when(F.col("by_county"), "county")
        .when(F.col("by_state"), "statewide")
        .when(F.coalesce("by_county", "by_state").isNotNull(), "no_deductible")
        .when(F.col("listed_now"), "listed_elsewhere")
        .when(F.col("listed_now").isNotNull(), "next_year_only")
        .otherwise("unlisted")
    )
    return (
        lookup_join(joined_df, plans, PLAN_KEY)
        .groupBy("state", outcome.alias("outcome"))
        .agg(F.count("*").alias("n_rows"), sum_or_zero("enrollment").alias("members"))
    )


def _select_detail_columns(changes: DataFrame) -> DataFrame:
    return changes.select(
        *PLAN_ATTRIBUTES,
        *COUNTY_KEY,
        *PLAN_KEY,
        "enrollment",
        "dd_curr",
        *[f"dd_next_{bound}" for bound in BOUNDS],
        *[f"dd_diff_{bound}" for bound in BOUNDS],
        *[
            (F.col(f"dd_diff_{bound}") * F.col("enrollment")).alias(
                f"wt_dd_diff_{bound}"
            )
            for bound in BOUNDS
        ],
        "cw_status",
        "copies",
    )


def _with_deductible(
    df: DataFrame,
    listings: DataFrame,
    plan_key: Sequence[str],
    statewide_marker: str,
    output_col: str,
) -> DataFrame:
    """Add the plan's county-level deductible as `output_col`, falling back to its statewide deductible."""
    df = df.withColumn(output_col, F.lit(None))
    for region_key, lookup_df in (
        (COUNTY_KEY, listings),
        (["state"], store(statewide(listings, statewide_marker), "statewide")),
    ):
        updates = {
            output_col: F.coalesce(output_col, "dd"),
            "copies": F.col("copies") * F.coalesce("listed", F.lit(1)),
        }
        df = (
            lookup_join(df, lookup_df, [*region_key, *plan_key])
            .withColumns(updates)
            .drop("dd", "listed")
        )
    return df
