"""Query and validate the landscape, which lists the plans offered in each region and their drug deductible, `dd`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.functions.text import without_accents
from carewalk.operators.copies import deduplicate_with_counts
from carewalk.operators.joins import lookup_join, drop_nulls
from carewalk.operators.spelling import fuzzy_match_names
from carewalk.plans.study import (
    COUNTY_KEY,
    PLAN_KEY,
    STATEWIDE_MARKERS,
    SUCCESSOR_KEY,
    TERMINATED,
    Study,
)

DEDUCTIBLE = "part_d_drug_deductible"
LISTING_KEY = [*COUNTY_KEY, "contract_id", "plan_id"]


def in_year(year: int) -> Column:
    """Check whether `snapshot_date` is in `year`. Unlike `year(...)`, a date range allows predicate pushdown."""
    return F.col("snapshot_date").between(date(year, 1, 1), date(year, 12, 31))


def get_listings(landscape: DataFrame, year: int, plan_key: Sequence[str]) -> DataFrame:
    """Return one year's listings as `state`, `county`, the contract and plan IDs renamed to `plan_key`, and `dd`."""
    return (
        landscape.filter(in_year(year))
        .select(*LISTING_KEY, DEDUCTIBLE)
        .toDF(*COUNTY_KEY, *plan_key, "dd")
    )


def get_listings_with_counts(landscape: DataFrame, study: Study) -> DataFrame:
    """Deduplicate both study years' listings in a single scan, adding `year` and the occurrence count `listed`."""
    listings = landscape.filter(in_year(study.year) | in_year(study.next_year))
    return deduplicate_with_counts(
        listings.select(
            F.year("snapshot_date").alias("year"), *LISTING_KEY, DEDUCTIBLE
        ),
        "listed",
    )


def statewide(listings: DataFrame, statewide_marker: str) -> DataFrame:
    """Filter to statewide listings and drop the county column."""
    return listings.filter(F.col("county") == statewide_marker).drop("county")


def deductible_range(
    listings: DataFrame, region_key: Sequence[str], prefix: str
) -> DataFrame:
    """Return the minimum and maximum deductible per region as `<prefix>_min` and `<prefix>_max`."""
    return listings.groupBy(*region_key).agg(
        F.min("dd").alias(f"{prefix}_min"), F.max("dd").alias(f"{prefix}_max")
    )


def regional_bounds(landscape: DataFrame, year: int) -> DataFrame:
    """Compute one year's deductible range per county and per state in a single scan."""
    return (
        landscape.filter(in_year(year))
        .groupingSets([COUNTY_KEY, ["state"]], *COUNTY_KEY)
        .agg(
            F.when(F.grouping("county") == 0, "county")
            .otherwise("state")
            .alias("level"),
            F.min(DEDUCTIBLE).alias("dd_min"),
            F.max(DEDUCTIBLE).alias("dd_max"),
            F.count(DEDUCTIBLE).alias("priced_rows"),
        )
        .select("level", *COUNTY_KEY, "dd_min", "dd_max", "priced_rows")
    )


def find_duplicate_listings(landscape: DataFrame) -> DataFrame:
    """Find listings duplicated within a year and flag those with conflicting deductibles."""
    dd_min = F.min(DEDUCTIBLE)
    dd_max = F.max(DEDUCTIBLE)
    non_null_count = F.count(DEDUCTIBLE)
    return (
        drop_nulls(landscape, LISTING_KEY)
        .groupBy(F.year("snapshot_date").alias("plan_year"), *LISTING_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            dd_min.alias("dd_min"),
            dd_max.alias("dd_max"),
            (
                (non_null_count > 0)
                & ((non_null_count < F.count("*")) | (dd_min != dd_max))
            ).alias("conflicting"),
        )
        .filter(F.col("n_rows") > 1)
    )


def coverage_changes(landscape: DataFrame, study: Study) -> DataFrame:
    """Count each year's plans, exits and entrants per county, and flag counties with no plans next year."""
    is_current_year = in_year(study.year)
    is_next_year = in_year(study.next_year)
    is_zero = F.col(DEDUCTIBLE) == 0
    plans = (
        drop_nulls(landscape, LISTING_KEY)
        .filter(
            (is_current_year | is_next_year)
            & ~F.col("county").isin(
                study.statewide, study.next_statewide, *STATEWIDE_MARKERS
            )
        )
        .groupBy(*LISTING_KEY)
        .agg(
            F.max(is_current_year).alias("curr"),
            F.max(is_next_year).alias("next"),
            F.max(is_current_year & is_zero).alias("zero_curr"),
            F.max(is_next_year & is_zero).alias("zero_next"),
        )
    )
    return plans.groupBy(*COUNTY_KEY).agg(
        F.count_if("curr").alias("plans_curr"),
        F.count_if("next").alias("plans_next"),
        F.count_if(~F.col("next")).alias("plans_left"),
        F.count_if(~F.col("curr")).alias("plans_entered"),
        F.count_if("zero_curr").alias("zero_plans_curr"),
        F.count_if("zero_next").alias("zero_plans_next"),
        (F.count_if("next") == 0).alias("uncovered"),
    )


def find_crosswalk_mismatches(entries: DataFrame, landscape: DataFrame) -> DataFrame:
    """Return one row per plan and `finding` where a year's crosswalk conflicts with that or the next year's listings.

    A year is checked only if it has a crosswalk and both years have listings.
    """
    plan_key = ["contract_id", "plan_id"]
    listed_plans = landscape.select(
        F.year("snapshot_date").alias("year"), *plan_key
    ).distinct()
    plan_roles = (
        listed_plans.selectExpr(
            "stack(2, year, 'before', year - 1, 'after') AS (from_year, role)",
            *plan_key,
        )
        .union(
            entries.select(
                "from_year",
                F.when(F.col("cw_status") == TERMINATED, "ended").otherwise("old"),
                *PLAN_KEY,
            )
        )
        .union(entries.select("from_year", F.lit("new"), *SUCCESSOR_KEY))
    )

    def has_any_role(*roles: str) -> Column:
        return F.max(F.col("role").isin(*roles))

    listed_before = has_any_role("before")
    listed_after = has_any_role("after")
    is_source = has_any_role("old", "ended")
    is_successor = has_any_role("new")
    mismatch_rules = {
        "unmapped": listed_before & ~is_source,
        "no_origin": listed_after & ~is_successor,
        "old_unlisted": is_source & ~listed_before,
        "new_unlisted": is_successor & ~listed_after,
        "terminated_but_listed": has_any_role("ended") & listed_after,
    }
    findings = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in mismatch_rules.items()]
        )
    )
    eligible_years = (
        plan_roles.groupBy("from_year")
        .agg((listed_before & listed_after & is_successor).alias("checked"))
        .filter("checked")
    )
    return (
        drop_nulls(plan_roles, plan_key)
        .filter(
            F.array_contains(
                eligible_years.agg(F.collect_list("from_year")).scalar(),
                F.col("from_year"),
            )
        )
        .groupBy("from_year", *plan_key)
        .agg(F.explode(findings).alias("finding"))
    )


def estimate_deductible_percentiles(
    landscape: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate deductible percentiles per year and state using mergeable quantile sketches."""
    estimates = F.percentile_approx(
        DEDUCTIBLE,
        [percentile / 100 for percentile in percentiles],
        round(1 / rank_error),
    )
    return (
        drop_nulls(landscape, [DEDUCTIBLE])
        .groupBy(F.year("snapshot_date").alias("plan_year"), "state")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def reconcile_counties(
    enrollment: DataFrame, landscape: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Fuzzy-match counties found only in enrollment to counties found only in the landscape, within each state."""
    distinct_counties = enrollment.select(
        F.col("state").alias("state_code"), "county"
    ).distinct()
    enrollment_counties = lookup_join(
        distinct_counties, state_codes, ["state_code"], "inner"
    ).select("state_name", "county", F.lit(True))
    landscape_counties = landscape.filter(
        ~F.col("county").isin(STATEWIDE_MARKERS)
    ).select(*COUNTY_KEY, F.lit(False).alias("enrolled"))
    counties = (
        drop_nulls(landscape_counties.union(enrollment_counties), COUNTY_KEY)
        .groupBy(*COUNTY_KEY)
        .agg(
            F.min("enrolled").alias("only_enrolled"),
            F.min(~F.col("enrolled")).alias("only_listed"),
        )
    )
    normalized_name = F.trim(without_accents(F.lower("county")))
    match_key = F.regexp_replace(normalized_name, r" county\z|[^a-z]", "")
    unmatched_counties = counties.filter("only_enrolled")
    candidates = counties.filter("only_listed")
    matches = fuzzy_match_names(
        unmatched_counties, candidates, ["state"], "county", match_key
    )
    return matches.withColumnRenamed("match", "landscape_county")


def normalize_join_keys(
    enrollment: DataFrame, landscape: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Normalize enrollment to uppercase state codes, three-digit plan IDs and the landscape's county names."""
    padded_plan_id = F.when(
        F.col("plan_id").rlike(r"^[0-9]{1,2}\z"), F.lpad("plan_id", 3, "0")
    ).otherwise(F.col("plan_id"))
    normalized_df = enrollment.withColumns(
        {"state": F.upper(F.trim("state")), "plan_id": padded_plan_id}
    )
    county_matches = reconcile_counties(
        normalized_df, landscape, state_codes
    ).withColumnRenamed("state", "state_name")
    county_mapping = lookup_join(county_matches, state_codes, ["state_name"]).select(
        F.col("state_code").alias("state"), "county", "landscape_county"
    )
    corrected_df = lookup_join(normalized_df, county_mapping, COUNTY_KEY).withColumn(
        "county", F.coalesce("landscape_county", "county")
    )
    return corrected_df.drop("landscape_county")
