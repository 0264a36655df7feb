"""Member-weighted summaries of the rows of `deductible_changes`."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.functions.numbers import sum_or_zero
from carewalk.operators.joins import lookup_join
from carewalk.operators.statistics import (
    aggregate_to_rows,
    bootstrap_ratios,
    weighted_percentiles,
)
from carewalk.plans.deductibles import (
    BOUNDS,
    deductible_changes,
    with_deductible_bounds,
)
from carewalk.plans.landscape import deductible_range, get_listings
from carewalk.plans.study import DRUG_PLAN, COUNTY_KEY, PLAN_KEY, SUCCESSOR_KEY, Study
from carewalk.sources.scratch import materialize

# SQL predicates for the cohorts used in the headline averages. The cohorts overlap.
COHORTS = {
    "overall": "true",
    "non_pdp": f"plan_type != '{DRUG_PLAN}'",
    "from_zero": "dd_curr = 0",
}

_BREAKDOWN_FLAGS = {
    "state": "by_state",
    "parent_organization": "by_parent",
    "plan_type": "by_type",
}


def average_change(changes: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute average change bounds and the member count. Members with unknown changes count in the denominator."""
    return changes.groupBy(*group_by).agg(
        *_weighted_averages(_member_weight()), F.sum(_member_weight()).alias("members")
    )


def cohort_average(changes: DataFrame, cohort: str) -> DataFrame:
    """Compute `average_change` for one of the `COHORTS`, returning exactly one row."""
    return average_change(changes.filter(COHORTS[cohort]))


def headline_averages(changes: DataFrame) -> DataFrame:
    """Compute `average_change` for all `COHORTS` in a single pass."""

    def build_aggs(in_cohort: Column) -> list[Column]:
        weight = F.when(in_cohort, _member_weight())
        return [*_weighted_averages(weight), F.sum(weight).alias("members")]

    return _aggregate_by_cohort(changes, build_aggs)


def matched_averages(changes: DataFrame) -> DataFrame:
    """Compute the headline averages, excluding members whose change is unknown."""
    is_matched = F.col("dd_diff_max").isNotNull()

    def build_aggs(in_cohort: Column) -> list[Column]:
        matched_weight = F.when(in_cohort & is_matched, _member_weight())
        return [
            *_weighted_averages(matched_weight),
            sum_or_zero(matched_weight).alias("matched_members"),
            sum_or_zero(F.when(in_cohort & ~is_matched, _member_weight())).alias(
                "excluded_members"
            ),
        ]

    return _aggregate_by_cohort(changes, build_aggs)


def same_segment_averages(
    changes: DataFrame, landscape: DataFrame, study: Study
) -> DataFrame:
    """Compute the average change per state and market segment.

    Assumes displaced drug-plan members choose a state-wide plan and other displaced members choose a county plan.
    """
    ranges = deductible_range(
        get_listings(landscape, study.next_year, SUCCESSOR_KEY), COUNTY_KEY, "market"
    )
    is_drug_plan = F.col("plan_type") == DRUG_PLAN
    segmented = changes.withColumns(
        {
            "segment": F.when(is_drug_plan, "pdp").otherwise("other"),
            "market": F.when(is_drug_plan, study.next_statewide).otherwise(
                F.col("county")
            ),
        }
    )
    joined = lookup_join(
        segmented, ranges.withColumnRenamed("county", "market"), ["state", "market"]
    )
    market_bounds = {bound: F.col(f"market_{bound}") for bound in BOUNDS}
    return average_change(
        with_deductible_bounds(joined, study, market_bounds), ["state", "segment"]
    )


def even_split_averages(
    members: DataFrame, entries: DataFrame, landscape: DataFrame, study: Study
) -> DataFrame:
    """Compute the average change per plan type, splitting each member's weight evenly across their matches."""
    group_cols = ["plan_type", *COUNTY_KEY, *PLAN_KEY]
    # Rows with the same grouping key have the same matches, so they can be aggregated before the split.
    member_totals = members.groupBy(*group_cols).agg(
        F.sum("enrollment").cast("double").alias("enrollment")
    )
    copies = F.col("copies")
    mean_changes = (
        deductible_changes(member_totals, entries, landscape, study)
        .groupBy(*group_cols, "enrollment")
        .agg(
            *[
                (F.sum(F.col(f"dd_diff_{b}") * copies) / F.sum(copies)).alias(
                    f"dd_diff_{b}"
                )
                for b in BOUNDS
            ]
        )
    )
    return average_change(mean_changes.withColumn("copies", F.lit(1)), ["plan_type"])


def zero_deductible_outcomes(changes: DataFrame) -> DataFrame:
    """Count members who keep, lose or may lose a zero deductible, by parent organisation."""
    outcome = (
        F.when(F.col("dd_next_max").isNull(), "unknown")
        .when(F.col("dd_next_min") > 0, "loses")
        .when(F.col("dd_next_max") > 0, "may_lose")
        .otherwise("keeps")
    )
    return (
        changes.filter(COHORTS["from_zero"])
        .groupBy("parent_organization", outcome.alias("outcome"))
        .agg(
            sum_or_zero(_member_weight()).alias("members"),
            *[
                sum_or_zero(_weighted_change(bound, _member_weight())).alias(
                    f"added_dollars_{bound}"
                )
                for bound in BOUNDS
            ],
        )
    )


def contributions_by_status(changes: DataFrame) -> DataFrame:
    """Decompose the overall average change into additive contributions by crosswalk status."""
    # Every status needs the grand total. Materialize this small aggregate to avoid recomputing the joins for it.
    status_averages = materialize(average_change(changes, ["cw_status"]))
    share = F.try_divide("members", status_averages.agg(F.sum("members")).scalar())
    return status_averages.select(
        "cw_status",
        "members",
        share.alias("member_share"),
        *[
            (F.col(f"avg_change_{bound}") * share).alias(f"contribution_{bound}")
            for bound in BOUNDS
        ],
    )


def suppressed_count_sensitivity(
    changes: DataFrame, imputed_counts: Sequence[int] = (0, 1, 5, 10)
) -> DataFrame:
    """Compute the overall average change for each value imputed for suppressed counts (ten members or fewer)."""

    def build_scenario(imputed_count: int) -> Column:
        weight = F.coalesce("enrollment", F.lit(imputed_count)) * F.col("copies")
        return F.struct(
            F.lit(imputed_count).alias("hidden_as"),
            *_weighted_averages(weight),
            F.sum(weight).alias("members"),
        )

    return aggregate_to_rows(changes, map(build_scenario, imputed_counts))


def average_change_cube(changes: DataFrame) -> DataFrame:
    """Compute the average change by state, parent organisation and plan type, with all subtotals."""
    # The cube expands each input row eight times, so pre-aggregate to the finest grain first.
    base_totals = changes.groupBy(*_BREAKDOWN_FLAGS).agg(
        F.sum(_member_weight()).alias("members"),
        *[
            F.sum(_weighted_change(bound, _member_weight())).alias(f"dollars_{bound}")
            for bound in BOUNDS
        ],
        F.lit(True).alias("occurs"),
    )
    # A placeholder row ensures the grand total is returned even when the input is empty.
    placeholder = changes.sparkSession.sql("SELECT false AS occurs")
    return (
        base_totals.unionByName(placeholder, allowMissingColumns=True)
        .cube(*_BREAKDOWN_FLAGS)
        .agg(
            *[
                (F.grouping(column) == 0).alias(flag)
                for column, flag in _BREAKDOWN_FLAGS.items()
            ],
            F.sum("members").alias("members"),
            *[
                F.try_divide(F.sum(f"dollars_{b}"), F.sum("members")).alias(
                    f"avg_change_{b}"
                )
                for b in BOUNDS
            ],
            F.max("occurs").alias("occurs"),
        )
        .filter("occurs OR NOT (by_state OR by_parent OR by_type)")
        .select(
            *_BREAKDOWN_FLAGS.values(),
            *_BREAKDOWN_FLAGS,
            "members",
            "avg_change_max",
            "avg_change_min",
        )
    )


def change_percentiles(
    changes: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute exact member-weighted percentiles of the minimum and maximum change per state."""
    unpivoted = (
        changes.filter("enrollment > 0 AND dd_diff_max IS NOT NULL")
        .select(
            "state",
            _member_weight().alias("members"),
            *[F.col(f"dd_diff_{bound}").alias(bound) for bound in BOUNDS],
        )
        .unpivot(["state", "members"], list(BOUNDS), "bound", "change")
    )
    return weighted_percentiles(
        unpivoted, ["state", "bound"], "change", "members", percentiles
    )


def change_uncertainty(
    changes: DataFrame, n_resamples: int = 500, seed: int = 0
) -> DataFrame:
    """Compute both bounds on the overall average, with standard errors from a county-level cluster bootstrap."""
    weighted_changes = {
        bound: _weighted_change(bound, _member_weight()) for bound in BOUNDS
    }
    ratios = bootstrap_ratios(
        changes, COUNTY_KEY, weighted_changes, _member_weight(), n_resamples, seed
    )
    return ratios.withColumnRenamed("measure", "bound")


def _member_weight() -> Column:
    return F.expr("enrollment * copies")


def _weighted_change(bound: str, weight: Column) -> Column:
    return F.col(f"dd_diff_{bound}") * weight


def _weighted_averages(weight: Column) -> list[Column]:
    return [
        F.try_divide(F.sum(_weighted_change(b, weight)), F.sum(weight)).alias(
            f"avg_change_{b}"
        )
        for b in BOUNDS
    ]


def _aggregate_by_cohort(
    changes: DataFrame, build_aggs: Callable[[Column], list[Column]]
) -> DataFrame:
    structs = [
        F.struct(F.lit(name).alias("cohort"), *build_aggs(F.expr(predicate)))
        for name, predicate in COHORTS.items()
    ]
    return aggregate_to_rows(changes, structs)
