"""Entry points for the 2024 to 2025 plan reports. Each runs on a directory of input tables.

Reports that write tables use a new scratch directory. To keep the output, call the underlying job directly.
"""

from __future__ import annotations

import uuid
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carewalk.operators.ordering import latest_snapshot
from carewalk.plans import (
    crosswalk,
    deductibles,
    disruption,
    forecasts,
    jobs,
    landscape,
    lineage,
    market,
    projection,
    summaries,
)
from carewalk.plans.crosswalk_store import CrosswalkStore, load_crosswalk_files
from carewalk.plans.enrollment import (
    audit_deliveries,
    get_latest_members,
    to_study_members,
    with_plan_keys,
)
from carewalk.plans.publication import CatalogInputs, refresh_published_study
from carewalk.plans.study import Study
from carewalk.sources.inputs import (
    resolve_catalog_names,
    load,
    load_all,
    resolve_table_location,
)
from carewalk.sources.scratch import new_scratch_path
from carewalk.sources.table import publish

STUDY = Study(2024, 2025)


def plan_transition_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study from raw crosswalk files and return members by status and the three headline averages."""
    output_path = new_scratch_path(spark, "transition-study")
    return jobs.run_transition_study(
        spark,
        STUDY.year,
        STUDY.next_year,
        jobs.StudyInputs.within(data_dir),
        output_path,
    )


def published_study_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare plan totals before and after refreshing the published detail view with a reissued crosswalk."""
    inputs = CatalogInputs(
        **resolve_catalog_names(
            spark, data_dir, [field.name for field in fields(CatalogInputs)]
        )
    )
    view_name = f"deductible_detail_{uuid.uuid4().hex}"
    return refresh_published_study(
        spark, inputs, view_name, new_scratch_path(spark, "published-study"), STUDY
    )


def crosswalk_landscape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plans with mismatches between the crosswalk and the listings for the two years it links."""
    raw_crosswalk, listings = load_all(
        spark, data_dir, "plan_crosswalk", "plan_landscape"
    )
    return landscape.find_crosswalk_mismatches(
        crosswalk.to_entries(raw_crosswalk), listings
    )


def discontinuation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by plan type and crosswalk status. Members of terminated plans must choose a new plan."""
    members = with_plan_keys(latest_snapshot(load(spark, data_dir, "plan_enrollment")))
    return publish(
        disruption.count_members_by_status(members, _load_entries(spark, data_dir)),
        new_scratch_path(spark, "statuses"),
    )


def deductible_change_detail(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the minimum and maximum deductible change for each enrollment row and successor."""
    return deductibles.publish_detail(
        _compute_changes(spark, data_dir, study), new_scratch_path(spark, "detail")
    )


def deductible_change_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on the average deductible change across all members."""
    return summaries.cohort_average(_compute_changes(spark, data_dir), "overall")


def deductible_change_non_pdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on the average deductible change, excluding stand-alone drug plans."""
    return summaries.cohort_average(_compute_changes(spark, data_dir), "non_pdp")


def deductible_change_from_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on the average deductible increase for members whose current deductible is zero."""
    return summaries.cohort_average(_compute_changes(spark, data_dir), "from_zero")


def deductible_change_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three headline averages in a single pass over the data."""
    return summaries.headline_averages(_compute_changes(spark, data_dir))


def deductible_change_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline averages, excluding members whose change is unknown."""
    return summaries.matched_averages(_compute_changes(spark, data_dir))


def deductible_change_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matched averages after normalising county names, state codes and plan IDs."""
    enrollment, listings, state_codes = load_all(
        spark, data_dir, "plan_enrollment", "plan_landscape", "state_codes"
    )
    members = to_study_members(
        landscape.normalize_join_keys(
            latest_snapshot(enrollment), listings, state_codes
        ),
        state_codes,
    )
    return summaries.matched_averages(
        deductibles.deductible_changes(
            members, _load_entries(spark, data_dir), listings, STUDY
        )
    )


def deductible_change_same_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average change per state, assuming displaced members stay in the same market segment."""
    members, entries, listings = _load_study_inputs(spark, data_dir)
    changes = deductibles.deductible_changes(members, entries, listings, STUDY)
    return summaries.same_segment_averages(changes, listings, STUDY)


def deductible_change_even_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average change per plan type, counting each member once even if their plan splits."""
    return summaries.even_split_averages(*_load_study_inputs(spark, data_dir), STUDY)


def deductible_change_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the average change by crosswalk status (renewal, consolidation, termination, etc.)."""
    return summaries.contributions_by_status(_compute_changes(spark, data_dir))


def deductible_change_hidden_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the average change to small counts suppressed in the source data."""
    return summaries.suppressed_count_sensitivity(_compute_changes(spark, data_dir))


def deductible_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average change by state, parent organisation and plan type, with all subtotals."""
    return summaries.average_change_cube(_compute_changes(spark, data_dir))


def deductible_change_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact member-weighted percentiles of the deductible change per state."""
    return summaries.change_percentiles(_compute_changes(spark, data_dir))


def deductible_change_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall average change and its standard error from a county-level cluster bootstrap."""
    return summaries.change_uncertainty(_compute_changes(spark, data_dir))


def deductible_change_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the average change per plan type for each enrollment month."""
    tables = load_all(
        spark,
        data_dir,
        "plan_enrollment",
        "plan_crosswalk",
        "plan_landscape",
        "state_codes",
    )
    return jobs.backfill_changes(*tables, new_scratch_path(spark, "backfill"))


def zero_deductible_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members who keep, lose or may lose a zero deductible, by parent organisation."""
    return summaries.zero_deductible_outcomes(_compute_changes(spark, data_dir))


def deductible_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how members are matched to their current deductibles and why some are unmatched."""
    return deductibles.audit_deductible_matches(
        _load_members(spark, data_dir), load(spark, data_dir, "plan_landscape"), STUDY
    )


def latest_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest enrollment snapshot with full state names and the study's key columns."""
    return publish(
        _load_members(spark, data_dir), new_scratch_path(spark, "latest-enrollment")
    )


def enrollment_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null-key, late and duplicate enrollment rows per month, and how much they inflate member counts."""
    return audit_deliveries(load(spark, data_dir, "plan_enrollment"))


def crosswalk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate crosswalk entries by year, plan and successor, with occurrence and variant counts."""
    return crosswalk.deduplicate_entries_with_counts(
        _load_entries(spark, data_dir, year=None)
    )


def crosswalk_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each plan and year as ended, split, merged, renumbered or continued."""
    return crosswalk.classify_transitions(_load_entries(spark, data_dir, year=None))


def crosswalk_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reissued crosswalk files into the stored crosswalk and return the merge action for each entry."""
    output_path = new_scratch_path(spark, "crosswalk")
    store = CrosswalkStore(spark, output_path)
    store.load(_load_entries(spark, data_dir, year=None))
    reissue = load_crosswalk_files(
        spark,
        resolve_table_location(data_dir, "crosswalk_files"),
        f"{output_path}/reissue",
    )
    return store.merge_reissue(reissue, STUDY.year)


def plan_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each plan's final successors across all later crosswalk years."""
    return lineage.resolve_final_successors(_load_entries(spark, data_dir, year=None))


def plan_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plan families: the connected components formed by renewals, splits and consolidations."""
    return lineage.find_plan_families(_load_entries(spark, data_dir, year=None))


def regional_deductible_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next year's minimum and maximum deductible for each county and state."""
    return landscape.regional_bounds(
        load(spark, data_dir, "plan_landscape"), STUDY.next_year
    )


def landscape_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listings, which inflate the study's member counts through join fan-out."""
    return landscape.find_duplicate_listings(load(spark, data_dir, "plan_landscape"))


def county_coverage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the plans that leave and enter each county, and the counties left with no plans."""
    return landscape.coverage_changes(load(spark, data_dir, "plan_landscape"), STUDY)


def approx_deductible_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of listed deductibles per year and state."""
    return landscape.estimate_deductible_percentiles(
        load(spark, data_dir, "plan_landscape")
    )


def county_name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the likely landscape spelling of each unmatched enrollment county name."""
    tables = load_all(
        spark, data_dir, "plan_enrollment", "plan_landscape", "state_codes"
    )
    return landscape.reconcile_counties(*tables)


def lost_plan_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members with no automatic transition to a next-year plan, by state and parent organisation."""
    return disruption.count_members_losing_plans(
        *_load_study_inputs(spark, data_dir), STUDY
    )


def hardest_hit_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten counties by share of members in terminated plans."""
    return disruption.rank_counties_by_termination_share(
        _load_members(spark, data_dir), _load_entries(spark, data_dir), STUDY
    )


def service_area_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose plan continues but no longer serves their county."""
    return disruption.find_service_area_exits(
        *_load_study_inputs(spark, data_dir), STUDY
    )


def replacement_plan_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three lowest-deductible plans available to the members of each terminated plan."""
    return disruption.find_replacement_plans(
        *_load_study_inputs(spark, data_dir), STUDY
    )


def projected_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project next year's enrollment per plan and state, assuming all members follow the crosswalk."""
    snapshot = latest_snapshot(load(spark, data_dir, "plan_enrollment"))
    return projection.project_members(snapshot, _load_entries(spark, data_dir))


def sponsor_member_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members the crosswalk moves to another contract, by source and destination parent organisation."""
    snapshot = latest_snapshot(load(spark, data_dir, "plan_enrollment"))
    return projection.sponsor_flows(snapshot, _load_entries(spark, data_dir))


def zero_churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest last year's crosswalk projection against actual enrollment."""
    tables = load_all(spark, data_dir, "plan_enrollment", "plan_crosswalk")
    return projection.backtest(*tables, STUDY.year - 1)


def enrollment_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members and counties per plan and month, with month-over-month and year-over-year member changes."""
    return market.monthly_trend(load(spark, data_dir, "plan_enrollment"))


def contract_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each contract's parent organisation."""
    return market.owner_history(load(spark, data_dir, "plan_enrollment"))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market concentration (HHI) per county, with and without terminated plans."""
    return market.compute_hhi(
        _load_members(spark, data_dir), _load_entries(spark, data_dir), STUDY
    )


def approx_market_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counties and plans per parent organisation, by quarter and overall."""
    enrollment = load(spark, data_dir, "plan_enrollment")
    return market.estimate_footprint(
        market.store_footprint_summaries(
            enrollment, new_scratch_path(spark, "footprint")
        )
    )


def plan_termination_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict termination risk for October 2024 plans using a model trained on December 2023 plans."""
    tables = load_all(
        spark, data_dir, "plan_enrollment", "plan_crosswalk", "plan_landscape"
    )
    output_path = new_scratch_path(spark, "termination-risk")
    return forecasts.predict_termination_risk(
        *tables,
        train_on=date(2023, 12, 1),
        score_on=date(2024, 10, 1),
        output=output_path,
    )


def next_deductible_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point estimate of each plan's deductible for next year."""
    tables = load_all(spark, data_dir, "plan_landscape", "plan_enrollment")
    return forecasts.predict_next_deductibles(
        *tables, STUDY, new_scratch_path(spark, "next-deductible")
    )


def _load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_members(
        load(spark, data_dir, "plan_enrollment"), load(spark, data_dir, "state_codes")
    )


def _load_entries(
    spark: SparkSession, data_dir: str, year: int | None = STUDY.year
) -> DataFrame:
    return crosswalk.to_entries(load(spark, data_dir, "plan_crosswalk"), year)


def _load_study_inputs(
    spark: SparkSession, data_dir: str, year: int = STUDY.year
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _load_members(spark, data_dir),
        _load_entries(spark, data_dir, year),
        load(spark, data_dir, "plan_landscape"),
    )


def _compute_changes(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    return deductibles.deductible_changes(
        *_load_study_inputs(spark, data_dir, study.year), study
    )
