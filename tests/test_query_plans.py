"""Tests for physical plan properties that only matter on large inputs."""

import re

import pytest

from carewalk.plans.deductibles import deductible_changes
from carewalk.plans.landscape import get_listings_with_counts
from carewalk.plans.study import Study
from carewalk.reports import REPORTS
from carewalk.sources.inputs import load
from tests.support import data_dir, get_physical_plan


@pytest.fixture
def plan_of(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return lambda name: get_physical_plan(REPORTS[name](spark, data_dir("sf0.001")))


def find_table_scans(plan, table_name):
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]
    assert scans
    return scans


@pytest.mark.parametrize(
    "name",
    [
        "deductible_change_headlines",
        "deductible_change_even_split",
        "county_name_reconciliation",
        "replacement_plan_options",
        "service_area_exits",
        "enrollment_monthly_trend",
        "changed_article_requeue",
        "extraction_grounding_check",
        "sponsor_enforcement_exposure",
    ],
)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search("Broadcast|Cartesian|EvalPython|MapIn", plan_of(name))


def test_study_pushes_down_year_filters_and_prunes_columns(spark, plan_of):
    plan = plan_of("deductible_change_overall")
    assert all(
        "EqualTo(from_year,2024)" in scan
        for scan in find_table_scans(plan, "plan_crosswalk")
    )
    assert not any(
        "parent_organization" in scan
        for scan in find_table_scans(plan, "plan_enrollment")
    )

    listings_df = get_listings_with_counts(
        load(spark, data_dir("sf0.001"), "plan_landscape"), Study()
    )
    (landscape_scan,) = find_table_scans(
        get_physical_plan(listings_df), "plan_landscape"
    )
    assert (
        "GreaterThanOrEqual(snapshot_date,202" in landscape_scan
        and "plan_landscape" not in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "reply_text_fields",
        "repeat_reply_agreement",
        "pending_articles",
        "sentence_lengths",
    ],
)
def test_reply_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_data_dictionary_is_parsed_once(plan_of):
    assert plan_of("catalog_join_candidates").count("ArrowEvalPython") == 2


def test_small_regional_lookups_do_not_shuffle_members(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    base_df = spark.range(40_000)
    location_exprs = ["'Texas' AS state", "string(id % 9) AS county"]
    plan_exprs = ["string(id) AS cid_curr", "'1' AS pid_curr"]
    successor_exprs = ["string(id) AS cid_next", "'1' AS pid_next"]
    listing_exprs = [
        "string(id) AS contract_id",
        "'1' AS plan_id",
        "double(id) AS part_d_drug_deductible",
    ]
    crosswalk_df = base_df.selectExpr(
        "2024 AS from_year", *plan_exprs, *successor_exprs, "'Renewal' AS cw_status"
    )
    landscape_df = base_df.selectExpr(
        *location_exprs,
        *listing_exprs,
        "make_date(2024 + id % 2, 1, 1) AS snapshot_date",
    )
    changes_df = deductible_changes(
        base_df.selectExpr(*plan_exprs, *location_exprs),
        crosswalk_df,
        landscape_df,
        Study(),
    )
    assert get_physical_plan(changes_df).count("SortMergeJoin") == 3
