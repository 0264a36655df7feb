"""Test the deductible study against hand-calculated results for a small market, and the jobs that persist it."""

from dataclasses import replace
from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from carewalk.plans import market, summaries
from carewalk.plans.crosswalk import to_entries
from carewalk.plans.crosswalk_store import CrosswalkStore
from carewalk.plans.deductibles import deductible_changes, build_detail
from carewalk.plans.enrollment import SnapshotStore, get_latest_members
from carewalk.plans.jobs import StudyInputs, backfill_changes, run_transition_study
from carewalk.plans.study import DRUG_PLAN, TERMINATED, Study
from carewalk.sources.inputs import (
    SchemaError,
    load,
    resolve_table_location,
    schema_ddl,
)
from carewalk.sources.table import read_table
from tests.support import Stop, assert_rows_equal, make_input, stop_before_commit

OCTOBER = date(2024, 10, 1)
SEPTEMBER = date(2024, 9, 1)
ENROLLMENT_DEFAULTS = {
    "contract_id": "C",
    "plan_id": "001",
    "state": "TX",
    "county": "Ash",
    "snapshot_date": OCTOBER,
}


@pytest.fixture
def tables(spark):
    """Return enrollment, crosswalk, landscape and state code DataFrames. Each plan ID names its test scenario."""
    enrollment = [
        {"plan_id": "renews", "enrollment": 10},
        {"plan_id": "splits", "enrollment": 20},
        {"plan_id": "ends", "enrollment": 30},
        {
            "plan_id": "unmapped",
            "enrollment": 40,
            "county": "Birch",
            "plan_type": DRUG_PLAN,
        },
        {"plan_id": "renews", "enrollment": 50, "state": "tx"},
        {"plan_id": "renews", "enrollment": 99, "snapshot_date": SEPTEMBER},
    ]
    crosswalk = [
        ("C", "renews", "C", "low", "Renewal", 2024),
        ("C", "renews", "C", "low", "Renewal, area reduced", 2024),
        ("C", "splits", "C", "low", "Split", 2024),
        ("C", "splits", "C", "high", "Split", 2024),
        ("C", "ends", None, None, TERMINATED, 2024),
        ("C", "unmapped", "C", "low", "Renewal", 2023),
    ]
    landscape = [
        ("renews", "Ash", 0.0, 2024),
        ("renews", "Ash", 0.0, 2024),
        ("renews", "(All Counties)", 77.0, 2024),
        ("splits", "Ash", 200.0, 2024),
        ("ends", "Ash", 0.0, 2024),
        ("unmapped", "(All Counties)", 500.0, 2024),
        ("low", "Ash", 100.0, 2025),
        ("high", "Ash", 300.0, 2025),
        ("drug", "All Counties", 590.0, 2025),
    ]
    landscape_rows = [
        ("C", plan, "Texas", county, deductible, date(year, 2, 1))
        for plan, county, deductible, year in landscape
    ]
    return (
        make_input(
            spark, "plan_enrollment", enrollment, **ENROLLMENT_DEFAULTS, plan_type="HMO"
        ),
        spark.createDataFrame(crosswalk, schema_ddl("plan_crosswalk")),
        spark.createDataFrame(landscape_rows, schema_ddl("plan_landscape")),
        spark.createDataFrame([("TX", "Texas")], schema_ddl("state_codes")),
    )


def compute_deductible_changes(tables, study):
    enrollment, crosswalk, landscape, state_codes = tables
    return deductible_changes(
        get_latest_members(enrollment, state_codes),
        to_entries(crosswalk, 2024),
        landscape,
        study,
    )


def test_detail_matches_expected_rows(tables):
    columns = [
        "pid_curr",
        "state",
        "dd_curr",
        "dd_next_min",
        "dd_next_max",
        "cw_status",
    ]
    detail_df = build_detail(compute_deductible_changes(tables, Study())).select(
        columns
    )
    assert_rows_equal(
        detail_df,
        [
            ("renews", "Texas", 0.0, 100.0, 100.0, "Renewal"),
            ("renews", "Texas", 0.0, 100.0, 100.0, "Renewal"),
            ("renews", "Unknown", None, None, None, "Renewal"),
            ("splits", "Texas", 200.0, 100.0, 100.0, "Split"),
            ("splits", "Texas", 200.0, 300.0, 300.0, "Split"),
            ("ends", "Texas", 0.0, 100.0, 300.0, TERMINATED),
            ("unmapped", "Texas", 500.0, 100.0, 590.0, None),
        ],
    )


def test_headline_averages_match_expected_values(tables):
    assert_rows_equal(
        summaries.headline_averages(compute_deductible_changes(tables, Study())),
        [
            ("overall", 14_600 / 180, -11_000 / 180, 180),
            ("non_pdp", 11_000 / 140, 5_000 / 140, 140),
            ("from_zero", 11_000 / 50, 5_000 / 50, 50),
        ],
    )


def test_statewide_markers_depend_on_study_years():
    assert (Study(2023, 2024).next_statewide, Study(2025, 2026).statewide) == (
        "(All Counties)",
        "All Counties",
    )


def test_statewide_and_terminated_labels_are_configurable(tables):
    changes = compute_deductible_changes(
        tables, Study(statewide="Everywhere", terminated="Split")
    )
    result = (
        changes.filter("pid_curr != 'renews'")
        .select("pid_curr", "dd_curr", "dd_next_max")
        .distinct()
    )
    assert_rows_equal(
        result,
        [("splits", 200.0, 300.0), ("ends", 0.0, None), ("unmapped", None, 590.0)],
    )


def test_summaries_avoid_join_explosion_on_duplicate_listings(tables):
    enrollment, crosswalk, landscape, state_codes = tables
    duplicated_df = landscape.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(10_000)))
    ).drop("copy")
    changes = compute_deductible_changes(
        (enrollment.filter("enrollment = 10"), crosswalk, duplicated_df, state_codes),
        Study(),
    )
    assert_rows_equal(
        summaries.average_change(changes),
        [(100.0, 100.0, 10 * 20_000 * 10_000 * 10_000)],
    )


def test_study_can_be_rerun_after_failure(spark, awkward_dir, output):
    inputs = StudyInputs.within(awkward_dir)
    with stop_before_commit("summary"), pytest.raises(Stop):
        run_transition_study(spark, 2024, 2025, inputs, output)
    n_detail_rows = read_table(spark, f"{output}/detail").count()

    summary = run_transition_study(spark, 2024, 2025, inputs, output)
    stored_detail = read_table(spark, f"{output}/detail")
    assert_rows_equal(summary, read_table(spark, f"{output}/summary"))
    assert (stored_detail.count(), len(stored_detail.columns)) == (n_detail_rows, 17)
    reasons = {
        row.reason.split()[0]
        for row in read_table(spark, f"{output}/crosswalk/quarantine").collect()
    }
    assert reasons == {"header", "more"}


def test_study_validates_input_schemas_before_writing(spark, awkward_dir, tmp_path):
    inputs = replace(
        StudyInputs.within(awkward_dir),
        landscape=resolve_table_location(awkward_dir, "plan_enrollment"),
    )
    with pytest.raises(SchemaError, match="part_d_drug_deductible"):
        run_transition_study(spark, 2024, 2025, inputs, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_backfill_computes_only_missing_and_requested_snapshots(tables, output):
    enrollment, *lookups = tables

    def backfill_member_counts(df, **options):
        results = backfill_changes(
            df.filter("plan_type = 'HMO'"), *lookups, output, **options
        )
        return dict(results.select("snapshot_date", "members").collect())

    restated_df = enrollment.withColumn("enrollment", F.col("enrollment") * 10)
    assert backfill_member_counts(
        enrollment.filter(F.col("snapshot_date") == SEPTEMBER)
    ) == {SEPTEMBER: 198}
    assert backfill_member_counts(restated_df) == {SEPTEMBER: 198, OCTOBER: 1400}
    assert backfill_member_counts(enrollment, redo=[OCTOBER]) == {
        SEPTEMBER: 198,
        OCTOBER: 140,
    }


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_delivery_merge_is_order_independent(spark, output, order):
    early = datetime(2024, 10, 15)
    late = datetime(2024, 12, 1)
    deliveries = [
        [
            {"enrollment": 50, "loaded_at": early},
            {"county": "Birch", "loaded_at": late},
        ],
        [
            {"enrollment": None, "loaded_at": late},
            {"county": None, "plan_id": None, "loaded_at": late},
        ],
        [{"county": "Birch", "enrollment": 0, "loaded_at": late}],
    ]
    for index in [*order, order[0]]:
        delivery = make_input(
            spark, "plan_enrollment", deliveries[index], **ENROLLMENT_DEFAULTS
        )
        SnapshotStore(spark, output).apply(f"d{index}", delivery)

    store = SnapshotStore(spark, output)
    cells = store.cells.read().select(
        "county", "enrollment", "loaded_at", "first_loaded_at"
    )
    assert_rows_equal(cells, [("Ash", None, late, early), ("Birch", 0, late, late)])
    assert_rows_equal(
        store.quarantine.read().select("delivery", "reason"),
        [("d1", "null in plan_id, county")],
    )


def test_snapshot_store_recovers_on_retry_and_rejects_schema_mismatch(spark, output):
    delivery = make_input(
        spark,
        "plan_enrollment",
        [{}, {"state": None}],
        **ENROLLMENT_DEFAULTS,
        loaded_at=datetime(2024, 10, 15),
    )
    with stop_before_commit("quarantine"), pytest.raises(Stop):
        SnapshotStore(spark, output).apply("first", delivery)
    store = SnapshotStore(spark, output)
    store.apply("first", delivery)
    assert (store.cells.read().count(), store.quarantine.read().count()) == (1, 1)

    with pytest.raises(SchemaError, match="plan_id is int"):
        store.apply("second", delivery.withColumn("plan_id", F.lit(1)))


def test_merge_reissue_is_atomic_idempotent_and_scoped_to_one_year(
    spark, tables, output
):
    CrosswalkStore(spark, output).load(to_entries(tables[1]))
    original_entries = CrosswalkStore(spark, output).entries.read().collect()
    reissue = spark.createDataFrame(
        [
            ("C", "splits", "C", "low", "Renewal"),
            ("C", "renews", "C", "low", "Renewal"),
            (None, None, "C", "new", "New"),
        ],
        "cid_curr string, pid_curr string, cid_next string, pid_next string, cw_status string",
    )
    with stop_before_commit("entries"), pytest.raises(Stop):
        CrosswalkStore(spark, output).merge_reissue(reissue, 2024)
    store = CrosswalkStore(spark, output)
    assert_rows_equal(store.entries.read(), original_entries)

    expected_entries = [
        (2023, "unmapped", "low", "Renewal"),
        (2024, "renews", "low", "Renewal"),
        (2024, "splits", "low", "Renewal"),
        (2024, "ends", None, TERMINATED),
        (2024, None, "new", "New"),
    ]
    for expected_actions in (
        ["deleted", "inserted", "kept", "unchanged", "updated"],
        ["kept", *["unchanged"] * 3],
    ):
        assert (
            sorted(row.action for row in store.merge_reissue(reissue, 2024).collect())
            == expected_actions
        )
        assert_rows_equal(
            store.entries.read().select(
                "from_year", "pid_curr", "pid_next", "cw_status"
            ),
            expected_entries,
        )


def test_incremental_footprint_matches_full_recompute(spark, awkward_dir, tmp_path):
    enrollment = load(spark, awkward_dir, "plan_enrollment")
    is_new = F.col("snapshot_date") == OCTOBER
    market.store_footprint_summaries(
        enrollment.filter(~is_new), str(tmp_path / "monthly")
    )
    incremental_summaries = market.store_footprint_summaries(
        enrollment.filter(is_new), str(tmp_path / "monthly")
    )
    full_summaries = market.store_footprint_summaries(enrollment, str(tmp_path / "all"))
    assert_rows_equal(
        market.estimate_footprint(incremental_summaries),
        market.estimate_footprint(full_summaries),
    )


def test_backfill_deduplicates_plan_county_lookups_across_months(
    spark, tables, output, monkeypatch
):
    lookup_counts = []
    months = [date(2024, month, 1) for month in range(1, 13)]

    def deductible_changes_spy(members, *lookups):
        lookup_counts.append(members.count())
        return deductible_changes(members, *lookups)

    monkeypatch.setattr(
        "carewalk.plans.jobs.deductible_changes", deductible_changes_spy
    )
    rows = [
        {"snapshot_date": snapshot, "enrollment": snapshot.month, "plan_type": "HMO"}
        for snapshot in months[1:]
    ] * 2
    rows += [
        {"snapshot_date": months[0]},
        {"snapshot_date": months[1], "enrollment": 0},
    ]
    enrollment = make_input(
        spark, "plan_enrollment", rows, **{**ENROLLMENT_DEFAULTS, "plan_id": "splits"}
    )
    results = backfill_changes(enrollment, *tables[1:], output)

    latest_summary = summaries.average_change(
        compute_deductible_changes((enrollment, *tables[1:]), Study())
    ).first()
    averages = latest_summary.avg_change_max, latest_summary.avg_change_min
    expected = [
        (snapshot, "HMO", latest_summary.members // 12 * snapshot.month, *averages)
        for snapshot in months[1:]
    ]
    assert_rows_equal(
        results,
        [
            *expected,
            (months[0], None, None, None, None),
            (months[1], None, 0, None, None),
        ],
    )
    assert lookup_counts == [2] and None not in averages
