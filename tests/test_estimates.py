"""Test that approximate reports match brute-force results within their stated error bounds."""

import math
from collections import defaultdict
from datetime import date

import pytest

from carewalk.definitions import load_definition
from carewalk.plans import queries
from tests.support import read_records, query_duckdb


def test_deductible_percentile_rank_error_is_within_one_percent(spark, folder):
    groups = defaultdict(list)
    for row in read_records(folder, "plan_landscape"):
        if row["part_d_drug_deductible"] is not None:
            groups[row["snapshot_date"].year, row["state"]].append(
                row["part_d_drug_deductible"]
            )

    result = queries.approx_deductible_percentiles(spark, folder).collect()
    assert {(row.plan_year, row.state): row.n_rows for row in result} == {
        key: len(groups[key]) for key in groups
    }
    for row in result:
        values = groups[row.plan_year, row.state]
        for percentile in (25, 50, 75, 90):
            estimate = row[f"p{percentile}"]
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (percentile + 1) / 100 * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (percentile - 1) / 100 * len(values) - 1
            )


def test_market_footprint_distinct_counts_are_within_three_percent(spark, folder):
    groups = defaultdict(list)
    for row in read_records(folder, "plan_enrollment"):
        parent_org = row["parent_organization"]
        snapshot_date = row["snapshot_date"]
        county_key = (row["state"], row["county"])
        plan_key = (row["contract_id"], row["plan_id"])
        if None not in (parent_org, *county_key, *plan_key):
            for quarter in (
                None,
                date(snapshot_date.year, (snapshot_date.month - 1) // 3 * 3 + 1, 1),
            ):
                groups[parent_org, quarter].append((county_key, plan_key))

    result = queries.approx_market_footprint(spark, folder).collect()
    assert {row[:2]: row.n_rows for row in result} == {
        key: len(groups[key]) for key in groups
    }
    for row in result:
        for estimate, values in zip(
            (row.approx_counties, row.approx_plans), zip(*groups[row[:2]])
        ):
            assert estimate == pytest.approx(len(set(values)), rel=0.03)


def test_bootstrap_matches_analytic_standard_error(spark, folder):
    result = queries.deductible_change_uncertainty(spark, folder).collect()
    assert sorted(row.bound for row in result) == ["max", "min"]
    for row in result:
        aggregates_sql = (
            f"coalesce(sum(wt_dd_diff_{row.bound}), 0), coalesce(sum(enrollment), 0)"
        )
        detail_sql = load_definition("deductible_change_detail")
        clusters = query_duckdb(
            f"SELECT {aggregates_sql} FROM ({detail_sql}) GROUP BY state, county",
            folder,
        )
        total_weighted_change, total_enrollment = map(sum, zip(*clusters))
        analytic_std_error = (
            math.hypot(
                *[y - total_weighted_change / total_enrollment * w for y, w in clusters]
            )
            / total_enrollment
        )
        assert (row.n_clusters, row.estimate) == (
            len(clusters),
            pytest.approx(total_weighted_change / total_enrollment),
        )
        assert row.std_error > 0
        if len(clusters) >= 100:
            assert row.std_error == pytest.approx(analytic_std_error, rel=0.25)


def test_bootstrap_is_independent_of_partitioning(spark, settings, awkward_dir):
    baseline = queries.deductible_change_uncertainty(spark, awkward_dir).collect()
    settings(
        {
            "spark.sql.shuffle.partitions": "11",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        queries.deductible_change_uncertainty(spark, awkward_dir).collect() == baseline
    )
