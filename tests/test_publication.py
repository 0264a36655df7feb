"""Tests for publishing results as catalog views and reading inputs from catalog tables."""

import shutil
from dataclasses import fields, replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from carewalk.definitions import load_definition
from carewalk.plans.publication import CatalogInputs, refresh_published_study
from carewalk.sources.inputs import (
    SchemaError,
    resolve_catalog_names,
    resolve_table_location,
    schema_ddl,
)
from carewalk.sources.table import Table
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    stop_before_commit,
)


@pytest.fixture
def view(spark):
    yield "published"
    spark.sql("DROP VIEW IF EXISTS published")


@pytest.fixture
def inputs(spark, awkward_dir):
    return CatalogInputs(
        **resolve_catalog_names(
            spark, awkward_dir, [field.name for field in fields(CatalogInputs)]
        )
    )


def test_view_exposes_current_table_snapshot_to_other_sessions(spark, tmp_path, view):
    table = Table(
        spark, str(tmp_path / "a folder, spaced"), partition_by=F.col("id") % 2
    )
    table.replace(spark.range(0))
    assert_rows_equal(table.expose(view), [])
    table.replace(spark.range(4))
    table.replace_partitions(spark.range(9, 10))
    assert_rows_equal(spark.read.table(view), [])
    table.expose(view)
    assert_rows_equal(
        spark.newSession().sql(f"SELECT * FROM {view}"), [(0,), (2,), (9,)]
    )


def test_refresh_updates_view_to_revised_detail(
    spark, awkward_dir, inputs, view, tmp_path, output
):
    revised_dir = shutil.copytree(
        awkward_dir,
        str(tmp_path / "revised"),
        ignore=lambda *_: ["plan_crosswalk.parquet"],
    )
    merged_df = spark.createDataFrame(
        query_duckdb(load_definition("revised_crosswalk"), awkward_dir),
        schema_ddl("plan_crosswalk"),
    )
    merged_df.toPandas().to_parquet(
        resolve_table_location(revised_dir, "plan_crosswalk")
    )
    detail_sql = load_definition("deductible_change_detail")

    with stop_before_commit("entries", after=1), pytest.raises(Stop):
        refresh_published_study(spark, inputs, view, output)
    assert_matches_sql(spark.read.table(view), detail_sql, awkward_dir)
    plan_changes = refresh_published_study(spark, inputs, view, output).collect()
    assert_matches_sql(spark.read.table(view), detail_sql, revised_dir)

    metrics_sql = load_definition("plan_figures")
    before, after = (
        {row[:2]: row[2:] for row in query_duckdb(metrics_sql, input_dir)}
        for input_dir in (awkward_dir, revised_dir)
    )
    merge_actions = query_duckdb(
        load_definition("crosswalk_revision_merge"), awkward_dir
    )
    revised_plans = {
        row[:2]
        for row in merge_actions
        if row[4] not in ("kept", "unchanged") and None not in row[:2]
    }
    assert before != after
    assert_rows_equal(
        plan_changes,
        [
            (*plan, plan in revised_plans, *sum(zip(before[plan], after[plan]), ()))
            for plan in before
        ],
    )

    assert not any(
        row.revised
        for row in refresh_published_study(spark, inputs, view, output).collect()
    )
    assert_matches_sql(spark.read.table(view), detail_sql, revised_dir)


def test_unknown_tables_and_missing_columns_fail_before_any_write(
    spark, inputs, view, output
):
    with pytest.raises(AnalysisException, match="no_such_table"):
        refresh_published_study(
            spark, replace(inputs, crosswalk_files="no_such_table"), view, output
        )
    with pytest.raises(
        SchemaError, match="plan_landscape lacks the columns: part_d_drug_deductible"
    ):
        refresh_published_study(
            spark, replace(inputs, plan_landscape=inputs.plan_enrollment), view, output
        )
    assert not Path(output).exists()
