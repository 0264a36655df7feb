"""Tests for the CLI commands, run against the shared test SparkSession."""

import json
import shutil

import pytest

from carewalk import cli
from carewalk.definitions import load_definition
from carewalk.reports import REPORTS
from carewalk.sources.inputs import resolve_table_location
from carewalk.sources.table import read_table
from tests.support import assert_matches_sql, assert_rows_equal, read_records


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_list_describes_every_report(run, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        REPORTS
    )


def test_show_and_export_saved_report(
    spark, run, awkward_dir, tmp_path, output, capsys
):
    run(
        "--show",
        0,
        "report",
        "regional_deductible_bounds",
        "--data",
        awkward_dir,
        "--output",
        output,
    )
    run("show", output)
    assert capsys.readouterr().out.count("priced_rows") == 1
    run("export", output, "--output", tmp_path / "plain")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "plain")), read_table(spark, output)
    )


def test_merge_enrollment_and_crosswalk(spark, run, awkward_dir, output):
    run(
        "merge-enrollment",
        resolve_table_location(awkward_dir, "plan_enrollment"),
        "--output",
        output,
    )
    assert_matches_sql(
        read_table(spark, f"{output}/cells"),
        load_definition("settled_cells"),
        awkward_dir,
    )
    run(
        "merge-crosswalk",
        "--files",
        resolve_table_location(awkward_dir, "crosswalk_files"),
        "--year",
        2024,
        "--output",
        output,
    )
    assert {row.action for row in read_table(spark, f"{output}/changes").collect()} == {
        "inserted"
    }


def test_extract_trial_limits_record_count(spark, run, awkward_dir, output):
    articles_path = resolve_table_location(awkward_dir, "enforcement_articles")
    replies_path = resolve_table_location(awkward_dir, "model_replies")
    run(
        "extract",
        "--articles",
        articles_path,
        "--replay",
        replies_path,
        "--trial",
        3,
        "--output",
        output,
    )
    assert read_table(spark, f"{output}/records").count() == 3


def test_extracted_custom_fields_are_queryable_through_view(
    spark, run, awkward_dir, tmp_path, output
):
    spec = {
        "fields": [{"name": "role", "kind": "list", "key": "subject_role"}],
        "date_forms": ["{year}"],
    }
    (tmp_path / "own.json").write_text(json.dumps(spec))
    articles_path = resolve_table_location(awkward_dir, "enforcement_articles")
    replies_path = resolve_table_location(awkward_dir, "model_replies")
    run(
        "extract",
        "--articles",
        articles_path,
        "--replay",
        replies_path,
        "--fields",
        tmp_path / "own.json",
        "--output",
        output,
    )
    run("expose", f"{output}/records", "roles")
    assert not spark.sql(
        "SELECT * FROM roles WHERE array_contains(role, ' X ')"
    ).isEmpty()

    (tmp_path / "known").mkdir()
    run(
        "describe-tables",
        "default.roles",
        "--files",
        tmp_path / "known",
        "--output",
        tmp_path / "described",
    )
    assert '<field name="role"' in (tmp_path / "described" / "roles.xml").read_text()
    spark.sql("DROP VIEW roles")


def test_stream_handles_initially_empty_source_directory(
    spark, run, awkward_dir, tmp_path, output
):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    run("stream", "hourly-usage", "--replies", source_dir, "--output", output)
    shutil.copy(resolve_table_location(awkward_dir, "model_replies"), source_dir)
    run("stream", "hourly-usage", "--replies", source_dir, "--output", output)
    reply_ids = {row["reply_id"] for row in read_records(awkward_dir, "model_replies")}
    assert sum(
        row.n_calls for row in read_table(spark, f"{output}/hours").collect()
    ) == len(reply_ids)
