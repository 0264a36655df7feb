"""Command-line interface, with one subcommand for reports and one for each job that maintains its own tables."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carewalk.catalogs.export import export_dictionaries
from carewalk.catalogs.fields import load_fields
from carewalk.catalogs.ideas import build_prompts, generate_ideas
from carewalk.enforcement.extraction import extract, limit_pages
from carewalk.enforcement.fields import CASE_RECORD, Field, RecordSpec
from carewalk.enforcement.replay import best_reply_model
from carewalk.inference.hosted import hosted_model
from carewalk.inference.model import Limits, Model
from carewalk.plans.crosswalk import to_entries
from carewalk.plans.crosswalk_store import CrosswalkStore, load_crosswalk_files
from carewalk.plans.enrollment import SnapshotStore
from carewalk.plans.jobs import StudyInputs, backfill_changes, run_transition_study
from carewalk.plans.publication import CatalogInputs, refresh_published_study
from carewalk.plans.study import Study
from carewalk.reports import REPORTS
from carewalk.session import build_session
from carewalk.sources.dictionaries import read_dictionary_folder
from carewalk.sources.inputs import resolve_catalog_names, load_all, read_input
from carewalk.sources.table import Table, publish, read_table
from carewalk.streaming.enrollment import EnrollmentTotals, StatusTotals
from carewalk.streaming.matching import AnswerMatches, union_page_events
from carewalk.streaming.replies import HourlyUsage, LatestRecords
from carewalk.streaming.runner import read_input_stream, start

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Input path options required by each streaming job.
_STREAM_INPUTS = {
    "enrollment-totals": ["enrollment"],
    "status-totals": ["enrollment", "crosswalk"],
    "latest-records": ["replies"],
    "hourly-usage": ["replies"],
    "answer-matches": ["articles", "replies"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, report in REPORTS.items():
            print(f"{name:32} {report.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("carewalk").setLevel(logging.INFO)
    result = options.run(build_session(options.master), options)
    if result is not None and options.show:
        result.show(options.show, truncate=40)


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report on a directory of input tables."""
    result = REPORTS[options.name](spark, options.data)
    return publish(result, options.output) if options.output else result


def _show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a table written by a job."""
    return read_table(spark, options.table)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a stored table to a new directory of Parquet, CSV or JSON files for other tools to read."""
    read_table(spark, options.table).write.format(options.format).option(
        "header", True
    ).save(options.output)


def _expose(spark: SparkSession, options: Namespace) -> DataFrame:
    """Register the current snapshot of a stored table as a catalog view."""
    return Table(spark, options.table).expose(options.view)


def _run_study(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the plan study from raw crosswalk files and write its detail and summary tables."""
    inputs = StudyInputs.within(options.data, options.crosswalk_files)
    return run_transition_study(
        spark, options.year, options.year + 1, inputs, options.output
    )


def _publish_study(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the study's detail table as a view and refresh it with the reissued crosswalk."""
    inputs = CatalogInputs(
        **resolve_catalog_names(
            spark, options.data, [table.name for table in fields(CatalogInputs)]
        )
    )
    return refresh_published_study(
        spark,
        inputs,
        options.view,
        options.output,
        Study(options.year, options.year + 1),
    )


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill the average deductible change for enrollment months where it is missing."""
    tables = load_all(
        spark,
        options.data,
        "plan_enrollment",
        "plan_crosswalk",
        "plan_landscape",
        "state_codes",
    )
    return backfill_changes(*tables, options.output, options.redo)


def _merge_enrollment(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge enrollment deliveries into the snapshot table. The merge is idempotent."""
    store = SnapshotStore(spark, options.output)
    for delivery in options.deliveries:
        store.apply(delivery, read_input(spark, delivery, "plan_enrollment"))
    return store.cells.read()


def _merge_crosswalk(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge one year's raw crosswalk files into the stored crosswalk."""
    store = CrosswalkStore(spark, options.output)
    if options.initial and not store.entries.exists:
        store.load(to_entries(read_input(spark, options.initial, "plan_crosswalk")))
    return store.merge_reissue(
        load_crosswalk_files(spark, options.files, f"{options.output}/reissue"),
        options.year,
    )


def _load_dictionaries(spark: SparkSession, options: Namespace) -> DataFrame:
    """Flatten a directory of XML data dictionaries into one row per field."""
    return load_fields(read_dictionary_folder(spark, options.files), options.output)


def _describe_tables(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write an XML data dictionary for each catalog table, reusing descriptions from existing dictionaries."""
    tables = {name.rpartition(".")[2]: name for name in options.tables}
    return export_dictionaries(
        spark, tables, read_dictionary_folder(spark, options.files), options.output
    )


def _extract(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract a typed record from every article that does not have one yet."""
    articles = read_input(spark, options.articles, "enforcement_articles")
    if options.trial is not None:
        articles = limit_pages(articles, options.trial)
    model = (
        best_reply_model(read_input(spark, options.replay, "model_replies"))
        if options.replay
        else _build_hosted_model(options)
    )
    return extract(
        articles,
        model,
        options.output,
        None,
        options.attempts,
        options.refresh,
        options.fields,
    )


def _generate_ideas(spark: SparkSession, options: Namespace) -> DataFrame:
    """Generate project ideas with a hosted model for every organisation that has none yet."""
    prompts = build_prompts(
        *load_all(
            spark, options.data, "org_profiles", "org_catalogs", "shared_catalogs"
        )
    )
    return generate_ideas(
        prompts, _build_hosted_model(options), options.output, options.attempts
    )


def _stream(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a streaming job that updates a table from directories of incoming Parquet files."""
    output_dir = options.output

    def read_stream(input_dir: str, table: str) -> DataFrame:
        return read_input_stream(spark, input_dir, table, options.files_per_batch)

    match options.job:
        case "enrollment-totals":
            stream = read_stream(options.enrollment, "plan_enrollment")
            sink = EnrollmentTotals(spark, output_dir)
        case "status-totals":
            crosswalk = read_input(spark, options.crosswalk, "plan_crosswalk")
            stream = read_stream(options.enrollment, "plan_enrollment")
            sink = StatusTotals(crosswalk, output_dir)
        case "latest-records":
            stream = read_stream(options.replies, "model_replies")
            sink = LatestRecords(spark, output_dir)
        case "hourly-usage":
            stream = read_stream(options.replies, "model_replies")
            sink = HourlyUsage(spark, output_dir)
        case "answer-matches":
            articles = read_stream(options.articles, "enforcement_articles")
            replies = read_stream(options.replies, "model_replies")
            stream = union_page_events(articles, replies)
            sink = AnswerMatches(spark, output_dir)
    start(stream, sink, output_dir, options.every).awaitTermination()
    return sink.result.read() if sink.result.exists else None


def _build_hosted_model(options: Namespace) -> Model:
    limits = Limits(
        options.concurrent_calls,
        options.requests_per_minute,
        options.input_tokens_per_minute,
    )
    return hosted_model(
        options.model, limits, send_temperature=not options.no_temperature
    )


def _load_record_spec(path: str) -> RecordSpec:
    settings = json.loads(Path(path).read_bytes())
    return RecordSpec([Field(**field) for field in settings.pop("fields")], **settings)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carewalk")
    parser.add_argument(
        "--master", help="such as local[8]; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the reports.")

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return _add_path_arguments(subparser, path_options)

    report = add_command("report", _report, "data")
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="see the list command"
    )
    report.add_argument("--output", metavar="PATH", help="store the result as a table")
    add_command("show", _show).add_argument("table")
    export = add_command("export", _export, "output")
    export.add_argument("table")
    export.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    expose = add_command("expose", _expose)
    expose.add_argument("table")
    expose.add_argument("view")

    study = add_command("study", _run_study, "data", "output")
    study.add_argument(
        "--year", type=int, required=True, help="the first of the two plan years"
    )
    study.add_argument(
        "--crosswalk-files",
        metavar="PATH",
        help="a folder of raw files, instead of the table of them",
    )
    publish_study = add_command("publish-study", _publish_study, "data", "output")
    publish_study.add_argument(
        "--year", type=int, required=True, help="the first of the two plan years"
    )
    publish_study.add_argument(
        "--view", required=True, help="the name under which SQL users find the detail"
    )
    backfill = add_command("backfill", _backfill, "data", "output")
    backfill.add_argument(
        "--redo",
        type=date.fromisoformat,
        nargs="+",
        default=[],
        metavar="SNAPSHOT_DATE",
    )
    add_command("merge-enrollment", _merge_enrollment, "output").add_argument(
        "deliveries", nargs="+"
    )
    merge = add_command("merge-crosswalk", _merge_crosswalk, "files", "output")
    merge.add_argument(
        "--year", type=int, required=True, help="the year of the files' old plans"
    )
    merge.add_argument(
        "--initial",
        metavar="PATH",
        help="a crosswalk table with which to start an empty store",
    )
    add_command("load-dictionaries", _load_dictionaries, "files", "output")
    add_command("describe-tables", _describe_tables, "files", "output").add_argument(
        "tables", nargs="+"
    )

    extraction = _add_call_options(
        add_command("extract", _extract, "articles", "output")
    )
    extraction.add_argument(
        "--trial", type=int, metavar="PAGES", help="send only the first pages"
    )
    extraction.add_argument(
        "--refresh",
        action="store_true",
        help="also send finished pages whose text has changed",
    )
    extraction.add_argument(
        "--fields",
        type=_load_record_spec,
        default=CASE_RECORD,
        metavar="JSON",
        help="your own fields",
    )
    source = extraction.add_mutually_exclusive_group(required=True)
    source.add_argument("--model", help="the name of a hosted model")
    source.add_argument(
        "--replay", metavar="PATH", help="answer from this log of replies instead"
    )
    ideas = _add_call_options(add_command("ideas", _generate_ideas, "data", "output"))
    ideas.add_argument("--model", required=True, help="the name of a hosted model")

    jobs = add_command("stream", _stream).add_subparsers(dest="job", required=True)
    for name, inputs in _STREAM_INPUTS.items():
        job = _add_path_arguments(jobs.add_parser(name), [*inputs, "output"])
        job.add_argument(
            "--every", help="keep running, with a batch every '5 minutes' or the like"
        )
        job.add_argument("--files-per-batch", type=int)
    return parser


def _add_path_arguments(
    parser: argparse.ArgumentParser, names: Sequence[str]
) -> argparse.ArgumentParser:
    for name in names:
        parser.add_argument(f"--{name}", required=True, metavar="PATH")
    return parser


def _add_call_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--attempts",
        type=int,
        default=3,
        help="calls per row until its reply is usable",
    )
    parser.add_argument("--concurrent-calls", type=int, default=8)
    parser.add_argument("--requests-per-minute", type=float)
    parser.add_argument("--input-tokens-per-minute", type=float)
    parser.add_argument(
        "--no-temperature",
        action="store_true",
        help="for models that refuse a temperature",
    )
    return parser
