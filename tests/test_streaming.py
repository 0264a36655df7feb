"""Tests that each streaming job matches its batch result regardless of arrival order or restarts."""

from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from carewalk.definitions import load_definition
from carewalk.enforcement.records import get_latest_valid_replies
from carewalk.sources.inputs import load, resolve_table_location
from carewalk.streaming.enrollment import EnrollmentTotals, StatusTotals
from carewalk.streaming.matching import AnswerMatches, union_page_events
from carewalk.streaming.replies import RECORD_FIELDS, HourlyUsage, LatestRecords
from carewalk.streaming.runner import read_input_stream, start
from tests.support import (
    Stop,
    assert_rows_equal,
    read_records,
    query_duckdb,
    stop_before_commit,
)


@pytest.fixture
def stream_of(spark, awkward_dir, tmp_path):
    """Return a factory that streams a table as three micro-batches, with rows out of event-time order."""

    def create_stream(table_name):
        arrow_table = pq.read_table(resolve_table_location(awkward_dir, table_name))
        source_dir = Path(tmp_path, table_name)
        source_dir.mkdir()
        for batch_index in range(3):
            pq.write_table(
                arrow_table.take(list(range(batch_index, len(arrow_table), 3))),
                source_dir / f"{batch_index}.parquet",
            )
        return read_input_stream(spark, str(source_dir), table_name, files_per_batch=1)

    return create_stream


def run_with_restarts(stream_df, sink_factory, output, last_table):
    """Run a stream to completion, restarting after two injected failures, and return the sink.

    The query fails first between the second micro-batch's two commits, then again just after them.
    """
    with stop_before_commit(last_table, after=1), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        start(stream_df, sink_factory(), output).awaitTermination()

    def write_batch_then_fail(batch_df, batch_id):
        sink_factory()(batch_df, batch_id)
        raise Stop

    with pytest.raises(StreamingQueryException, match="Stop"):
        start(stream_df, write_batch_then_fail, output).awaitTermination()
    sink = sink_factory()
    start(stream_df, sink, output).awaitTermination()
    return sink


def test_enrollment_totals(spark, awkward_dir, stream_of, output):
    counts = defaultdict(list)
    for month, contract, _, _, _, enrollment, *_ in query_duckdb(
        load_definition("settled_cells"), awkward_dir
    ):
        counts[month, contract].append(enrollment)
    sink = run_with_restarts(
        stream_of("plan_enrollment"),
        lambda: EnrollmentTotals(spark, output),
        output,
        "cells",
    )
    expected = [
        (*key, sum(filter(None, values)), len(values), values.count(None))
        for key, values in counts.items()
    ]
    assert_rows_equal(sink.result.read(), expected)


def test_status_totals(spark, awkward_dir, stream_of, output):
    statuses = defaultdict(list)
    counts = defaultdict(list)
    for year, contract, plan, _, _, status, *_ in query_duckdb(
        load_definition("crosswalk_dedup"), awkward_dir
    ):
        if None not in (contract, plan):
            statuses[year, contract, plan].append(status)
    for row in read_records(awkward_dir, "plan_enrollment"):
        for status in statuses.get(
            (row["snapshot_date"].year, row["contract_id"], row["plan_id"]), [None]
        ):
            non_null_counts = counts[row["snapshot_date"], row["plan_type"], status]
            if row["enrollment"] is not None:
                non_null_counts.append(row["enrollment"])

    crosswalk_df = load(spark, awkward_dir, "plan_crosswalk")
    sink = run_with_restarts(
        stream_of("plan_enrollment"),
        lambda: StatusTotals(crosswalk_df, output),
        output,
        "totals",
    )
    assert_rows_equal(
        sink.result.read(),
        [(*key, sum(values) if values else None) for key, values in counts.items()],
    )


def get_expected_errors(input_dir):
    return {
        reply_id: error
        for reply_id, _, _, error, _ in query_duckdb(
            load_definition("reply_json_triage"), input_dir
        )
    }


def test_latest_records(spark, awkward_dir, stream_of, output):
    sink = run_with_restarts(
        stream_of("model_replies"),
        lambda: LatestRecords(spark, output),
        output,
        "records",
    )
    actual_df = sink.result.read()
    expected_df = get_latest_valid_replies(
        load(spark, awkward_dir, "model_replies"), RECORD_FIELDS
    )
    assert_rows_equal(actual_df, expected_df.select(actual_df.columns))

    expected_quarantined = [
        (reply_id, error)
        for reply_id, error in get_expected_errors(awkward_dir).items()
        if error
    ]
    assert_rows_equal(
        sink.quarantine.read().select("reply_id", "error"), expected_quarantined
    )


def test_hourly_usage(spark, awkward_dir, stream_of, output):
    errors = get_expected_errors(awkward_dir)
    usage_by_hour = defaultdict(Counter)
    for reply_id, record in {
        row["reply_id"]: row for row in read_records(awkward_dir, "model_replies")
    }.items():
        usage_by_hour[
            record["received_at"].replace(minute=0, second=0, microsecond=0)
        ].update(
            calls=1,
            failed=int(record["reply"] is None),
            unusable=int(errors[reply_id] in ("no_json", "bad_json")),
            **{
                token_type: record[f"{token_type}_tokens"] or 0
                for token_type in ("input", "cached", "output")
            },
        )
    expected = [
        (
            hour,
            *usage.values(),
            (
                usage["cached"] / prompt_tokens
                if (prompt_tokens := usage["input"] + usage["cached"])
                else None
            ),
        )
        for hour, usage in usage_by_hour.items()
    ]
    sink = run_with_restarts(
        stream_of("model_replies"), lambda: HourlyUsage(spark, output), output, "hours"
    )
    assert_rows_equal(sink.result.read(), expected)


def test_answer_matches(spark, awkward_dir, stream_of, output):
    fetches = {
        (row["page_url"], row["fetched_at"])
        for row in read_records(awkward_dir, "enforcement_articles")
    }
    replies = [
        row
        for row in read_records(awkward_dir, "model_replies")
        if row["reply"] is not None
    ]
    expected = []
    for url, fetched_at in fetches:
        latencies = {
            (row["reply_id"], row["received_at"] - fetched_at)
            for row in replies
            if row["page_url"] == url
        }
        matches = [
            (reply_id, latency.seconds)
            for reply_id, latency in latencies
            if timedelta(0) <= latency <= timedelta(hours=1)
        ]
        expected += [(url, fetched_at, *match) for match in matches or [(None, None)]]
    assert {0, 3599, 3600, None} <= {row[-1] for row in expected}

    events_df = union_page_events(
        stream_of("enforcement_articles"), stream_of("model_replies")
    )
    assert_rows_equal(
        run_with_restarts(
            events_df, lambda: AnswerMatches(spark, output), output, "matches"
        ).result.read(),
        expected,
    )
