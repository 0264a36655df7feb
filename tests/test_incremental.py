"""Test that a single-row batch reads only the partitions it can affect. All data is synthetic."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carewalk.plans.enrollment import SnapshotStore, open_enrollment_table
from carewalk.sources.table import Table
from carewalk.streaming.enrollment import EnrollmentTotals
from carewalk.streaming.matching import AnswerMatches, union_page_events
from carewalk.streaming.replies import HourlyUsage, LatestRecords
from tests.support import assert_rows_equal, make_input, get_physical_plan

MIDNIGHT = datetime(2025, 1, 1)


@pytest.fixture
def rows_read(monkeypatch):
    """Return a helper that runs an action and counts the rows in its input files, per table."""

    def count_rows_read(action):
        files_by_table = defaultdict(set)
        original_read = Table.read

        def read_spy(table, partitions=None):
            df = original_read(table, partitions)
            for file in df.inputFiles():
                files_by_table[Path(file.rpartition("/data/")[0]).name].add(file)
            return df

        with monkeypatch.context() as patches:
            patches.setattr(Table, "read", read_spy)
            action()
        return {
            table: sum(pq.read_metadata(file).num_rows for file in files)
            for table, files in files_by_table.items()
        }

    return count_rows_read


def cells(spark, counties, count):
    key = {
        "contract_id": "H1",
        "plan_id": "001",
        "state": "TX",
        "snapshot_date": date(2024, 10, 1),
    }
    rows = [{"county": county} for county in counties]
    return make_input(
        spark, "plan_enrollment", rows, **key, enrollment=count, loaded_at=MIDNIGHT
    )


def replies(spark, hours, first_id=0, text="{}"):
    """Build model replies for ten distinct pages in each of the given hours."""
    timestamps = [
        MIDNIGHT + timedelta(hours=hour, minutes=minute)
        for hour in hours
        for minute in range(10)
    ]
    rows = [
        {"reply_id": n, "page_url": str(ts), "received_at": ts}
        for n, ts in enumerate(timestamps, first_id)
    ]
    return make_input(spark, "model_replies", rows, reply=text)


def test_delivery_reads_only_affected_snapshot_bucket(spark, rows_read, output):
    SnapshotStore(spark, output, buckets=16).apply(
        "inbox", cells(spark, map(str, range(800)), 1)
    )
    store = SnapshotStore(spark, output)
    assert rows_read(lambda: store.apply("late", cells(spark, ["7"], 5)))["cells"] < 80
    assert_rows_equal(
        store.cells.read().groupBy("enrollment").count(), [(1, 799), (5, 1)]
    )


def test_reused_delivery_name_merges_new_rows_idempotently(spark, output):
    for counties, count in [
        (["a", None, None], 1),
        (["b", None], 2),
        (["a", None, None], 1),
    ]:
        store = SnapshotStore(spark, output)
        store.apply("inbox", cells(spark, counties, count))
    assert_rows_equal(store.cells.read().select("county"), ["a", "b"])
    assert_rows_equal(store.quarantine.read().select("enrollment"), [(1,), (1,), (2,)])


def test_enrollment_totals_reads_only_affected_bucket(spark, rows_read, output):
    sink = EnrollmentTotals(spark, output, buckets=16)
    sink(cells(spark, [*map(str, range(800))] * 3, 1), 0)
    cells_table = open_enrollment_table(spark, f"{output}/cells", None)
    late_df = cells(spark, ["7"], 5)
    bucket_size = cells_table.read(cells_table.partitions_of(late_df)).count()
    # The bucket is read twice, before and after the rewrite, to aggregate its deltas.
    assert (
        rows_read(lambda: sink(late_df, 1))["cells"] == 2 * bucket_size
        and bucket_size < 80
    )
    assert_rows_equal(sink.result.read().select("members", "n_cells"), [(804, 800)])


def test_latest_records_reads_one_bucket_and_deduplicates_quarantine(
    spark, rows_read, output
):
    sink = LatestRecords(spark, output, buckets=16)
    invalid_df = replies(spark, [0], 1_000, "no record")
    for batch_id in range(2):
        sink(replies(spark, range(24)).union(invalid_df).union(invalid_df), batch_id)
    read_counts = rows_read(
        lambda: sink(replies(spark, [3], 2_000).filter("reply_id = 2000"), 2)
    )
    assert read_counts.keys() == {"records"} and read_counts["records"] < 30
    assert (sink.result.read().count(), sink.quarantine.read().count()) == (240, 10)


def test_hourly_usage_reads_only_calls_in_affected_hour(spark, rows_read, output):
    sink = HourlyUsage(spark, output)
    sink(replies(spark, range(48)), 0)
    assert rows_read(
        lambda: sink(replies(spark, [3], 900).filter("reply_id = 900"), 1)
    ) == {"calls": 11, "hours": 24}
    assert_rows_equal(
        sink.result.read().groupBy("n_calls").count(), [(10, 47), (11, 1)]
    )


def test_answer_matches_reads_only_affected_and_adjacent_hours(
    spark, rows_read, output
):
    sink = AnswerMatches(spark, output)
    answers = replies(spark, range(24))
    fetches = answers.withColumnRenamed("received_at", "fetched_at")
    sink(union_page_events(fetches, answers), 0)
    late_df = union_page_events(
        fetches.limit(0), replies(spark, [3], 900).filter("reply_id = 900")
    )
    assert rows_read(lambda: sink(late_df, 1)) == {"events": 3 * 20 + 1}
    assert sink.result.read().count() == 241


@pytest.fixture
def cell_shuffles(monkeypatch):
    """Record the number of shuffles in the physical plan for each write of deduplicated enrollment cells."""
    shuffle_counts = []
    original_write = Table._write_folder

    def write_spy(table, df, partition_columns=None):
        if {"part", "county"} <= set(df.columns):
            shuffle_counts.append(get_physical_plan(df).count("Exchange"))
        return original_write(table, df, partition_columns)

    monkeypatch.setattr(Table, "_write_folder", write_spy)
    return shuffle_counts


def test_snapshot_store_upserts_cells_with_one_shuffle(spark, cell_shuffles, output):
    store = SnapshotStore(spark, output)
    store.apply("first", cells(spark, "abb", 1))
    store.apply("second", cells(spark, "bc", 2))
    assert_rows_equal(
        store.cells.read().select("county", "enrollment"),
        [("a", 1), ("b", 2), ("c", 2)],
    )
    assert cell_shuffles == [1, 1]


def test_enrollment_totals_upserts_cells_with_one_shuffle(spark, cell_shuffles, output):
    sink = EnrollmentTotals(spark, output)
    sink(cells(spark, "abb", 1), 0)
    sink(cells(spark, "bc", 2), 1)
    assert_rows_equal(sink.result.read().select("members", "n_cells"), [(5, 3)])
    assert cell_shuffles == [1, 1]
