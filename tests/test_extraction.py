"""Tests for model inference and record persistence, using stub clients and synthetic replies and articles."""

import json
import os
import sys
import time
import uuid
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from carewalk.enforcement.audits import check_grounding
from carewalk.enforcement.extraction import (
    run_page_inference,
    extract,
    reextract_pages,
    limit_pages,
    get_pending_pages,
)
from carewalk.enforcement.fields import (
    AMOUNT,
    CASE_RECORD,
    DATE,
    LIST,
    REQUESTED_KEYS,
    TEXT,
    Field,
    RecordSpec,
)
from carewalk.enforcement.records import get_pages_with_ids
from carewalk.enforcement.replay import best_reply_model
from carewalk.enforcement.reports import case_timelines
from carewalk.inference import calls
from carewalk.inference.hosted import HostedClient, hosted_model
from carewalk.inference.model import Completion, Limits, Model, Request
from carewalk.inference.results import RunResults
from carewalk.reports import REPORTS
from carewalk.sources.inputs import SchemaError, load, load_all
from carewalk.sources.table import read_table
from tests.support import (
    Stop,
    assert_rows_equal,
    make_input,
    get_physical_plan,
    stop_before_commit,
    measure_peak_memory,
)


class ModelCallRecorder:
    """Build stub models that record each call to a file, since calls run in separate processes."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder = folder

    def model(self, replies=None, seconds=0.0, **options):
        """Return a stub model that looks up `replies` by page title, defaulting to a record containing the title."""
        folder, replies = self.folder, replies or {}

        def client(request):
            title = request.prompt.split("\n")[-3]
            start_time = time.time()
            time.sleep(seconds)
            call = {
                "title": title,
                "started": start_time,
                "ended": time.time(),
                **request._asdict(),
            }
            (folder / uuid.uuid4().hex).write_text(json.dumps(call))
            reply = replies.get(
                title,
                json.dumps(
                    {"subject_name": title, "article_id": 77, "resolution_date": "2001"}
                ),
            )
            if isinstance(reply, Exception):
                raise reply
            return Completion(reply, output_tokens=5)

        return Model(lambda: client, **options)

    def calls(self):
        return [json.loads(path.read_text()) for path in self.folder.iterdir()]

    def titles(self):
        return "".join(sorted(call["title"] for call in self.calls()))


@pytest.fixture
def witness(tmp_path):
    return ModelCallRecorder(tmp_path / "calls")


@pytest.fixture
def pages(spark):
    """Return a factory that builds one article per title (usually a single letter), reusing it as the URL."""

    def make_articles(titles):
        rows = [{"page_url": title, "title": title} for title in titles]
        return make_input(
            spark, "enforcement_articles", rows, fetched_at=datetime(2025, 1, 1)
        )

    return make_articles


def test_failures_yield_error_rows_and_source_columns_take_precedence(
    spark, pages, witness, output
):
    source_date = F.expr("if(title = 'b', 'May 2020', NULL)")
    articles = pages("dcbaa").withColumns(
        {"resolution_date": source_date, "site": F.lit(1)}
    )
    model = witness.model(
        {
            "b": TimeoutError("too slow"),
            "c": "cut off \ud83d",
            "d": '{"subject_name": "d",}',
        }
    )

    records = extract(articles, model, output)
    assert_rows_equal(
        records.select(
            "page_url", "site", "article_id", "subject_name", "resolution_date", "error"
        ),
        [
            ("a", 1, 0, "a", None, None),
            ("b", 1, 1, None, date(2020, 5, 1), "call_failed"),
            ("c", 1, 2, None, None, "no_json"),
            ("d", 1, 3, None, None, "bad_json"),
        ],
    )
    assert witness.titles() == "abcd"
    for call in witness.calls():
        assert (call["system"], call["temperature"], call["max_tokens"]) == (
            CASE_RECORD.system_prompt,
            0,
            4096,
        )
    reply_log = read_table(spark, f"{output}/runs/1/replies")
    assert_rows_equal(
        reply_log.filter("failure IS NOT NULL").select("page_url", "failure"),
        [("b", "TimeoutError: too slow")],
    )


def test_reports_from_stored_records_match_reports_from_reply_log(
    spark, awkward_dir, output
):
    articles, replies = load_all(
        spark, awkward_dir, "enforcement_articles", "model_replies"
    )
    records = extract(articles, best_reply_model(replies), output).filter(
        "error IS NULL"
    )
    assert_rows_equal(
        case_timelines(records), REPORTS["subject_case_timelines"](spark, awkward_dir)
    )
    assert_rows_equal(
        check_grounding(records),
        REPORTS["extraction_grounding_check"](spark, awkward_dir),
    )


def test_system_prompt_lists_all_requested_keys():
    assert len(REQUESTED_KEYS) == 19
    assert all(f"- {key} (" in CASE_RECORD.system_prompt for key in REQUESTED_KEYS)


def test_incremental_runs_call_model_only_for_pending_pages(pages, witness, output):
    extract(pages("bcd"), witness.model({"c": None, "d": None}), output)
    for _ in range(2):
        records = extract(
            pages("abc"),
            witness.model({"b": '{"subject_name": "changed"}'}),
            output,
            run=2,
        )

    assert witness.titles() == "abccd"
    assert_rows_equal(
        records.select(
            "page_url", "article_id", "last_run", "runs_sent", "subject_name"
        ),
        [
            ("b", 0, 1, 1, "b"),
            ("c", 1, 2, 2, "c"),
            ("d", 2, 1, 1, None),
            ("a", 3, 2, 1, "a"),
        ],
    )


def test_changed_pages_are_reextracted_only_with_refresh_changed(
    pages, witness, output
):
    extract(pages("abc"), witness.model(), output)
    refetched_pages = pages("abc").withColumns(
        {
            "title": F.translate("title", "bc", "BC"),
            "fetched_at": F.expr("fetched_at + INTERVAL 1 DAY"),
        }
    )
    articles = pages("abc").union(refetched_pages)
    extract(articles, witness.model(), output)
    assert witness.titles() == "abc"

    with stop_before_commit("records"), pytest.raises(Stop):
        extract(articles, witness.model({"C": None}), output, refresh_changed=True)
    records = extract(articles, witness.model(), output)
    assert witness.titles() == "BCabc"
    assert_rows_equal(
        records.select("article_id", "subject_name", "last_run"),
        [(0, "a", 1), (1, "B", 3), (2, "c", 1)],
    )


def test_reextraction_replaces_only_on_success_and_retries_only_failures(
    spark, pages, witness, output
):
    extract(pages("abc"), witness.model(), output)
    column_updates = {
        "title": F.upper("title"),
        "fetched_at": F.expr("fetched_at + INTERVAL 1 DAY"),
    }
    articles = pages("abc").union(pages("abc").withColumns(column_updates))
    model = witness.model({"B": "{}", "C": "sorry"})
    for table in ("rereads", "records"):
        with stop_before_commit(table), pytest.raises(Stop):
            reextract_pages(articles, pages("bbc"), model, output)

    for expected_titles in ("BCabc", "BCCabc"):
        records = reextract_pages(articles, pages("bbc"), model, output)
        assert_rows_equal(
            records.select("title", "subject_name", "error", "outcome", "new_error"),
            [
                ("a", "a", None, "not_sent", None),
                ("B", None, None, "replaced", None),
                ("c", "c", None, "failed", "no_json"),
            ],
        )
        assert witness.titles() == expected_titles
    assert {
        row.fetched_at for row in read_table(spark, f"{output}/rereads").collect()
    } == {datetime(2025, 1, 2)}
    assert read_table(spark, f"{output}/runs/1/replies").count() == 3


def test_reextraction_report_uses_replies_for_latest_fetch_of_changed_pages(
    spark, awkward_dir, output
):
    old_records = {
        row.page_url: row
        for row in REPORTS["extract_records"](spark, awkward_dir).collect()
    }
    changed_urls = {
        row.page_url
        for row in REPORTS["changed_article_requeue"](spark, awkward_dir).collect()
    }
    reply_log = load(spark, awkward_dir, "fetch_replies")
    latest_fetch_rows = [
        row
        for row in reply_log.collect()
        if row.fetched_at == old_records[row.page_url].fetched_at
    ]
    latest_fetch_replies = spark.createDataFrame(latest_fetch_rows, reply_log.schema)

    expected = []
    for new_record in extract(
        load(spark, awkward_dir, "enforcement_articles"),
        best_reply_model(latest_fetch_replies),
        output,
    ).collect():
        old_record = old_records[new_record.page_url]
        if new_record.page_url not in changed_urls:
            expected.append((*old_record, "not_sent", None, None))
        else:
            record, outcome = (
                (old_record, "failed")
                if new_record.error
                else (new_record[: len(old_record)], "replaced")
            )
            expected.append((*record, outcome, new_record.reply_id, new_record.error))
    assert {row[-3] for row in expected} == {"not_sent", "failed", "replaced"}
    assert_rows_equal(
        REPORTS["changed_article_reextraction"](spark, awkward_dir), expected
    )


def test_custom_spec_determines_prompt_normalization_and_schema(pages, witness, output):
    fields = [
        Field("violation_types", TEXT),
        Field("others", LIST, key="co.defendants"),
        Field("fine", AMOUNT),
    ]
    spec = RecordSpec(
        [*fields, Field("began", DATE), Field("site", DATE)],
        date_forms=["early {year}"],
    )
    record = {
        "violation_types": ["x", "y"],
        "co.defendants": "Bo",
        "co": {"defendants": "no"},
        "fine": "$5",
    }
    replies = {
        "a": json.dumps(record | {"began": "Early 2021", "site": "early 1999"}),
        "b": '{"began": "2021"}',
    }

    records = extract(
        pages("ab").withColumn("site", F.lit("early 2020")),
        witness.model(replies),
        output,
        spec=spec,
    )
    source_date = date(2020, 1, 1)
    assert_rows_equal(
        records.select(spec.names),
        [
            ("x; y", ["Bo"], 5.0, date(2021, 1, 1), source_date),
            (*[None] * 4, source_date),
        ],
    )
    requested_keys = [
        line.split()[1]
        for line in witness.calls()[0]["system"].splitlines()
        if line.startswith("- ")
    ]
    assert requested_keys == [
        "violation_types",
        "co.defendants",
        "fine",
        "began",
        "site",
    ]
    with pytest.raises(SchemaError, match="other fields"):
        extract(pages("ab"), witness.model(), output)


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        ([("a", "money")], "unknown kinds"),
        ([("a", TEXT), ("A", LIST)], "repeated"),
        ([("error", TEXT)], "job needs"),
    ],
)
def test_rejects_invalid_fields_before_calling_model(
    pages, witness, output, fields, complaint
):
    with pytest.raises(ValueError, match=complaint):
        extract(
            pages("a"),
            witness.model(),
            output,
            spec=RecordSpec([Field(*field) for field in fields]),
        )
    assert not witness.calls()


def test_pages_are_stored_as_unanswered_until_model_is_provided(
    spark, pages, witness, output
):
    columns = ["page_url", "subject_name", "error", "runs_sent"]
    assert_rows_equal(
        extract(pages("a"), None, output).select(columns),
        [("a", None, "unanswered", 0)],
    )
    assert read_table(spark, f"{output}/runs/1/requests").count() == 1
    assert_rows_equal(
        extract(pages("a"), witness.model(), output).select(columns),
        [("a", "a", None, 1)],
    )


def test_completed_pages_are_filtered_before_shuffle(spark, pages, witness, output):
    extract(pages("ab"), witness.model(), output)
    pending_pages = get_pending_pages(
        pages("abc"), RunResults(spark, f"{output}/records", "page_url")
    )
    _, pre_shuffle_plan = get_physical_plan(pending_pages).split(
        "Exchange hashpartitioning"
    )
    assert "BroadcastHashJoin" in pre_shuffle_plan
    assert_rows_equal(pending_pages.select("page_url", "article_id"), [("c", 2)])


def test_worker_crash_does_not_drop_or_duplicate_records(pages, output):
    def client(request):
        if (
            "article_id: 3\n" in request.prompt
            and TaskContext.get().attemptNumber() == 0
        ):
            os._exit(1)
        return Completion("{}")

    records = extract(pages("abcdef"), Model(lambda: client), output)
    assert_rows_equal(
        records.select("page_url", "error"), [(url, None) for url in "abcdef"]
    )


def test_full_run_reuses_trial_results(pages, witness, output):
    assert_rows_equal(
        extract(limit_pages(pages("cba"), 2), witness.model(), output).select(
            "page_url"
        ),
        ["a", "b"],
    )
    assert witness.titles() == "ab"
    records = extract(pages("cba"), witness.model(), output)
    assert_rows_equal(
        records.select("page_url", "article_id"), [("a", 0), ("b", 1), ("c", 2)]
    )
    assert witness.titles() == "abc"


def test_resumed_run_repeats_only_uncommitted_batch(spark, pages, witness, output):
    titles = "abcdefghijkl"
    model = witness.model(wave_size=4)
    with stop_before_commit("replies", after=1), pytest.raises(Stop):
        extract(pages(titles), model, output)
    committed_urls = [
        row.page_url for row in read_table(spark, f"{output}/runs/1/replies").collect()
    ]
    with stop_before_commit("records"), pytest.raises(Stop):
        extract(pages(titles), model, output)
    sent_titles = witness.titles()

    assert_rows_equal(
        extract(pages(titles), model, output).select("subject_name", "runs_sent"),
        [(title, 1) for title in titles],
    )
    assert witness.titles() == sent_titles
    assert committed_urls and all(sent_titles.count(url) == 1 for url in committed_urls)


def test_retries_only_failed_calls_and_invalid_replies(pages, witness, output):
    model = witness.model({"b": "no", "c": OSError()})
    results = run_page_inference(
        get_pages_with_ids(pages("abc")), model, output, max_attempts=3
    )
    expected = [("a", 1, None, 5), ("b", 3, "no_json", 15), ("c", 3, "call_failed", 0)]
    for _ in range(2):
        assert_rows_equal(
            results.select("page_url", "attempts", "error", "output_tokens"), expected
        )
    assert witness.titles() == "abbbccc"


@pytest.mark.parametrize("limit", [3, 20])
def test_inference_respects_concurrency_limit(pages, witness, output, limit):
    titles = [f"page {i}" for i in range(60)]
    run_page_inference(
        get_pages_with_ids(pages(titles)),
        witness.model(seconds=0.05, limits=Limits(limit)),
        output,
    )
    recorded_calls = witness.calls()
    peak_concurrency = max(
        sum(
            other["started"] <= call["started"] < other["ended"]
            for other in recorded_calls
        )
        for call in recorded_calls
    )
    assert len(recorded_calls) == 60 and 1 < peak_concurrency <= limit


def test_rejects_reserved_column_names(pages, witness, output):
    with pytest.raises(SchemaError, match="reply"):
        extract(pages("a").withColumn("reply", F.lit("")), witness.model(), output)


def test_rate_limiter_splits_request_and_token_limits_across_tasks(monkeypatch):
    delays = []
    monkeypatch.setattr(
        calls, "time", SimpleNamespace(monotonic=lambda: 0.0, sleep=delays.append)
    )
    rate_limiter = calls.RateLimiter(
        Limits(requests_per_minute=120, input_tokens_per_minute=6_000), tasks=2
    )
    for prompt in ("", "x" * 1_500, "", ""):
        rate_limiter.wait(Request("", prompt))
    rate_limiter.back_off(30)
    rate_limiter.wait(Request("", ""))
    assert delays == [1.0, 11.0, 12.0, 30.0]


def test_limits_must_be_positive():
    with pytest.raises(ValueError, match="concurrent_calls"):
        Limits(concurrent_calls=0)


def make_stub_client(stop_reason, captured_kwargs):
    blocks = [SimpleNamespace(type="thinking"), SimpleNamespace(type="text", text="{}")]
    usage = SimpleNamespace(
        input_tokens=3,
        cache_creation_input_tokens=4,
        cache_read_input_tokens=5,
        output_tokens=6,
    )

    def create(**kwargs):
        captured_kwargs.update(kwargs)
        return SimpleNamespace(content=blocks, usage=usage, stop_reason=stop_reason)

    return SimpleNamespace(messages=SimpleNamespace(create=create))


def test_hosted_client_marks_system_prompt_as_cacheable():
    captured_kwargs = {}
    assert HostedClient(make_stub_client("end_turn", captured_kwargs), "name")(
        Request("rules", "page")
    ) == ("{}", None, 7, 5, 6)
    assert captured_kwargs == {
        "model": "name",
        "max_tokens": 4096,
        "system": [
            {"type": "text", "text": "rules", "cache_control": {"type": "ephemeral"}}
        ],
        "messages": [{"role": "user", "content": "page"}],
        "extra_body": {"temperature": 0.0},
    }


def test_refusal_is_treated_as_failed_call():
    captured_kwargs = {}
    client = HostedClient(
        make_stub_client("refusal", captured_kwargs), "name", send_temperature=False
    )
    assert client(Request("", "")).reply is None
    assert captured_kwargs["extra_body"] is None


def test_throttled_call_is_retried_through_rate_limiter_and_counted(pages, output):
    def create(**_):
        rate_limit_error = OSError()
        rate_limit_error.status_code, rate_limit_error.response = 429, SimpleNamespace(
            headers={"retry-after": "0"}
        )
        raise rate_limit_error

    model = hosted_model(
        "name",
        Limits(),
        open_sdk=lambda: SimpleNamespace(messages=SimpleNamespace(create=create)),
    )
    results = run_page_inference(
        get_pages_with_ids(pages("a")), model, output, max_attempts=2
    )
    assert_rows_equal(results.select("attempts", "error"), [(2, "call_failed")])
    assert (
        read_table(results.sparkSession, f"{output}/replies")
        .first()
        .failure.startswith("Throttled")
    )


def test_sdk_retries_are_disabled(monkeypatch):
    monkeypatch.setitem(sys.modules, "anthropic", SimpleNamespace(Anthropic=dict))
    assert hosted_model("name", Limits()).connect().sdk == {"max_retries": 0}


def test_missing_sdk_raises_descriptive_error(monkeypatch):
    monkeypatch.setitem(sys.modules, "anthropic", None)
    with pytest.raises(RuntimeError, match="package on every executor"):
        hosted_model("name", Limits()).connect()


def test_large_request_batch_uses_bounded_memory():
    prompts = pa.array([f"{i:8000}" for i in range(3_000)])
    batch = pa.record_batch(
        {
            "key": range(3_000),
            "prompt": prompts,
            "context": pa.nulls(3_000, pa.string()),
        }
    )
    output_batches = calls._call_partition(
        [batch], "", lambda: lambda request: Completion(request.prompt), Limits(), 1
    )
    results, peak_bytes = measure_peak_memory(
        lambda: pa.Table.from_batches(output_batches)
    )
    assert (
        results["key"].combine_chunks() == batch["key"]
        and results["reply"].combine_chunks() == prompts
    )
    assert peak_bytes < batch.nbytes / 4
