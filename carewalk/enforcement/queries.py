"""Entry points that run the enforcement reports on a directory of input tables.

Model replies are replayed from the directory's reply log, so there is no inference cost. Reports that write
tables use a new scratch directory. To keep the tables or use a live model, call the underlying job directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carewalk.enforcement import audits, cases, extraction, records, reports
from carewalk.enforcement.classifier import classify_statuses
from carewalk.enforcement.fields import (
    AMOUNT,
    DATE,
    LIST,
    TEXT,
    Field,
    RecordSpec,
    cleaned,
    get_field_names,
)
from carewalk.enforcement.replay import (
    best_reply_model,
    call_sequence_model,
    latest_fetch_model,
)
from carewalk.enforcement.topics import discover_topics
from carewalk.inference.hosted import get_configured_model
from carewalk.inference.model import Limits
from carewalk.inference.triage import accept_repeated_keys, filter_valid_replies
from carewalk.operators.joins import semi_join
from carewalk.sources.inputs import load
from carewalk.sources.scratch import materialize, new_scratch_path
from carewalk.sources.table import publish

_MONEY_FIELDS = ["settlement_amount", "restitution_amount"]

# Schema for subjects, penalties and co-defendants, with stricter date parsing than the default schema.
PENALTY_RECORD = RecordSpec(
    [
        Field("subject_name", TEXT, "the people or firms that the action is against"),
        Field("violation_types", TEXT, "the kinds of misconduct"),
        Field("notes", TEXT, "anything else that an analyst should know"),
        Field("subject_role", LIST, "the subjects' jobs or functions"),
        Field(
            "co_defendants",
            LIST,
            "the others who are charged in the case",
            key="co.defendants",
        ),
        Field("fine_amount", AMOUNT, "US dollars imposed as a fine"),
        Field("settlement_amount", AMOUNT, "US dollars agreed in a settlement"),
        Field("violation_start_date", DATE, "when the misconduct began"),
        Field("resolution_date", DATE, "when the reported step was taken"),
    ],
    date_forms=[
        "{year}-{month}-{day}",
        "{month}/{day}/{year}",
        "{month_name} {day}, {year}",
        "{year}",
        "early {year}",
    ],
)


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a typed record for each page, including the raw reply and any error."""
    articles, replies = _load_articles_and_replies(spark, data_dir)
    extracted = extraction.extract(
        articles, best_reply_model(replies), new_scratch_path(spark, "extraction")
    )
    return extracted.drop(*extraction.METADATA_COLUMNS)


def extract_records_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records with the configured hosted model. If there is none, all pages are stored as unanswered."""
    articles = load(spark, data_dir, "enforcement_articles")
    extracted = extraction.extract(
        articles,
        get_configured_model(spark),
        new_scratch_path(spark, "live"),
        max_attempts=3,
    )
    return extracted.drop(*extraction.METADATA_COLUMNS)


def custom_field_extraction(
    spark: SparkSession, data_dir: str, spec: RecordSpec = PENALTY_RECORD
) -> DataFrame:
    """Extract a record for each page using custom fields and date formats."""
    articles, replies = _load_articles_and_replies(spark, data_dir)
    extracted = extraction.extract(
        articles,
        best_reply_model(replies),
        new_scratch_path(spark, "own-fields"),
        spec=spec,
    )
    return extracted.select("page_url", *spec.names, "error")


def changed_article_reextraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extract the pages that changed since extraction and return all records."""
    articles, replies = _load_articles_and_replies(spark, data_dir)
    output_dir = new_scratch_path(spark, "extraction")
    extraction.extract(articles, best_reply_model(replies), output_dir)
    model = latest_fetch_model(load(spark, data_dir, "fetch_replies"), articles)
    extracted = extraction.reextract_pages(
        articles, audits.find_changed_pages(articles, replies), model, output_dir
    )
    return extracted.drop(*extraction.METADATA_COLUMNS)


def extraction_trial_run(spark: SparkSession, data_dir: str, cap: int = 1) -> DataFrame:
    """Preview the main fields of the first `cap` pages before paying for a full run."""
    articles, replies = _load_articles_and_replies(spark, data_dir)
    trial_articles = materialize(extraction.limit_pages(articles, cap))
    model = best_reply_model(semi_join(replies, trial_articles, ["page_url"]))
    extracted = extraction.extract(
        trial_articles, model, new_scratch_path(spark, "trial")
    )
    fields = [
        "case_status",
        "subject_name",
        "settlement_amount",
        "violation_types",
        "resolution_date",
    ]
    return extracted.select("page_url", "article_id", *fields, "reply", "error")


def extraction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article ID and rendered prompt."""
    requests = records.render_requests(load(spark, data_dir, "enforcement_articles"))
    return publish(requests, new_scratch_path(spark, "requests"))


def model_calls_with_retry(
    spark: SparkSession,
    data_dir: str,
    max_attempts: int = 3,
    concurrent_calls: int = 64,
) -> DataFrame:
    """Call the model for each page, retrying failed or invalid replies, and return the outcome and token usage."""
    articles, replies = _load_articles_and_replies(spark, data_dir)
    model = call_sequence_model(replies, max_attempts, Limits(concurrent_calls))
    pages = records.get_pages_with_ids(articles)
    results = extraction.run_page_inference(
        pages, model, new_scratch_path(spark, "calls"), max_attempts
    )
    return results.select(
        "page_url", "attempts", "reply_id", "reply", "error", "output_tokens"
    )


def reply_json_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON text of each reply and classify it as valid or by failure type."""
    return audits.classify_replies(
        _load_replies(spark, data_dir), new_scratch_path(spark, "unusable-replies")
    )


def reply_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text and list fields of each valid reply into consistent types."""
    return _load_reply_fields(spark, data_dir, TEXT, LIST)


def reply_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the monetary amounts and victim counts of each valid reply as numbers."""
    return _load_reply_fields(spark, data_dir, AMOUNT)


def reply_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date fields of each valid reply."""
    return _load_reply_fields(spark, data_dir, DATE)


def reply_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often replies have missing keys, extra keys or inconsistent types."""
    return audits.audit_reply_schema(_load_replies(spark, data_dir))


def repeat_reply_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-field agreement between repeated replies for the same page."""
    return audits.measure_reply_agreement(_load_replies(spark, data_dir))


def reread_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each field changes on re-extraction, for both changed and unchanged page text."""
    articles = load(spark, data_dir, "enforcement_articles")
    return audits.measure_field_drift(
        articles, _load_replies(spark, data_dir, "fetch_replies")
    )


def pending_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that still lack a valid reply, with their failures so far."""
    return audits.find_pending_pages(*_load_articles_and_replies(spark, data_dir))


def model_spend_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize model calls and tokens by outcome, including how many produced a record that is in use."""
    return audits.summarize_usage_by_outcome(
        *_load_articles_and_replies(spark, data_dir)
    )


def changed_article_requeue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages whose text changed after extraction."""
    return audits.find_changed_pages(*_load_articles_and_replies(spark, data_dir))


def extraction_grounding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the extracted names, city and amounts appear in the page text."""
    return audits.check_grounding(
        _load_records(
            spark,
            data_dir,
            ["subject_name", "location_city", *_MONEY_FIELDS],
            ["title", "content"],
        )
    )


def enforcement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actions, amounts and victims by state and year, with the median time to resolution."""
    fields = [
        "location_state",
        "resolution_date",
        "violation_end_date",
        "victims_affected",
        *_MONEY_FIELDS,
    ]
    return reports.totals_by_state(
        _load_records(spark, data_dir, fields), load(spark, data_dir, "state_codes")
    )


def violation_program_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the co-occurrence of violations and health programs, with total amounts."""
    return reports.violations_by_program(
        _load_records(
            spark, data_dir, ["violation_types", "affected_programs", *_MONEY_FIELDS]
        )
    )


def sentence_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert prison and probation terms to months."""
    return reports.sentence_months(
        _load_records(spark, data_dir, ["prison_term", "probation_term"])
    )


def subject_case_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a case timeline for each person or organization named in multiple pages."""
    return reports.case_timelines(
        _load_records(
            spark, data_dir, ["subject_name", "resolution_date", "case_status"]
        )
    )


def sponsor_enforcement_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan sponsors named in enforcement actions, with their member counts."""
    subject_records = _load_records(
        spark, data_dir, ["subject_name", "resolution_date", *_MONEY_FIELDS]
    )
    return reports.match_sponsors(
        subject_records, load(spark, data_dir, "plan_enrollment")
    )


def enforcement_case_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pages that report the same case into one record per case."""
    return cases.build_ledger(
        _load_records(spark, data_dir, cases.CASE_FIELDS),
        new_scratch_path(spark, "ledger"),
    )


def provider_enforcement_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag practices for review if their name is within edit distance 1 of an enforcement subject's name."""
    subject_records = _load_records(
        spark, data_dir, ["subject_name", "resolution_date"]
    )
    return publish(
        cases.screen_providers(load(spark, data_dir, "providers"), subject_records),
        new_scratch_path(spark, "hits"),
    )


def related_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages that are connected by shared defendants."""
    return reports.group_related_cases(_load_records(spark, data_dir, ["subject_name"]))


def case_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a case status for every page with a classifier trained on the model-labeled pages."""
    articles, replies = _load_articles_and_replies(spark, data_dir)
    pages = records.get_pages_with_ids(articles).join(
        records.get_latest_valid_replies(replies, ["case_status"]), "page_url", "left"
    )
    return classify_statuses(pages, new_scratch_path(spark, "status-classifier"))


def enforcement_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's topic distribution and the top words of its dominant topic."""
    return discover_topics(
        load(spark, data_dir, "enforcement_articles"), new_scratch_path(spark, "topics")
    )


def _load_replies(
    spark: SparkSession, data_dir: str, log: str = "model_replies"
) -> DataFrame:
    accept_repeated_keys(spark)
    return load(spark, data_dir, log)


def _load_articles_and_replies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "enforcement_articles"), _load_replies(spark, data_dir)


def _load_records(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str],
    page_columns: Sequence[str] = (),
) -> DataFrame:
    return records.build_records_from_log(
        *_load_articles_and_replies(spark, data_dir), fields, page_columns
    )


def _load_reply_fields(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return (
        filter_valid_replies(_load_replies(spark, data_dir))
        .select("reply_id", *cleaned(get_field_names(*kinds)))
        .distinct()
    )
