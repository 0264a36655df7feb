"""Incremental job that extracts typed records from articles, skipping completed pages to avoid repeat model costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.enforcement.fields import CASE_RECORD, RecordSpec
from carewalk.enforcement.records import (
    assign_article_ids,
    extraction_prompt,
    get_latest_fetches,
)
from carewalk.inference.calls import (
    OUTCOME_COLUMNS,
    PromptSpec,
    run_inference,
    with_records,
)
from carewalk.inference.model import Model
from carewalk.inference.results import RunResults
from carewalk.operators.joins import semi_join, lookup_join
from carewalk.operators.ordering import latest_per_key
from carewalk.sources.inputs import SCHEMAS, SchemaError, require_columns
from carewalk.sources.scratch import store
from carewalk.sources.table import Table

METADATA_COLUMNS = ["last_run", "runs_sent", "reply_id"]

_RESERVED_COLUMNS = {
    "article_id",
    "record",
    "json_text",
    "part",
    "wave",
    "reread",
    *METADATA_COLUMNS,
    *OUTCOME_COLUMNS,
}
_FETCH_KEY = ["page_url", "fetched_at"]


def extract(
    articles: DataFrame,
    model: Model | None,
    output_dir: str,
    run: int | None = None,
    max_attempts: int = 1,
    refresh_changed: bool = False,
    spec: RecordSpec = CASE_RECORD,
) -> DataFrame:
    """Extract a record for every page without an error-free one, and return all stored records.

    A record contains the page's latest fetch, its `article_id`, the typed fields of `spec`, the raw `reply`, an `error`
    if the reply is invalid, and `METADATA_COLUMNS`. Records are upserted into `output_dir/records`, and each run's
    requests and replies are kept under `output_dir/runs`. If `model` is None, pages are stored as unanswered.

    Runs are numbered from 1, and `run` defaults to the next number. An interrupted run resumes where it stopped, and
    rerunning a completed run is a no-op. An error-free record is replaced only if `refresh_changed` is set and
    the page's title or content has changed since extraction.
    """
    records = _open_records(articles, output_dir, spec)
    run = records.last_run + 1 if run is None else run
    if run > records.last_run:
        pending = get_pending_pages(articles, records, refresh_changed)
        results = run_page_inference(
            pending, model, f"{output_dir}/runs/{run}", max_attempts, spec
        )
        _store_run(records, run, results, articles.columns, spec)
    return records.read()


def reextract_pages(
    articles: DataFrame,
    pages: DataFrame,
    model: Model,
    output_dir: str,
    max_attempts: int = 1,
    spec: RecordSpec = CASE_RECORD,
) -> DataFrame:
    """Re-extract the latest fetch of each `page_url` in `pages` and replace its record under `output_dir`.

    A record is left unchanged unless the new reply is valid. `output_dir/rereads` logs the fetch used for each reply,
    so a rerun sends only pages that failed or have a newer fetch. Returns all records with the `outcome`
    ('replaced', 'failed' or 'not_sent'), `new_reply_id` and `new_error` of their latest re-extraction.
    """
    records = _open_records(articles, output_dir, spec)
    log = Table(articles.sparkSession, f"{output_dir}/rereads")
    target_fetches = semi_join(
        articles.groupBy("page_url").agg(F.max("fetched_at").alias("fetched_at")),
        pages,
        ["page_url"],
    )
    if log.exists:
        target_fetches = target_fetches.join(
            log.read().filter("new_error IS NULL").select(*_FETCH_KEY),
            _FETCH_KEY,
            "left_anti",
        )
    pending = _get_pending_fetches(
        articles,
        _select_resend_metadata(
            records.read().join(target_fetches, "page_url", "left_semi")
        ),
    )

    run = records.last_run + 1
    results = run_page_inference(
        pending, model, f"{output_dir}/runs/{run}", max_attempts, spec
    )
    outcomes = results.selectExpr(
        *_FETCH_KEY, f"{run} AS run", "reply_id AS new_reply_id", "error AS new_error"
    )
    log.put(f"run-{run}", outcomes)
    _store_run(records, run, results, articles.columns, spec)

    latest_outcomes = latest_per_key(log.read(), ["page_url"], ["run"]).selectExpr(
        "page_url",
        "if(new_error IS NULL, 'replaced', 'failed') AS outcome",
        "new_reply_id",
        "new_error",
    )
    return (
        records.read()
        .join(latest_outcomes, "page_url", "left")
        .fillna({"outcome": "not_sent"})
    )


def limit_pages(articles: DataFrame, max_pages: int) -> DataFrame:
    """Return all fetches of the first `max_pages` pages by URL, for a trial run.

    A later full run into the same output directory reuses the trial's results.
    """
    selected_urls = (
        articles.select("page_url").distinct().orderBy("page_url").limit(max_pages)
    )
    return semi_join(articles, selected_urls, ["page_url"])


def run_page_inference(
    pages: DataFrame,
    model: Model | None,
    run_dir: str,
    max_attempts: int = 1,
    spec: RecordSpec = CASE_RECORD,
) -> DataFrame:
    """Run the extraction prompt on pages with an `article_id` and add the outcome columns. See `run_inference`."""
    prompt_spec = PromptSpec("page_url", spec.system_prompt, extraction_prompt())
    return run_inference(pages, prompt_spec, model, run_dir, max_attempts)


def get_pending_pages(
    articles: DataFrame, records: RunResults, refresh_changed: bool = False
) -> DataFrame:
    """Return the pages to send to the model. Stored pages keep their `article_id`, and new pages get the next IDs."""
    initial_metadata = {"runs_sent": F.lit(0), "reread": F.lit(False)}
    if not records.last_run:
        return (
            get_latest_fetches(articles)
            .join(assign_article_ids(articles), "page_url")
            .withColumns(initial_metadata)
        )

    stored = records.read()
    to_resend = records.unfinished()
    if refresh_changed:
        to_resend = to_resend.unionByName(
            _find_stale_records(stored.filter(F.col("error").isNull()), articles)
        )
    new_pages = assign_article_ids(
        articles.select("page_url").distinct().join(stored, "page_url", "left_anti"),
        stored.count(),
    )
    return _get_pending_fetches(
        articles,
        new_pages.withColumns(initial_metadata).unionByName(
            _select_resend_metadata(to_resend)
        ),
    )


def _open_records(articles: DataFrame, output_dir: str, spec: RecordSpec) -> RunResults:
    """Open the records table, validating the article schema and fields against the job and any stored records."""
    require_columns(articles, SCHEMAS["enforcement_articles"], "articles")
    fields = set(map(str.lower, spec.names))
    if conflicts := _RESERVED_COLUMNS & {*articles.columns, *fields} | fields & set(
        _FETCH_KEY
    ):
        raise SchemaError(
            f"articles or fields use names that the job needs: {', '.join(sorted(conflicts))}"
        )
    records = RunResults(articles.sparkSession, f"{output_dir}/records", "page_url")
    if records.last_run and ({*records.read().columns} ^ {*spec.names}) - {
        *_RESERVED_COLUMNS,
        *articles.columns,
    }:
        raise SchemaError(
            f"{output_dir} holds records with other fields; choose another folder"
        )
    return records


def _select_resend_metadata(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "page_url", "article_id", "runs_sent", "error IS NULL AS reread"
    )


def _get_pending_fetches(articles: DataFrame, pending: DataFrame) -> DataFrame:
    """Return the latest fetch of each pending page.

    `pending` is stored first so Spark knows its size. If it is small, the text of other pages is not shuffled.
    """
    return get_latest_fetches(
        lookup_join(articles, store(pending, "due"), ["page_url"], "inner")
    )


def _find_stale_records(records: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the records whose title or content differs from their page's latest fetch."""
    digest = F.sha2(F.to_json(F.struct("title", "content")), 256).alias("digest")
    latest_digests = get_latest_fetches(articles.select(*_FETCH_KEY, digest))
    return (
        records.select("*", digest)
        .join(latest_digests, ["page_url", "digest"], "left_anti")
        .drop("digest")
    )


def _store_run(
    records: RunResults,
    run: int,
    results: DataFrame,
    source_columns: list[str],
    spec: RecordSpec,
) -> None:
    updates = with_records(results).select(
        *[name for name in source_columns if name not in spec.names],
        "article_id",
        *spec.cleaned(spec.names, source_columns),
        "reply",
        "error",
        "reply_id",
        (F.col("runs_sent") + (F.col("attempts") > 0).cast("int")).alias("runs_sent"),
    )
    # Choose the write mode from the stored requests, since a resumed run may have started with different options.
    has_reextractions = records.last_run and not results.filter("reread").isEmpty()
    (records.refresh if has_reextractions else records.upsert)(updates, run)
