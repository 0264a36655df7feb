"""Use a language model to recommend the highest-return data projects for each organisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.catalogs.fields import ORG_FILE_KEY, UPLOAD_ORDER, get_latest_versions
from carewalk.functions.evaluation import evaluate_once
from carewalk.functions.json_values import as_text, as_text_list, json_type
from carewalk.functions.text import placeholders, render
from carewalk.inference.calls import PromptSpec, run_inference, with_records
from carewalk.inference.model import Model
from carewalk.inference.results import RunResults
from carewalk.operators.joins import semi_join
from carewalk.operators.parallelism import spread
from carewalk.sources.dictionaries import is_dictionary
from carewalk.sources.scratch import store

PROFILE_TEMPLATE = "- Company Type: {company_type}\n- Core Business: {core_business}\n- Key Objectives: {objective}"

PROMPT_TEMPLATE = """\
We are looking for the data projects that would give our organisation the highest return. This is who we are:

{profile}

The XML catalogs below describe, first, the public data on offer and then the data that we hold ourselves.

{catalogs}

Propose 1-2 projects that combine the two. For each project, cover:

- Overview: what it does, the return to expect, how to measure success and what the public data adds.
- Data requirements: the public and own datasets it needs, the fields that join them and the gaps they close.
- Implementation: the flow from ingestion through analysis to delivery as a Mermaid diagram, and risks to data quality.
- Planning: a timeline with milestones and deliverables, and what it takes to bring in the public data.
"""

PROJECT_SECTIONS = [
    "title",
    "overview",
    "data_requirements",
    "implementation",
    "planning",
]

SYSTEM_PROMPT = (
    "You advise health-care organisations on data projects. A program stores your answer, so reply with a "
    'single JSON object whose key "projects" lists the projects. Each project is an object with the text '
    f'keys {", ".join(PROJECT_SECTIONS)}, and "datasets", the list of the catalog datasets that it uses. '
    "Name only datasets and fields that the catalogs contain."
)

# A Spark row cannot exceed 2 GB, and a single row holds both the files and the prompt built from them.
MAX_PROMPT_BYTES = 1_000_000_000
_BYTES_PER_FILE = 64


def build_prompts(
    profiles: DataFrame,
    org_catalogs: DataFrame,
    shared_catalogs: DataFrame,
    template: str = PROMPT_TEMPLATE,
    max_bytes: int = MAX_PROMPT_BYTES,
) -> DataFrame:
    """Build one `prompt` per profile from the public catalogs and the organisation's own (or the standard) catalogs.

    `template` must contain `{profile}` and `{catalogs}`, and may reference any column of `profiles`. Catalogs are
    never truncated. Their size is checked before they are aggregated, and if it exceeds `max_bytes`, that
    organisation's row gets a `reason` instead of a prompt and attachments. Other rows are unaffected.
    """
    if missing := {"profile", "catalogs"} - placeholders(template):
        raise ValueError(
            f"The template lacks the placeholders: {', '.join(sorted(missing))}"
        )
    sizes_by_kind = {
        row.catalog_kind: row
        for row in _sum_sizes_by_owner(
            _with_file_sizes(shared_catalogs), "catalog_kind"
        ).collect()
    }

    def build_shared_catalog(kind: str) -> Column:
        _, size, chars = sizes_by_kind.get(kind, (kind, 0, 0))
        files = shared_catalogs.filter(
            (F.col("catalog_kind") == kind) & F.lit(size <= max_bytes)
        ).agg(_sorted_files())
        return F.struct(
            F.lit(size).alias("bytes"),
            F.lit(chars).alias("chars"),
            files.scalar().alias("files"),
        )

    public = F.col("public")
    own_or_standard = F.col("second")
    size = public["bytes"] + own_or_standard["bytes"]
    within_limit = size <= max_bytes
    template_values = {
        "profile": F.col("profile_text"),
        "catalogs": F.array_join("files.body", ""),
    }
    return (
        spread(profiles, ["org_id"])
        .join(
            _collect_org_catalogs(
                semi_join(org_catalogs, profiles, ["org_id"]), max_bytes
            ),
            "org_id",
            "left",
        )
        .withColumns(
            {
                "public": build_shared_catalog("public"),
                "second": F.coalesce("own", build_shared_catalog("standard")),
            }
        )
        .withColumns(
            {"files": F.when(within_limit, F.concat("public.files", "second.files"))}
        )
        .withColumn("profile_text", render(PROFILE_TEMPLATE))
        .select(
            "org_id",
            "profile_text",
            F.col("own").isNotNull().alias("own_catalog"),
            F.col("files.file_name").alias("attachments"),
            (public["chars"] + own_or_standard["chars"]).alias("attached_chars"),
            F.when(within_limit, render(template, template_values)).alias("prompt"),
            F.when(
                ~within_limit,
                render(
                    "catalogs of {size} bytes do not fit one prompt", {"size": size}
                ),
            ).alias("reason"),
        )
    )


def generate_ideas(
    prompts: DataFrame, model: Model | None, output_dir: str, max_attempts: int = 2
) -> DataFrame:
    """Send each organisation's prompt and upsert one row per recommended project into `output_dir/projects`.

    An organisation with no projects gets a single row with an `error`. Rerunning with the same `output_dir`
    processes only failed and new organisations. If `model` is None, the prompts are recorded as unanswered.
    """
    projects = RunResults(prompts.sparkSession, f"{output_dir}/projects", "org_id")
    pending = prompts.select("org_id", "prompt")
    run_number = projects.last_run + 1
    if projects.last_run:
        pending = pending.join(
            projects.read().filter(F.col("error").isNull()), "org_id", "left_anti"
        )
    prompt_spec = PromptSpec("org_id", SYSTEM_PROMPT, F.col("prompt"))
    replies = run_inference(
        pending.filter("prompt IS NOT NULL"),
        prompt_spec,
        model,
        f"{output_dir}/runs/{run_number}",
        max_attempts,
    )
    skipped = pending.filter("prompt IS NULL").selectExpr(
        "org_id", "'no_prompt' AS error"
    )
    projects.upsert(
        _explode_projects(replies).unionByName(skipped, allowMissingColumns=True),
        run_number,
    )
    return projects.read()


def _explode_projects(replies: DataFrame) -> DataFrame:
    def get_project_field(name: str) -> Column:
        return F.try_variant_get("project", f"$.{name}", "variant")

    items = F.try_variant_get("record", "$.projects", "array<variant>")
    projects = F.filter(items, lambda item: json_type(item) == "object")
    return (
        with_records(replies)
        .select(
            "org_id", "error", F.posexplode_outer(projects).alias("index", "project")
        )
        .select(
            "org_id",
            (F.col("index") + 1).alias("position"),
            *[
                as_text(get_project_field(name)).alias(name)
                for name in PROJECT_SECTIONS
            ],
            as_text_list(get_project_field("datasets")).alias("datasets"),
            F.coalesce("error", F.when(F.col("index").isNull(), "no_projects")).alias(
                "error"
            ),
        )
    )


def _sorted_files() -> Column:
    return F.sort_array(F.collect_list(F.struct("file_name", "body")))


def _with_file_sizes(files: DataFrame) -> DataFrame:
    """Replace `body` with the size columns `bytes` and `chars`."""
    size = (
        F.octet_length("body").cast("long")
        + F.octet_length("file_name")
        + _BYTES_PER_FILE
    )
    return files.withColumns({"bytes": size, "chars": F.length("body")}).drop("body")


def _sum_sizes_by_owner(files: DataFrame, owner_col: str) -> DataFrame:
    return files.groupBy(owner_col).agg(
        F.sum("bytes").alias("bytes"), F.sum("chars").alias("chars")
    )


def _collect_org_catalogs(uploads: DataFrame, max_bytes: int) -> DataFrame:
    """Aggregate each organisation's latest valid files into an `own` struct.

    The struct holds their total size and, if it is within `max_bytes`, the `files`. Versions are selected by id.
    """
    is_valid = evaluate_once(is_dictionary("body")).alias("valid")
    file_metadata = _with_file_sizes(
        uploads.select(*ORG_FILE_KEY, *UPLOAD_ORDER, "body", is_valid)
    )
    latest_versions = store(
        get_latest_versions(file_metadata.filter("valid")), "versions"
    )
    sizes = _sum_sizes_by_owner(latest_versions, "org_id")
    versions_within_limit = semi_join(
        latest_versions, sizes.filter(F.col("bytes") <= max_bytes), ["org_id"]
    )
    files = (
        semi_join(uploads, versions_within_limit, ["file_id"])
        .groupBy("org_id")
        .agg(_sorted_files().alias("files"))
    )
    return sizes.join(files, "org_id", "left").select(
        "org_id", F.struct("bytes", "chars", "files").alias("own")
    )
