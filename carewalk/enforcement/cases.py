"""Deduplicate records into cases and fuzzy-match subject names to providers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.enforcement.fields import AMOUNT, get_field_names, subjects
from carewalk.functions.numbers import sum_or_zero
from carewalk.functions.text import folded, without_accents
from carewalk.operators.joins import lookup_join
from carewalk.operators.spelling import edit_distance_join
from carewalk.sources.scratch import materialize
from carewalk.sources.table import publish

CASE_FIELDS = [
    "subject_name",
    "location_city",
    "resolution_date",
    "case_status",
    *get_field_names(AMOUNT),
]


def build_ledger(records: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate pages into one row per case, so amounts and victims are not double-counted.

    Pages with the same subjects and city form one case, identified by the minimum URL. A page missing either is a
    separate case. Each case takes the maximum of each amount and the latest non-empty status across its pages.
    Writes each page's `case_url` to `output_dir/pages`, then writes and returns `output_dir/cases`.
    """
    has_match_keys = (F.size("subjects") > 0) & F.col("city").isNotNull()
    case_key = F.to_json(
        F.struct(
            "subjects",
            "city",
            F.when(~has_match_keys, F.col("page_url")).alias("page_url"),
        )
    )
    pages = materialize(
        records.withColumn("subjects", F.sort_array(subjects()))
        .withColumn("city", F.nullif(folded("location_city"), F.lit("")))
        .withColumn("case", F.unhex(F.sha2(case_key, 256)))
        .drop("subject_name", "location_city")
    )
    dated_status = F.when(
        F.col("case_status") != "",
        F.struct("resolution_date", "page_url", "case_status"),
    )
    case_url = F.min("page_url").alias("case_url")
    cases = pages.groupBy("case").agg(
        case_url,
        *[F.first(name).alias(name) for name in ("subjects", "city")],
        F.count("*").alias("n_pages"),
        F.min("resolution_date").alias("first_date"),
        F.max("resolution_date").alias("last_date"),
        F.max(dated_status)["case_status"].alias("case_status"),
        *[F.max(name).alias(name) for name in get_field_names(AMOUNT)],
    )
    case_pages = lookup_join(pages, pages.groupBy("case").agg(case_url), ["case"])
    publish(case_pages.select("page_url", "case_url"), f"{output_dir}/pages")
    return publish(cases.drop("case"), f"{output_dir}/cases")


def screen_providers(providers: DataFrame, records: DataFrame) -> DataFrame:
    """Return facility-subject pairs whose normalized names are within edit distance 1, with details of both."""
    facilities = materialize(
        providers.groupBy("facility_name")
        .agg(
            F.count("*").alias("n_providers"),
            sum_or_zero("tot_mdcr_pymt_amt").cast("double").alias("total_paid"),
        )
        .withColumn("plain_name", _normalize_name(F.col("facility_name")))
        .filter("plain_name != ''")
    )
    subject_names = F.array_distinct(
        F.transform(F.split("subject_name", ";"), _normalize_name)
    )
    subject_stats = materialize(
        records.withColumn("subject", F.explode(F.array_remove(subject_names, "")))
        .groupBy("subject")
        .agg(
            F.count("*").alias("n_articles"),
            F.max(F.struct("resolution_date", "page_url")).alias("latest"),
        )
    )
    matches = edit_distance_join(
        facilities.select("plain_name").distinct(), subject_stats.select("subject")
    )
    enriched = lookup_join(
        lookup_join(matches, facilities, ["plain_name"], "inner"),
        subject_stats,
        ["subject"],
        "inner",
    )
    detail_cols = [
        "n_providers",
        "total_paid",
        "n_articles",
        "latest.page_url",
        "latest.resolution_date",
    ]
    return enriched.select("facility_name", "subject", "distance", *detail_cols)


def _normalize_name(name: Column) -> Column:
    """Lowercase the name, strip accents and remove all characters except a-z and 0-9."""
    return F.regexp_replace(without_accents(F.lower(name)), "[^a-z0-9]", "")
