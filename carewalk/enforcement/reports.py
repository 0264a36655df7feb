"""Reports on error-free records from either the extraction job or a reply log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.enforcement.fields import subjects
from carewalk.functions.dates import longest_term_months
from carewalk.functions.numbers import sum_or_zero
from carewalk.functions.text import distinct_terms, folded
from carewalk.operators.graphs import connected_components
from carewalk.operators.joins import lookup_join, drop_nulls
from carewalk.operators.ordering import latest_snapshot, with_running_totals
from carewalk.plans.study import UNKNOWN_STATE
from carewalk.sources.scratch import materialize

_PAGE_NODE, _SUBJECT_NODE = "page ", "subject "


def totals_by_state(records: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Aggregate actions, amounts and victims by state and year, with median days from violation end to resolution."""
    state_lookup = (
        state_codes.withColumn(
            "spelling", F.explode(F.array(F.lower("state_code"), F.lower("state_name")))
        )
        .groupBy("spelling")
        .agg(F.min("state_name").alias("state_name"))
    )
    keyed_records = records.withColumn(
        "spelling", folded(F.substring_index("location_state", ";", 1))
    )
    days_to_resolution = F.datediff("resolution_date", "violation_end_date")
    return (
        lookup_join(keyed_records, state_lookup, ["spelling"])
        .groupBy(
            F.coalesce("state_name", F.lit(UNKNOWN_STATE)).alias("state"),
            F.year("resolution_date").alias("resolution_year"),
        )
        .agg(
            F.count("*").alias("n_articles"),
            sum_or_zero("settlement_amount").alias("settlement_total"),
            sum_or_zero("restitution_amount").alias("restitution_total"),
            sum_or_zero("victims_affected").alias("victims_total"),
            # The exact median keeps one counter per distinct value, so the date range bounds its memory use.
            F.median(F.when(days_to_resolution >= 0, days_to_resolution)).alias(
                "median_days"
            ),
        )
    )


def violations_by_program(records: DataFrame) -> DataFrame:
    """Compute the page count, total amount and lift for each (violation, program) pair."""
    pages = records.select(
        distinct_terms("violation_types").alias("violations"),
        distinct_terms("affected_programs").alias("programs"),
        _total_amount().alias("amount"),
    ).filter("size(violations) > 0 AND size(programs) > 0")
    # Null acts as a wildcard, so one aggregation yields the pair counts, both marginals and the grand total.
    wildcard = F.lit(None).cast("string")
    counts = materialize(
        pages.withColumn("violation", F.explode(F.array_append("violations", wildcard)))
        .withColumn("program", F.explode(F.array_append("programs", wildcard)))
        .groupBy("violation", "program")
        .agg(F.count("*").alias("n_articles"), F.sum("amount").alias("total_amount"))
    )
    pairs = counts
    for dim, other_dim in (("violation", "program"), ("program", "violation")):
        marginals = counts.filter(F.col(other_dim).isNull()).select(
            dim, F.col("n_articles").alias(f"with_{dim}")
        )
        pairs = lookup_join(pairs, marginals, [dim], "inner")
    total_pages = counts.agg(F.max("n_articles")).scalar()
    lift = (
        F.col("n_articles")
        / F.col("with_violation")
        * total_pages
        / F.col("with_program")
    )
    return pairs.select(*counts.columns, lift.alias("lift"))


def sentence_months(records: DataFrame) -> DataFrame:
    """Return the records that have a prison or probation term, with the longest term of each type in months."""
    return records.filter("prison_term != '' OR probation_term != ''").select(
        "page_url",
        "prison_term",
        "probation_term",
        longest_term_months(F.col("prison_term")).alias("prison_months"),
        longest_term_months(F.col("probation_term")).alias("probation_months"),
    )


def case_timelines(records: DataFrame) -> DataFrame:
    """Build a timeline for each subject named in multiple dated pages.

    Each page is a numbered step, with the previous step's status and the days since that step.
    """
    mentions = drop_nulls(records, ["resolution_date"]).select(
        F.explode(subjects()).alias("subject"),
        "page_url",
        "resolution_date",
        "case_status",
    )
    steps = with_running_totals(
        mentions, ["subject"], ["resolution_date", "page_url"], carry=["case_status"]
    )
    return steps.filter(F.col("group_total") > 1).select(
        "subject",
        "page_url",
        F.col("running_total").cast("int").alias("step"),
        "resolution_date",
        "case_status",
        F.col("previous.case_status").alias("previous_status"),
        F.datediff("resolution_date", "previous.resolution_date").alias(
            "days_since_previous"
        ),
    )


def match_sponsors(records: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Match subjects to parent organizations by parent or marketing name, and return exposure and member counts."""
    parent_col = "parent_organization"
    snapshot = drop_nulls(latest_snapshot(enrollment), [parent_col])
    sponsor_names = (
        snapshot.select(parent_col, "organization_marketing_name")
        .distinct()
        .select(
            parent_col,
            F.explode(
                distinct_terms(F.array(parent_col, "organization_marketing_name"))
            ).alias("subject"),
        )
        .distinct()
    )
    mentions = records.select(
        F.explode(subjects()).alias("subject"),
        "page_url",
        "resolution_date",
        _total_amount().alias("amount"),
    )
    # Pre-aggregate pages with the same sponsor names to avoid a page-by-parent join fan-out on common brands.
    name_set_totals = (
        lookup_join(
            mentions, sponsor_names.select("subject").distinct(), ["subject"], "inner"
        )
        .groupBy("page_url", "resolution_date", "amount")
        .agg(F.sort_array(F.collect_list("subject")).alias("named"))
        .groupBy("named")
        .agg(
            F.count("*").alias("pages"),
            F.sum("amount").alias("amount"),
            F.max("resolution_date").alias("last"),
        )
        .withColumn("subject", F.explode("named"))
    )
    exposure = (
        lookup_join(name_set_totals, sponsor_names, ["subject"], "inner")
        .dropDuplicates([parent_col, "named"])
        .groupBy(parent_col)
        .agg(
            F.sum("pages").alias("n_articles"),
            F.sum("amount").alias("total_amount"),
            F.max("last").alias("last_resolution_date"),
        )
    )
    return (
        snapshot.groupBy(parent_col)
        .agg(sum_or_zero("enrollment").alias("members"))
        .join(exposure, parent_col)
    )


def group_related_cases(records: DataFrame) -> DataFrame:
    """Assign each page to a connected component of pages linked directly or transitively by shared subjects."""
    # Use a bipartite page-subject graph so a common name adds one edge per page rather than one per pair of pages.
    page_node = F.concat(F.lit(_PAGE_NODE), "page_url")
    edges = records.withColumn("subject", F.explode_outer(subjects())).select(
        F.coalesce(F.concat(F.lit(_SUBJECT_NODE), "subject"), page_node).alias("src"),
        page_node.alias("dst"),
    )
    url = F.when(
        F.col("node").startswith(_PAGE_NODE),
        F.substr("node", F.lit(len(_PAGE_NODE) + 1)),
    )
    nodes = connected_components(edges).select(url.alias("page_url"), "component")
    groups = nodes.groupBy("component").agg(
        F.min("page_url").alias("group_url"),
        F.count("page_url").alias("n_pages"),
        F.count_if(F.col("page_url").isNull()).alias("n_subjects"),
    )
    return lookup_join(drop_nulls(nodes, ["page_url"]), groups, ["component"]).drop(
        "component"
    )


def _total_amount() -> Column:
    return F.coalesce("settlement_amount", F.lit(0.0)) + F.coalesce(
        "restitution_amount", F.lit(0.0)
    )
