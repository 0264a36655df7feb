"""Detect near-duplicate documents using the exact Jaccard similarity of their word shingles.

Identical texts are deduplicated before comparison. `find_candidate_components` partitions the distinct texts, and
each component becomes an initial region for `metric_join`, which finds the edges of the similarity graph.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewalk.llm.islands import find_candidate_components, profile_texts, text_digest
from carewalk.llm.metric_join import metric_join
from carewalk.llm.shingles import Similarity
from carewalk.llm.texts import text_or_empty
from carewalk.operators.graphs import connected_components
from carewalk.operators.joins import lookup_join
from carewalk.sources.scratch import store

# Number of typical-length texts joined per task. Affects only how the work is partitioned, not the result.
REGION_SIZE = 1000


class SimilarTexts(NamedTuple):
    """Similar `pairs` (`text_id` < `other_text_id`, `similarity`) and `members`, mapping `doc_id` to `text_id`."""

    pairs: DataFrame
    members: DataFrame


def find_similar_texts(
    documents: DataFrame,
    rule: Similarity = Similarity(),
    region_size: int = REGION_SIZE,
) -> SimilarTexts:
    """Return all similar pairs of distinct texts and the row-to-text mapping. Null text is treated as empty."""
    profiles, members = _profile_documents(documents, rule)
    edges = metric_join(
        find_candidate_components(profiles),
        rule,
        every_pair=True,
        region_size=region_size,
    )
    pairs = edges.distinct().toDF("text_id", "other_text_id", "similarity")
    return SimilarTexts(pairs, members.select("doc_id", F.col("node").alias("text_id")))


def near_duplicate_groups(
    documents: DataFrame,
    rule: Similarity = Similarity(),
    region_size: int = REGION_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Null texts and texts with no words never match, even if identical. Rows with a null id can connect other rows but
    never label a component; if all ids in a group are null, so is `component_id`. Duplicate rows get identical
    results. Other columns are ignored, and empty input produces empty output.
    """
    members = _assign_groups(documents, rule, region_size)
    min_ids = members.groupBy("group").agg(F.min("doc_id").alias("first_id"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(
        F.col("doc_id")
    )
    return lookup_join(members, min_ids, ["group"], "inner").select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    rule: Similarity = Similarity(),
    region_size: int = REGION_SIZE,
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, preserving all columns regardless of their names.

    The row with the smallest `doc_id` is kept (nulls last), with ties broken by text digest, then the other columns.
    Rows with no words are deduplicated only on identical id and text.
    """
    members = _assign_groups(documents, rule, region_size).filter("n_shingles > 0")
    members = members.withColumn(
        "order", F.struct(F.isnull("doc_id"), "doc_id", "digest")
    )
    min_sort_keys = members.groupBy("group").agg(F.min("order").alias("first"))
    key_col, row_number_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("key", "position")
    )
    duplicates = lookup_join(members, min_sort_keys, ["group"], "inner").filter(
        F.col("order") != F.col("first")
    )

    tiebreak_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.struct(*tiebreak_cols).cast("string")
    )
    return (
        documents.withColumn(key_col, _row_key(text_digest(text_or_empty("text"))))
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .join(
            duplicates.select(_row_key(F.col("digest")).alias(key_col)).distinct(),
            key_col,
            "left_anti",
        )
        .drop(key_col, row_number_col)
    )


def _row_key(digest: Column) -> Column:
    return F.concat(digest, F.concat_ws("", "doc_id").cast("binary"))


def _profile_documents(
    documents: DataFrame, rule: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct text profiles, and each row's `doc_id` with its text's `digest`, `node` and `n_shingles`."""
    text = text_or_empty("text")
    profiles = profile_texts(documents.select(text.alias("text")), rule)
    doc_digests = documents.select("doc_id", text_digest(text).alias("digest"))
    return profiles, lookup_join(
        doc_digests,
        profiles.select("digest", "node", "n_shingles"),
        ["digest"],
        "inner",
    )


def _assign_groups(
    documents: DataFrame, rule: Similarity, region_size: int
) -> DataFrame:
    """Assign each row to a near-duplicate group and materialise its `doc_id`, `digest`, `n_shingles` and `group`."""
    profiles, members = _profile_documents(documents, rule)
    edges = metric_join(
        find_candidate_components(profiles),
        rule,
        every_pair=False,
        region_size=region_size,
    )
    components = connected_components(edges.select("src", "dst").distinct())
    grouped = lookup_join(members, components, ["node"]).withColumn(
        "group", F.coalesce("component", "node")
    )
    return store(grouped.select("doc_id", "digest", "n_shingles", "group"), "groups")
