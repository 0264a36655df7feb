"""Fuzzy name matching within an edit distance of 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.operators.joins import lookup_join

_WILDCARD = "?"


def fuzzy_match_names(
    names: DataFrame,
    candidates: DataFrame,
    group_by: Sequence[str],
    name_col: str,
    match_key: Column,
) -> DataFrame:
    """Return each distinct name's best `match` in its group and the edit `distance` (0 or 1), or nulls if unmatched.

    Both inputs must contain `group_by` and `name_col`. `match_key` derives the string to compare, which must not
    contain a question mark. Ties resolve to the smallest candidate.

    Each candidate is indexed by its exact text and by every single-character wildcard pattern. Each name probes
    the index with the patterns within one edit of it. Only the best candidate is kept per pattern, so the cost
    scales with the number of characters rather than the number of pairs.
    """
    text = F.col("_text")
    index_keys = F.concat(
        F.array(text), _generate_edits(text, removed=1, inserted=_WILDCARD)
    )
    index = (
        candidates.withColumn("_text", match_key)
        .withColumn("_pattern", F.explode(index_keys))
        .groupBy(*group_by, "_pattern")
        .agg(F.min(name_col).alias("match"))
    )
    probe_keys = F.concat(
        index_keys,
        _generate_edits(text, removed=1, inserted=""),
        _generate_edits(text, removed=0, inserted=_WILDCARD),
    )
    probes = names.withColumn("_text", match_key).withColumn(
        "_pattern", F.explode(probe_keys)
    )
    scored_match = F.struct(
        (F.col("_pattern") != text).cast("int").alias("distance"), "match"
    )
    return (
        lookup_join(probes, index, [*group_by, "_pattern"])
        .groupBy(*group_by, name_col)
        .agg(F.min(F.when(F.col("match").isNotNull(), scored_match)).alias("_best"))
        .select(*group_by, name_col, "_best.match", "_best.distance")
    )


def edit_distance_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-column DataFrames of distinct strings on an edit `distance` of at most 1.

    Uses symmetric deletion: matching strings become equal after deleting at most one character from each, so the
    hashes of these deletion variants serve as join keys. The number of strings per key is bounded by the number
    of ways to reinsert one character.
    """

    def hash_variants(df: DataFrame, hash_col: str) -> DataFrame:
        text = F.col(df.columns[0])
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        variant_hashes = F.transform(
            positions, lambda pos: F.xxhash64(F.overlay(text, F.lit(""), pos, 1))
        )
        return df.select(
            F.xxhash64(text).alias(hash_col),
            F.explode(F.array_distinct(variant_hashes)).alias("_form"),
        )

    pairs = (
        hash_variants(left, "_left")
        .join(hash_variants(right, "_right"), "_form")
        .drop("_form")
        .distinct()
    )
    for df, hash_col in ((left, "_left"), (right, "_right")):
        pairs = lookup_join(
            pairs,
            df.withColumn(hash_col, F.xxhash64(df.columns[0])),
            [hash_col],
            "inner",
        ).drop(hash_col)
    return pairs.withColumn("distance", F.levenshtein(*pairs.columns, 1)).filter(
        "distance >= 0"
    )


def _generate_edits(text: Column, removed: int, inserted: str) -> Column:
    """Return one variant of `text` per valid position, with `removed` characters replaced by `inserted`."""
    return F.transform(
        F.array_repeat(text, F.length(text) + 1 - removed),
        lambda value, index: F.overlay(value, F.lit(inserted), index + 1, removed),
    )
