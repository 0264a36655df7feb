"""Match public datasets to organisations by shared field names or profile keywords.

Both searches join on the field name or word, so pairs with nothing in common are never compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.catalogs.fields import ORG_FILE_KEY, UPLOAD_ORDER, get_latest_versions
from carewalk.functions.text import words
from carewalk.operators.joins import lookup_join
from carewalk.operators.ordering import top_per_group
from carewalk.sources.dictionaries import valid_dictionaries
from carewalk.sources.scratch import materialize

_MIN_WORD_LENGTH = 4


def find_join_candidates(
    org_catalogs: DataFrame, shared_catalogs: DataFrame
) -> DataFrame:
    """Return the shared field names and Jaccard `overlap` between current organisation files and public files."""
    field_names = F.array_distinct(
        F.array_compact(F.transform(_fields()["name"], lambda name: F.lower(name)))
    ).alias("names")
    org_fields = get_latest_versions(
        valid_dictionaries(org_catalogs).select(
            *ORG_FILE_KEY, *UPLOAD_ORDER, field_names
        )
    ).select(
        "org_id",
        "file_id",
        F.size("names").alias("n_own"),
        F.explode("names").alias("name"),
    )
    public_fields = (
        _public_dictionaries(shared_catalogs)
        .select("file_name", field_names)
        .selectExpr(
            "file_name AS public_file",
            "size(names) AS n_public",
            "explode(names) AS name",
        )
    )
    n_shared = F.count("*")
    return (
        lookup_join(org_fields, public_fields, ["name"], "inner")
        .groupBy("org_id", "file_id", "public_file", "n_own", "n_public")
        .agg(
            F.sort_array(F.collect_list("name")).alias("shared_fields"),
            n_shared.cast("int").alias("n_shared"),
            (n_shared / (F.col("n_own") + F.col("n_public") - n_shared)).alias(
                "overlap"
            ),
        )
        .drop("n_own", "n_public")
    )


def rank_relevant_datasets(
    profiles: DataFrame, shared_catalogs: DataFrame, count: int = 3
) -> DataFrame:
    """Return the top `count` public files per profile by word overlap, ignoring words found in most files."""
    files = materialize(
        _public_dictionaries(shared_catalogs).select(
            "file_name",
            _distinct_words(_fields()["name"], _fields()["description"]).alias("words"),
        )
    )
    file_words = files.select("file_name", F.explode("words").alias("word"))
    keywords = (
        file_words.groupBy("word")
        .count()
        .filter(F.col("count") * 2 <= files.agg(F.count("*")).scalar())
    )
    profile_words = profiles.select(
        "org_id", F.explode(_distinct_words("core_business", "objective")).alias("word")
    )
    matches = (
        lookup_join(
            profile_words,
            lookup_join(file_words, keywords, ["word"], "inner"),
            ["word"],
            "inner",
        )
        .groupBy("org_id", "file_name")
        .agg(
            F.count("*").cast("int").alias("score"),
            F.sort_array(F.collect_list("word")).alias("matched_words"),
        )
    )
    ranked = top_per_group(matches, ["org_id"], [F.desc("score"), "file_name"], count)
    return ranked.select("org_id", "position", "file_name", "score", "matched_words")


def _public_dictionaries(shared_catalogs: DataFrame) -> DataFrame:
    return valid_dictionaries(shared_catalogs.filter(F.col("catalog_kind") == "public"))


def _fields() -> Column:
    return F.flatten("categories.fields")


def _distinct_words(*texts: Column | str) -> Column:
    return F.array_distinct(words(F.concat_ws(" ", *texts), _MIN_WORD_LENGTH))
