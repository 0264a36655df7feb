"""Data dictionary reports that run on a directory of input tables.

Reports that write tables use a new scratch directory. To persist the tables, call the underlying job directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carewalk.catalogs import fields, ideas, matching
from carewalk.inference.hosted import get_configured_model
from carewalk.sources.inputs import load, load_all
from carewalk.sources.scratch import new_scratch_path
from carewalk.sources.table import publish


def dictionary_field_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid uploaded and shared dictionaries into one row per field."""
    uploaded = load(spark, data_dir, "org_catalogs").select(
        "file_id", "file_name", "body"
    )
    shared = load(spark, data_dir, "shared_catalogs").select("file_name", "body")
    return fields.load_fields(
        uploaded.unionByName(shared, allowMissingColumns=True),
        new_scratch_path(spark, "fields"),
    )


def dictionary_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List added fields, removed fields and description changes between consecutive dictionary versions."""
    return fields.diff_versions(load(spark, data_dir, "org_catalogs"))


def catalog_join_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate join keys between each organisation's datasets and the public datasets."""
    return matching.find_join_candidates(
        load(spark, data_dir, "org_catalogs"), load(spark, data_dir, "shared_catalogs")
    )


def catalog_relevance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three public datasets most relevant to each organisation's business and objectives."""
    return matching.rank_relevant_datasets(
        load(spark, data_dir, "org_profiles"), load(spark, data_dir, "shared_catalogs")
    )


def project_idea_prompts(
    spark: SparkSession, data_dir: str, template: str = ideas.PROMPT_TEMPLATE
) -> DataFrame:
    """Build a project idea prompt for each organisation from its profile and catalogs."""
    tables = load_all(
        spark, data_dir, "org_profiles", "org_catalogs", "shared_catalogs"
    )
    return publish(
        ideas.build_prompts(*tables, template), new_scratch_path(spark, "prompts")
    ).drop("reason")


def project_idea_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate project ideas with the configured hosted model. Without one, every prompt is stored as unanswered."""
    prompts = project_idea_prompts(spark, data_dir)
    return ideas.generate_ideas(
        prompts, get_configured_model(spark), new_scratch_path(spark, "ideas")
    )
