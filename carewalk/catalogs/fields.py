"""Load data dictionary fields and track changes between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.operators.joins import drop_nulls
from carewalk.operators.ordering import latest_per_key, with_running_totals
from carewalk.sources.dictionaries import (
    flatten_fields,
    parse_dictionaries,
    valid_dictionaries,
)
from carewalk.sources.scratch import materialize
from carewalk.sources.table import publish

ORG_FILE_KEY = ["org_id", "file_name"]
UPLOAD_ORDER = ["uploaded_at", "file_id"]


def load_fields(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the fields of valid files to `output_dir/fields` and invalid files to `output_dir/quarantine`.

    All columns of `files` other than `body` pass through to both tables. Returns the fields table.
    """
    invalid_body = F.when(F.col("reason").isNotNull(), F.col("body"))
    parsed = materialize(parse_dictionaries(files).withColumn("body", invalid_body))
    publish(
        parsed.filter("reason IS NOT NULL").select(*files.columns, "reason"),
        f"{output_dir}/quarantine",
    )
    return publish(
        flatten_fields(parsed.filter("reason IS NULL").drop("body", "reason")),
        f"{output_dir}/fields",
    )


def get_latest_versions(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each organisation and file name."""
    return latest_per_key(uploads, ORG_FILE_KEY, UPLOAD_ORDER)


def diff_versions(org_catalogs: DataFrame) -> DataFrame:
    """Return added fields, removed fields and description changes between consecutive valid uploads of a file."""
    uploads = materialize(
        valid_dictionaries(org_catalogs).select(
            *ORG_FILE_KEY, *UPLOAD_ORDER, "categories"
        )
    )
    versions = with_running_totals(
        uploads.drop("categories"), ORG_FILE_KEY, UPLOAD_ORDER
    )
    pair_key = [*ORG_FILE_KEY, "file_id", "previous_file_id"]
    paired_versions = (
        drop_nulls(
            versions.withColumn("previous_file_id", F.col("previous.file_id")),
            ["previous_file_id"],
        )
        .select(
            *pair_key, F.explode(F.array("file_id", "previous_file_id")).alias("side")
        )
        .join(uploads.select(F.col("file_id").alias("side"), "categories"), "side")
    )
    is_new = F.col("side") == F.col("file_id")
    occurrence = F.struct("category_pos", "field_pos", "description")
    compared = (
        drop_nulls(flatten_fields(paired_versions), ["field"])
        .groupBy(*pair_key, F.lower("field").alias("field"))
        .agg(
            F.min(F.when(~is_new, occurrence)).alias("old"),
            F.min(F.when(is_new, occurrence)).alias("new"),
        )
    )
    old = F.col("old.description")
    new = F.col("new.description")
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~old.eqNullSafe(new), "redescribed")
    )
    changes = compared.select(
        *pair_key,
        "field",
        change_type.alias("change"),
        old.alias("old_description"),
        new.alias("new_description"),
    )
    return drop_nulls(changes, ["change"])
