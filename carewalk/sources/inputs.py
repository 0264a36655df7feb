"""Input table schemas, readers and fail-fast schema validation."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Marks a source as a catalog table name rather than a path.
CATALOG_PREFIX = "table:"

SCHEMAS = {
    "plan_enrollment": {
        "contract_id": "string",
        "plan_id": "string",
        "state": "string",
        "county": "string",
        "plan_type": "string",
        "offers_part_d": "string",
        "parent_organization": "string",
        "organization_marketing_name": "string",
        "enrollment": "bigint",
        "snapshot_date": "date",
        "loaded_at": "timestamp_ntz",
    },
    "plan_landscape": {
        "contract_id": "string",
        "plan_id": "string",
        "state": "string",
        "county": "string",
        "part_d_drug_deductible": "double",
        "snapshot_date": "date",
    },
    "plan_crosswalk": {
        "previous_contract_id": "string",
        "previous_plan_id": "string",
        "current_contract_id": "string",
        "current_plan_id": "string",
        "status": "string",
        "from_year": "int",
    },
    "crosswalk_files": {"file_name": "string", "body": "binary"},
    "state_codes": {"state_code": "string", "state_name": "string"},
    "enforcement_articles": {
        "page_url": "string",
        "title": "string",
        "content": "string",
        "fetched_at": "timestamp_ntz",
    },
    "model_replies": {
        "reply_id": "bigint",
        "page_url": "string",
        "received_at": "timestamp_ntz",
        "reply": "string",
        "input_tokens": "bigint",
        "cached_tokens": "bigint",
        "output_tokens": "bigint",
    },
    "shared_catalogs": {
        "file_name": "string",
        "catalog_kind": "string",
        "body": "string",
    },
    "org_catalogs": {
        "file_id": "bigint",
        "org_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "body": "string",
    },
    "org_profiles": {
        "org_id": "bigint",
        "company_type": "string",
        "core_business": "string",
        "objective": "string",
    },
    "providers": {"npi": "string"},
}
SCHEMAS["fetch_replies"] = {**SCHEMAS["model_replies"], "fetched_at": "timestamp_ntz"}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def resolve_table_location(data_dir: str, table: str) -> str:
    """Return an input table's Parquet path, or its catalog reference if `data_dir` is `table:` or `table:DATABASE`."""
    if data_dir.startswith(CATALOG_PREFIX):
        return data_dir + table if data_dir == CATALOG_PREFIX else f"{data_dir}.{table}"
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table from `data_dir`."""
    return read_input(spark, resolve_table_location(data_dir, table), table)


def load_all(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple input tables from `data_dir`."""
    return [load(spark, data_dir, table) for table in tables]


def resolve_catalog_names(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, str]:
    """Map each input table to a catalog name, registering temporary views for path-based tables."""
    if data_dir.startswith(CATALOG_PREFIX):
        return {
            table: resolve_table_location(data_dir, table).removeprefix(CATALOG_PREFIX)
            for table in tables
        }
    view_names = {table: f"{table}_{uuid.uuid4().hex}" for table in tables}
    for table, view_name in view_names.items():
        load(spark, data_dir, table).createTempView(view_name)
    return view_names


def read_input(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a Parquet path or a `table:NAME` catalog table, and validate that the required columns exist."""
    name = source.removeprefix(CATALOG_PREFIX)
    df = spark.read.parquet(source) if name == source else spark.read.table(name)
    return require_columns(df, SCHEMAS[table], table)


def schema_ddl(table: str) -> str:
    """Return an input table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def require_columns(
    df: DataFrame, required_cols: Iterable[str], label: str
) -> DataFrame:
    """Return `df`, or raise a `SchemaError` listing all missing columns."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise SchemaError(f"{label} lacks the columns: {', '.join(missing_cols)}")
    return df


def require_types(df: DataFrame, schema: Mapping[str, str], label: str) -> DataFrame:
    """Return `df`, or raise a `SchemaError` listing all missing columns or type mismatches."""
    actual = dict(require_columns(df, schema, label).dtypes)
    mismatches = [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in schema.items()
        if actual[name] != dtype
    ]
    if mismatches:
        raise SchemaError(f"{label} has wrong types: {'; '.join(mismatches)}")
    return df


def rename_columns(
    df: DataFrame, column_mapping: Mapping[str, str], label: str
) -> DataFrame:
    """Rename columns, raising a `SchemaError` for missing columns that Spark would silently ignore."""
    return require_columns(df, column_mapping, label).withColumnsRenamed(
        dict(column_mapping)
    )
