"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
import tracemalloc
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from carewalk.sources.folders import Folder
from carewalk.sources.inputs import SCHEMAS, resolve_table_location, schema_ddl

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_records(folder: str, table: str) -> list[dict]:
    """Read an entire input table into a list of dicts."""
    return pq.read_table(resolve_table_location(folder, table)).to_pylist()


def make_input(
    spark: SparkSession, table: str, rows: Iterable[dict], **defaults
) -> DataFrame:
    """Build an input DataFrame from partial rows, filling missing columns from `defaults` or with null."""
    filled_rows = [
        [{**defaults, **row}.get(name) for name in SCHEMAS[table]] for row in rows
    ]
    return spark.createDataFrame(filled_rows, schema_ddl(table))


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def query_duckdb(query: str, folder: str) -> list[tuple]:
    """Run a DuckDB query against the input tables in `folder` and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{resolve_table_location(folder, table)}')"
            )
        return connection.sql(query).fetchall()


def assert_matches_sql(actual_df: DataFrame, query: str, folder: str) -> int:
    """Assert that the schema and rows match the DuckDB query result on `folder`. Return the row count."""
    duckdb_schema = query_duckdb(f"DESCRIBE {query}", folder)
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    expected = query_duckdb(query, folder)
    assert_rows_equal(actual_df, expected)
    return len(expected)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan printed by `explain`. After an action, this is the final adaptive plan."""
    with redirect_stdout(StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue()


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Call `func` and return its result and the peak memory used by its Python objects, in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@contextmanager
def changed_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run `check` on the `name` parameter of each selected test that uses the requesting fixture.

    Checks run concurrently because a single small job leaves most cores idle.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Allow `after` commits to `table`, then raise `Stop` between the next data write and its commit."""
    original_create_text = Folder.create_text
    commit_counter = count()

    def create_text_or_raise(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}") and next(commit_counter) >= after:
            raise Stop
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_raise):
        yield


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        (index, round(value, 6))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
