"""Tests for schema validation, delimited file parsing, scratch paths and table storage."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carewalk.operators.ordering import latest_per_key
from carewalk.sources.delimited import (
    DelimitedFormat,
    explode_file_lines,
    read_folder_lines,
    parse_lines,
)
from carewalk.sources.folders import Folder
from carewalk.sources.inputs import (
    SchemaError,
    read_input,
    rename_columns,
    require_types,
)
from carewalk.sources.scratch import new_scratch_path
from carewalk.sources.table import Table, publish, read_table
from tests.support import assert_rows_equal

FORMAT = DelimitedFormat(
    {"ID": "id", "NAME": "name"}, encoding="ISO-8859-1", null_tokens=("", "NA")
)
TOO_MANY_FIELDS_ERROR = "more fields than the header"

# Synthetic test data with deliberately malformed lines.
FILES = {
    "a b+%.txt": (
        'ID\tNAME\n001\t"tab\there ""q"""\n\n002\n003\tx\t\nNA\t Côte\x85\nID\tNAME\n004\tin "side\n005\t"open\tend'
    ),
    "swapped.txt": '\r\n"NAME"\tEXTRA\tID\r\n"NA"\t\t007\r\ncarriage\rreturn\t\t""\r\n',
    "lacking.txt": "ID\tname\n1\tx\n",
    "blank.txt": "\r",
    "zero + 0%.txt": "",
}
EXPECTED_ROWS = [
    ("a b+%.txt", None, "001", 'tab\there "q"'),
    ("a b+%.txt", None, "002", None),
    ("a b+%.txt", TOO_MANY_FIELDS_ERROR, "003", "x"),
    ("a b+%.txt", None, None, " Côte\x85"),
    ("a b+%.txt", None, "ID", "NAME"),
    ("a b+%.txt", None, "004", 'in "side'),
    ("a b+%.txt", None, "005", "open\tend"),
    ("swapped.txt", None, "007", None),
    ("swapped.txt", None, None, "carriage\rreturn"),
    ("lacking.txt", "header lacks NAME", "ID", None),
    ("lacking.txt", "header lacks NAME", "1", None),
    ("blank.txt", "header lacks ID, NAME", None, None),
    ("zero + 0%.txt", "header lacks ID, NAME", None, None),
]


def test_files_in_table_are_parsed_with_per_file_headers(spark):
    encoded_files = [(name, text.encode("latin-1")) for name, text in FILES.items()]
    files_df = spark.createDataFrame(encoded_files, "file_name string, body binary")
    assert_rows_equal(
        parse_lines(explode_file_lines(files_df, FORMAT.encoding), FORMAT).drop("line"),
        EXPECTED_ROWS,
    )


@pytest.mark.parametrize("split_bytes", ["128m", "16"])
def test_folder_parsing_is_independent_of_split_size(
    spark, settings, tmp_path, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode("latin-1"))
    assert_rows_equal(
        parse_lines(
            read_folder_lines(spark, str(tmp_path), FORMAT.encoding), FORMAT
        ).drop("line"),
        EXPECTED_ROWS,
    )


def test_long_quoted_field_is_not_truncated(spark):
    body = 'ID\tNAME\n1\t"' + 'a""\t' * 200_000 + '"'
    files_df = spark.createDataFrame(
        [("long.txt", body.encode())], "file_name string, body binary"
    )
    assert (
        parse_lines(explode_file_lines(files_df, FORMAT.encoding), FORMAT).first()[
            "name"
        ]
        == 'a"\t' * 200_000
    )


def test_schema_errors_report_missing_and_mistyped_columns(spark):
    df = spark.createDataFrame([("TX",)], "state_code string")
    df.createOrReplaceTempView("codes_only")
    with pytest.raises(SchemaError, match="state_codes lacks the columns: state_name"):
        read_input(spark, "table:codes_only", "state_codes")
    with pytest.raises(SchemaError, match="lacks the columns: state"):
        rename_columns(df, {"state": "code"}, "rows")
    with pytest.raises(SchemaError, match="state_code is string, not int"):
        require_types(df, {"state_code": "int"}, "rows")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def fake_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "job"
    ).startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session({}), "job")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "key string, day int")


def test_failed_write_preserves_previous_table_version(spark, rows, output):
    first_version_df = publish(rows(("a", 1)), output)
    with pytest.raises(Exception, match="stopped midway"):
        publish(
            rows(("b", 2), ("c", 3)).filter(
                F.assert_true(F.col("day") < 3, "stopped midway").isNull()
            ),
            output,
        )
    assert_rows_equal(read_table(spark, output), [("a", 1)])

    publish(rows(("b", 2)), output)
    assert_rows_equal(read_table(spark, output), [("b", 2)])
    assert_rows_equal(first_version_df, [("a", 1)])
    assert len(Table(spark, output).obsolete_folders()) == 2


def test_stale_writer_cannot_commit(spark, rows, output):
    stale_table = Table(spark, output)
    publish(rows(("a", 1)), output)
    with pytest.raises(FileExistsError):
        stale_table.replace(rows(("b", 2)))
    assert_rows_equal(read_table(spark, output), [("a", 1)])


def test_reading_nonexistent_table_fails(spark, output):
    with pytest.raises(FileNotFoundError):
        read_table(spark, output)


def test_upsert_rewrites_only_affected_partitions(spark, rows, output):
    table = Table(spark, output, partition_by=F.col("day"))
    keep_latest = partial(latest_per_key, keys=["key"], order_by=["day"])
    table.upsert(rows(("a", 1), ("b", 2), ("c", None)), keep_latest, ["key"])
    unaffected_files = table.read(["2"]).inputFiles()

    assert table.upsert(rows(("a", 3), ("a", 3)), keep_latest, ["key"]) == ["1", "3"]
    assert_rows_equal(read_table(spark, output), [("a", 3), ("b", 2), ("c", None)])
    assert table.read(["2"]).inputFiles() == unaffected_files
    assert [Path(folder).name for folder in table.obsolete_folders()] == ["part=1"]


def test_append_distinct_is_idempotent_and_supports_compaction(spark, rows, output):
    table = Table(spark, output, partition_by=F.col("day"))
    table.append_distinct(rows(("a", 1), ("a", 1), (None, 1)))
    for _ in range(2):
        assert table.append_distinct(rows((None, 1), ("b", 1), ("b", 1), ("a", 2))) == [
            "1",
            "2",
        ]
    assert table.compact() == ["1"]
    assert_rows_equal(table.read(), [("a", 1), (None, 1), ("b", 1), ("a", 2)])
    assert len(table.read().inputFiles()) == 2


def test_repeated_appends_keep_file_count_and_existence_checks_bounded(
    spark, rows, output, monkeypatch
):
    monkeypatch.setattr("carewalk.sources.table._HINT_INTERVAL", 3)
    monkeypatch.setattr("carewalk.sources.table._MOST_FOLDERS", 2)
    for key in "abcde":
        Table(spark, output, partition_by=F.col("day")).append_distinct(rows((key, 1)))

    existence_checks, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: existence_checks.append(name)
        or original_has(folder, name),
    )
    stored_df = read_table(spark, output)
    assert_rows_equal(stored_df.select("key"), "abcde")
    assert len(stored_df.inputFiles()) <= 2 and len(existence_checks) <= 4
