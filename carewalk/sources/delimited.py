"""Parse delimited text files whose header and column order vary per file.

Spark's CSV reader applies one column order to a whole directory and does not report why a line was rejected.
Instead, files are read as plain text and each line is parsed against the header of its source file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewalk.functions.evaluation import evaluate_once
from carewalk.operators.joins import lookup_join
from carewalk.operators.parallelism import spread
from carewalk.sources.folders import unescape_path, with_empty_files
from carewalk.sources.scratch import materialize

_QUOTED_TEXT = r'(?:[^"]++|"")*+'


@dataclass(frozen=True)
class DelimitedFormat:
    """Parsing options for a file format. `columns` maps each required header name to its output column.

    The encoding must represent a line feed as a single byte, as the ISO-8859 family and UTF-8 do.
    """

    columns: Mapping[str, str]
    separator: str = "\t"
    encoding: str = "UTF-8"
    null_tokens: Sequence[str] = ("",)


def read_folder_lines(spark: SparkSession, input_dir: str, encoding: str) -> DataFrame:
    """Read a directory into `file_name`, `position` and `line` rows. Large files are split across tasks."""
    raw_df = spark.read.text(input_dir, lineSep="\n")
    lines = raw_df.select(
        unescape_path(F.col("_metadata.file_name")).alias("file_name"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "position"
        ),
        F.regexp_replace(
            F.decode(F.col("value").cast("binary"), encoding), r"\r\z", ""
        ).alias("line"),
    )
    # Materialize to keep positions stable: two branches of the plan use them to identify the header line.
    return with_empty_files(
        materialize(lines), raw_df, lambda path: F.substring_index(path, "/", -1)
    )


def explode_file_lines(files: DataFrame, encoding: str) -> DataFrame:
    """Explode a DataFrame of `file_name` and `body` into `file_name`, `position` and `line` rows."""
    lines = F.split(
        F.regexp_replace(F.decode("body", encoding), r"(?:\r?\n|\r)\z", ""), r"\r?\n"
    )
    exploded_df = files.select(
        "file_name", F.posexplode(lines).alias("position", "line")
    )
    # A single task reads each body, so repartition to parse the lines of large files in parallel.
    return spread(exploded_df, ["file_name", "position"])


def parse_lines(lines: DataFrame, file_format: DelimitedFormat) -> DataFrame:
    """Parse each data line into `file_name`, `line`, a rejection `reason` (if any) and the string columns.

    If a file is missing a required column, all its lines are rejected, including the header. Lines with more
    fields than the header are rejected, shorter lines are padded with nulls, and empty lines are skipped.
    """
    is_non_empty = F.col("line") != ""
    header_position = F.col("header_position")
    should_emit = (F.col("position") > header_position) | F.col(
        "file_problem"
    ).isNotNull()
    fields = _split_fields(F.col("line"), file_format.separator)
    joined_df = (
        lookup_join(lines, _parse_headers(lines, file_format), ["file_name"], "inner")
        .filter((is_non_empty & should_emit) | header_position.isNull())
        .withColumn("fields", evaluate_once(fields))
    )
    field_count_error = F.when(
        F.size("fields") > F.col("width"), "more fields than the header"
    )
    return joined_df.select(
        "file_name",
        "line",
        F.coalesce("file_problem", field_count_error).alias("reason"),
        *[
            _parse_value(
                F.get("fields", F.col("places")[index]), file_format.null_tokens
            ).alias(name)
            for index, name in enumerate(file_format.columns.values())
        ],
    )


def _parse_headers(lines: DataFrame, file_format: DelimitedFormat) -> DataFrame:
    """Return each file's header position, field count, required column indexes and any header error."""
    required_cols = F.lit(list(file_format.columns))
    missing_cols = F.array_except(required_cols, "names")
    header_error = F.when(
        F.size(missing_cols) > 0,
        F.concat(F.lit("header lacks "), F.array_join(missing_cols, ", ")),
    )
    header_names = F.transform(
        _split_fields(F.coalesce("header", F.lit("")), file_format.separator), _unquote
    )
    position = F.when(F.col("line") != "", F.col("position"))
    return (
        lines.groupBy("file_name")
        .agg(
            F.min(position).alias("header_position"),
            F.min_by("line", position).alias("header"),
        )
        .withColumn("names", evaluate_once(header_names))
        .select(
            "file_name",
            "header_position",
            F.size("names").alias("width"),
            F.transform(
                required_cols,
                lambda name: F.array_position("names", name).cast("int") - 1,
            ).alias("places"),
            header_error.alias("file_problem"),
        )
    )


def _split_fields(line: Column, separator: str) -> Column:
    """Split a line into raw fields, ignoring separators inside a field's leading quoted section."""
    escaped_sep = re.escape(separator)
    field_pattern = rf'{escaped_sep}((?:"{_QUOTED_TEXT}"?)?[^{escaped_sep}]*+)'
    return F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern), 1
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def _parse_value(field: Column, null_tokens: Sequence[str]) -> Column:
    text = _unquote(field)
    return F.when(~text.isin(*null_tokens), text)
