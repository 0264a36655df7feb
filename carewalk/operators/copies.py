"""Represent duplicate rows as one row with a count to avoid row explosion in joins."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.operators.parallelism import spread
from carewalk.sources.table import Table


def deduplicate_with_counts(rows: DataFrame, count: str = "copies") -> DataFrame:
    """Deduplicate rows, storing the number of occurrences in the `count` column."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count))


def expand_copies(
    rows: DataFrame, count: str = "copies", chunk: int = 65_536
) -> DataFrame:
    """Repeat each row `count` times. Large counts are split into chunks and distributed across tasks."""
    remaining_counts = F.sequence(F.col(count), F.lit(1), F.lit(-chunk))
    chunks = spread(
        rows.filter(F.col(count) > 0).withColumn(count, F.explode(remaining_counts))
    )
    return chunks.withColumn(
        count, F.explode(F.sequence(F.lit(1), F.least(count, F.lit(chunk))))
    ).drop(count)


def publish_expanded_rows(
    rows: DataFrame, path: str, count: str = "copies", in_place: int = 64
) -> DataFrame:
    """Overwrite the table at `path` with each row repeated `count` times, evaluating `rows` only once.

    Up to `in_place` copies are written by the task that computes the row. Only the rare rows above that limit are
    read back and shuffled to distribute their remaining copies.
    """
    copy_ids = F.sequence(F.lit(1), F.least(count, F.lit(in_place)))
    remaining = F.when(F.col("_copy") == in_place, F.col(count) - in_place).otherwise(0)
    first_pass = (
        rows.filter(F.col(count) > 0)
        .withColumn("_copy", F.explode(copy_ids))
        .withColumn(count, remaining)
    )
    return Table(rows.sparkSession, path).replace_and_complete(
        first_pass.drop("_copy"), partial(expand_copies, count=count)
    )
