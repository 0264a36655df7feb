"""Partitioning helpers for work whose cost Spark cannot estimate from input size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repartition a small input across many tasks before a step that is expensive or expands the data.

    Adaptive query execution sees only the current size and would otherwise coalesce it into a few partitions.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def rebalance_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate rows with equal keys before an aggregation, splitting skewed keys across partitions.

    If a group's rows are scattered, each task would otherwise build and spill one partial aggregate per row.
    """
    return (
        df.withColumn("_key", F.xxhash64(*keys)).hint("rebalance", "_key").drop("_key")
    )


def task_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply any callable to each group. The caller must bound the group size.

    The callable is wrapped because `applyInArrow` accepts only plain functions.
    """

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply, schema)
