"""Order-dependent operators that avoid shuffling an entire large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewalk.operators.joins import lookup_join
from carewalk.sources.scratch import materialize


def latest_snapshot(rows: DataFrame, date_column: str = "snapshot_date") -> DataFrame:
    """Return all rows with the latest date in the table."""
    return rows.filter(F.col(date_column) == rows.agg(F.max(date_column)).scalar())


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the latest row per key by `order_by`, with nulls sorting lowest. Uses map-side partial aggregation."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return latest.selectExpr(
        *[f"`{name}`" if name in keys else f"_winner.`{name}`" for name in rows.columns]
    )


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    count: int,
) -> DataFrame:
    """Return the first `count` rows of each group, with their 1-based `position`.

    Spark applies the limit in each task before the shuffle, so skewed groups are truncated early.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= count)


def with_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals within groups of any size. `order_by` must be unique within a group.

    Adds `running_total` and `group_total`, the cumulative and per-group sums of `weight` (1 by default),
    and `previous`, a struct of the preceding row's `order_by` and `carry` columns.

    Rows are range-partitioned, so a skewed group spans multiple partitions. Each partition is processed
    independently, starting from the group's aggregates over the preceding partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    row_weight = F.lit(1) if weight is None else F.coalesce(weight, F.lit(0))
    lag_struct = F.struct(*order_by, *carry)
    local_keys = ["_slice", *group_by]

    group_window = Window.partitionBy(*group_by)
    ordered_group_window = group_window.orderBy("_slice")
    # Only a partition's first and last groups can cross its boundaries, so at most two rows per partition remain.
    boundary_stats = (
        partitioned.groupBy(*local_keys)
        .agg(F.sum(row_weight).alias("_total"), F.max(lag_struct).alias("_last"))
        .select(
            *local_keys,
            F.sum("_total")
            .over(ordered_group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_total_before"),
            F.lag("_last").over(ordered_group_window).alias("previous"),
            F.when(
                F.count("*").over(group_window) > 1, F.sum("_total").over(group_window)
            ).alias("group_total"),
        )
        .filter(F.col("group_total").isNotNull())
    )

    local_window = Window.partitionBy(*local_keys)
    ordered_local_window = local_window.orderBy(*order_by)
    local_cumsum = F.sum(row_weight).over(
        ordered_local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return lookup_join(
        partitioned, F.broadcast(boundary_stats), local_keys, match_nulls=True
    ).select(
        *rows.columns,
        (F.coalesce("_total_before", F.lit(0)) + local_cumsum).alias("running_total"),
        F.coalesce("group_total", F.sum(row_weight).over(local_window)).alias(
            "group_total"
        ),
        F.coalesce(F.lag(lag_struct).over(ordered_local_window), "previous").alias(
            "previous"
        ),
    )


def with_row_numbers(
    rows: DataFrame, order_by: Sequence[str], id_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers as `id_col`, ordered by `order_by`, which must be unique.

    After a distributed sort, each partition numbers its rows locally. One count per partition is collected to
    the driver to compute the offsets that convert local row numbers to global ones.
    """
    sorted_df = materialize(
        rows.orderBy(*order_by).withColumns(
            {"_slice": F.spark_partition_id(), id_col: F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min(id_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_id, count in partition_stats:
        offsets[partition_id] = start - first_id
        start += count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_slice")
    ]
    return sorted_df.withColumn(id_col, F.col(id_col) + offset).drop("_slice")
