"""Tile skewed buckets across tasks for a self-join, so that every candidate pair is co-located in a tile.

Members of the same `group` do not need to be compared. A bucket's largest group is its core, and core slices are only
paired with non-core slices. The cost of a large near-duplicate cluster is therefore linear in its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.operators.joins import lookup_join
from carewalk.sources.scratch import store


def plan_tiles(members: DataFrame, key: str, slice_load: float) -> DataFrame:
    """Compute each `key`'s `core` group and its core and non-core slice counts, targeting `slice_load` per slice."""
    group_loads = members.groupBy(key, "group").agg(F.sum("load").alias("load"))
    plans = group_loads.groupBy(key).agg(
        F.max(F.struct("load", "group"))["group"].alias("core"),
        F.greatest(
            F.lit(1), F.ceil((F.sum("load") - F.max("load")) / slice_load)
        ).alias("stray_slices"),
        F.ceil(F.max("load") / slice_load).alias("core_slices"),
    )
    return store(plans, "tiles")


def assign_tiles(members: DataFrame, key: str, plans: DataFrame) -> DataFrame:
    """Hash each member's `node` to a `slice` and replicate the row to every tile that includes that slice.

    A tile is a pair of slices with `low` <= `high`. A bucket without a plan uses a single slice.
    """
    n_non_core = F.coalesce("stray_slices", F.lit(1))
    n_core = F.coalesce("core_slices", F.lit(0))
    in_core = F.col("group") == F.col("core")
    node_hash = F.xxhash64("node")
    return (
        lookup_join(members, plans, [key])
        .withColumn(
            "slice",
            F.when(in_core, n_non_core + F.pmod(node_hash, n_core)).otherwise(
                F.pmod(node_hash, n_non_core)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1,
                )
            ),
        )
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .select(*members.columns, "slice", "low", "high")
    )
