"""Trace plan lineage by modeling the multi-year crosswalk as a graph of (plan, year) nodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.operators.graphs import connected_components, propagate_to_sinks
from carewalk.operators.joins import lookup_join, drop_nulls
from carewalk.plans.study import PLAN_KEY, SUCCESSOR_KEY

_NODE_TYPE = "contract_id string, plan_id string, year int"


def resolve_final_successors(entries: DataFrame) -> DataFrame:
    """Return the final successors of each plan and year, with the share of members that reaches each one."""
    max_year = entries.agg(F.max("from_year")).scalar()
    sink_shares = propagate_to_sinks(
        _build_edges(drop_nulls(entries, PLAN_KEY))
        .distinct()
        .withColumn("layer", F.col("src.year"))
    )
    return sink_shares.select(
        F.col("src.year").alias("start_year"),
        "src.contract_id",
        "src.plan_id",
        F.col("dst.year").alias("end_year"),
        F.col("dst.contract_id").alias("end_contract_id"),
        F.col("dst.plan_id").alias("end_plan_id"),
        "share",
        (F.col("dst.year") > max_year).alias("survived"),
    )


def find_plan_families(entries: DataFrame) -> DataFrame:
    """Return each plan and year with the earliest node and size of its family (connected component)."""
    # Serialized nodes start with the contract ID. Most edges stay within one contract, and therefore within one task.
    edges = _build_edges(entries).select(
        F.to_json(F.coalesce("src", "dst")).alias("src"),
        F.to_json(F.coalesce("dst", "src")).alias("dst"),
    )
    nodes = (
        connected_components(edges.filter("src IS NOT NULL").distinct())
        .withColumn("node", F.from_json("node", _NODE_TYPE))
        .select(
            F.col("node.year").alias("plan_year"),
            "node.contract_id",
            "node.plan_id",
            "component",
        )
    )
    component_stats = nodes.groupBy("component").agg(
        F.min(F.struct("plan_year", "contract_id", "plan_id")).alias("first"),
        F.count("*").alias("family_size"),
    )
    return lookup_join(nodes, component_stats, ["component"]).select(
        "plan_year",
        "contract_id",
        "plan_id",
        F.col("first.plan_year").alias("first_year"),
        F.col("first.contract_id").alias("first_contract_id"),
        F.col("first.plan_id").alias("first_plan_id"),
        "family_size",
    )


def _build_edges(entries: DataFrame) -> DataFrame:
    year = F.col("from_year")
    return entries.select(
        _build_node(PLAN_KEY, year).alias("src"),
        _build_node(SUCCESSOR_KEY, year + 1).alias("dst"),
    )


def _build_node(plan_key: Sequence[str], year: Column) -> Column:
    """Return a (contract_id, plan_id, year) struct, or null if either ID is null."""
    contract_id, plan_id = map(F.col, plan_key)
    node = F.struct(
        contract_id.alias("contract_id"), plan_id.alias("plan_id"), year.alias("year")
    )
    return F.when(contract_id.isNotNull() & plan_id.isNotNull(), node)
