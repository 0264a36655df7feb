"""Exact similarity self-join that recursively partitions regions around pivots until each fits in one task."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewalk.llm.ragged import lengths_to_offsets, to_lists
from carewalk.llm.shingles import Similarity
from carewalk.llm.tiles import assign_tiles, plan_tiles
from carewalk.llm.voronoi import (
    PIVOTS,
    WORTHWHILE_SHARE,
    ShingleSpace,
    assign_cells,
    choose_pivots,
    join_recursively,
)
from carewalk.operators.graphs import find_component_roots
from carewalk.operators.joins import semi_join, lookup_join
from carewalk.operators.ordering import top_per_group
from carewalk.operators.parallelism import apply_to_groups
from carewalk.sources.scratch import store

# A text's load is its shingle count divided by this value, with a minimum of 1.
_SHINGLES_PER_LOAD_UNIT = 1000
_MEMBER_COLUMNS = ["region", "node", "group", "load", "text"]
_LOCAL_LINK_DTYPE = np.dtype(
    [("one", np.int64), ("other", np.int64), ("distance", np.float64)]
)
_LINK_SCHEMA = pa.schema(
    {"src": pa.int64(), "dst": pa.int64(), "similarity": pa.float64()}
)


def metric_join(
    members: DataFrame, rule: Similarity, every_pair: bool, region_size: int
) -> DataFrame:
    """Return edges (`src` < `dst`, `similarity`) between similar nodes in each `region`, possibly with duplicates.

    If `every_pair` is true, return all edges. Otherwise, return only enough to preserve the connected components. A
    null `similarity` then means that the two nodes are known to be connected, possibly transitively.

    A region whose load exceeds `region_size` is partitioned into Voronoi cells, slice by slice, and those cells become
    the regions of the next level. If that would not reduce the number of pairs, the region is split into overlapping
    tiles instead. Small regions and tiles are joined recursively within a single task.
    """
    load = F.greatest(F.lit(1.0), F.col("n_shingles") / _SHINGLES_PER_LOAD_UNIT)
    members = members.withColumns({"group": F.col("node"), "load": load})
    small_region_dfs, edge_dfs = [], []
    while True:
        members = store(members.select(*_MEMBER_COLUMNS), "regions")
        region_stats = members.groupBy("region").agg(
            F.sum("load").alias("total"), F.count("*").alias("texts")
        )
        large_regions = store(
            region_stats.filter(f"total > {region_size} AND texts > 2").drop("texts"),
            "large",
        )
        if large_regions.isEmpty():
            small_region_dfs.append(members)
            break
        small_region_dfs.append(
            lookup_join(
                members, large_regions.select("region"), ["region"], "left_anti"
            )
        )
        assignments = store(
            _assign_cells(
                lookup_join(members, large_regions, ["region"], "inner"),
                rule,
                every_pair,
                region_size,
            ),
            "cells",
        )
        endpoints = [F.least("node", "group"), F.greatest("node", "group")]
        edge_dfs.append(
            assignments.filter("node != `group`").select(*endpoints, F.lit(None))
        )

        cell_members = assignments.withColumn("cell", F.explode("cells"))
        cells = store(_find_multi_group_cells(cell_members), "open")
        split_decisions = {
            row.worthwhile for row in cells.select("worthwhile").distinct().collect()
        }
        if False in split_decisions:
            small_region_dfs.append(
                _split_into_tiles(
                    semi_join(assignments, cells.filter("NOT worthwhile"), ["region"]),
                    region_size,
                )
            )
        if True not in split_decisions:
            break
        members = lookup_join(
            cell_members, cells.filter("worthwhile"), ["region", "cell"], "inner"
        )
        members = members.withColumn("region", F.xxhash64("region", "cell"))

    regions = reduce(DataFrame.union, small_region_dfs).drop("load")
    join_fn = partial(_join_region, rule, every_pair)
    region_edges = apply_to_groups(
        regions, ["region"], join_fn, "src long, dst long, similarity double"
    )
    return reduce(DataFrame.union, edge_dfs, region_edges)


def _assign_cells(
    members: DataFrame, rule: Similarity, every_pair: bool, region_size: int
) -> DataFrame:
    """Add each member's `cells` and update its `group`. All slices of a region share the same candidate pivots."""
    num_slices = F.ceil(F.col("total") / region_size)
    candidates = top_per_group(
        members, ["region"], [F.xxhash64("region", "node"), "node"], PIVOTS
    ).select(
        F.col("region").alias("of_region"),
        F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("of_slice"),
        "position",
        F.col("group").alias("pivot_group"),
        F.col("text").alias("pivot_text"),
    )
    member_slices = members.withColumn(
        "slice", F.pmod(F.xxhash64("node"), num_slices)
    ).groupBy("region", "slice")
    return member_slices.cogroup(
        candidates.groupBy("of_region", "of_slice")
    ).applyInArrow(
        partial(_assign_slice_cells, rule, every_pair),
        "region long, node long, load double, text string, total double, group long, cells array<long>",
    )


def _assign_slice_cells(
    rule: Similarity, every_pair: bool, members: pa.Table, candidates: pa.Table
) -> pa.Table:
    candidates, num_candidates = candidates.sort_by("position"), len(candidates)
    texts = pa.concat_arrays(candidates["pivot_text"].chunks + members["text"].chunks)
    space = ShingleSpace(texts, rule)
    pivots = choose_pivots(
        np.arange(num_candidates), space.ruler(np.arange(len(texts))), rule.radius
    )
    cell_mask = assign_cells(pivots, rule.radius)[:, num_candidates:].T

    groups = members["group"].to_numpy()
    if not every_pair:
        groups = _merge_connected_groups(
            space, np.concatenate([candidates["pivot_group"].to_numpy(), groups])
        )[num_candidates:]
    return (
        members.select(["region", "node", "load", "text", "total"])
        .append_column("group", pa.array(groups))
        .append_column(
            "cells",
            to_lists(
                np.nonzero(cell_mask)[1], lengths_to_offsets(cell_mask.sum(axis=1))
            ),
        )
    )


def _merge_connected_groups(space: ShingleSpace, groups: np.ndarray) -> np.ndarray:
    """Self-join a slice and label each connected component with the group of its first text.

    Candidate pivots come first, so a large cluster gets the same label in every slice and its members are not
    compared again.
    """
    _, first_indices, group_codes = np.unique(
        groups, return_index=True, return_inverse=True
    )
    edges = np.fromiter(
        join_recursively(space, group_codes, every_pair=False), _LOCAL_LINK_DTYPE
    )
    roots = first_indices[group_codes]
    return groups[
        find_component_roots(len(groups), roots[edges["one"]], roots[edges["other"]])[
            roots
        ]
    ]


def _find_multi_group_cells(cell_members: DataFrame) -> DataFrame:
    """Return cells with multiple groups, flagged `worthwhile` if splitting their region prunes enough pairs."""
    cells = cell_members.groupBy("region", "total", "cell").agg(
        F.sum("load").alias("load"), (F.min("group") != F.max("group")).alias("open")
    )
    pair_fraction = F.sum((F.col("load") / F.col("total")) ** 2).over(
        Window.partitionBy("region")
    )
    return cells.filter("open").select(
        "region", "cell", (pair_fraction <= WORTHWHILE_SHARE).alias("worthwhile")
    )


def _split_into_tiles(members: DataFrame, region_size: int) -> DataFrame:
    """Create one region per tile. Diagonal tiles are skipped because the others also self-join their slices."""
    tiles = assign_tiles(
        members, "region", plan_tiles(members, "region", region_size / 2)
    ).filter("low < high")
    return tiles.withColumn("region", F.xxhash64("region", "low", "high")).select(
        *_MEMBER_COLUMNS
    )


def _join_region(rule: Similarity, every_pair: bool, members: pa.Table) -> pa.Table:
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    groups = np.unique(members["group"].to_numpy(), return_inverse=True)[1]
    matches = join_recursively(
        ShingleSpace(members["text"].combine_chunks(), rule), groups, every_pair
    )
    edges = np.fromiter(matches, _LOCAL_LINK_DTYPE)
    endpoints = nodes[edges["one"]], nodes[edges["other"]]
    return pa.table(
        [np.minimum(*endpoints), np.maximum(*endpoints), 1 - edges["distance"]],
        schema=_LINK_SCHEMA,
    )
