"""Detect near-duplicate embeddings with locality-sensitive hashing (LSH) and exact cosine verification."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.llm.cosines import (
    check_tiles,
    paired_cosines,
    screen_tiles,
    sketch_vectors,
    normalize_vectors,
)
from carewalk.llm.projections import HashFamily
from carewalk.llm.ragged import concat_ranges, to_lists
from carewalk.llm.tiles import assign_tiles, plan_tiles
from carewalk.operators.graphs import connected_components
from carewalk.operators.joins import lookup_join
from carewalk.operators.parallelism import apply_to_groups, task_count
from carewalk.sources.scratch import store

# Most buckets are tiny, so batch them into load units to reduce Python call overhead.
_ENTRIES_PER_LOAD_UNIT = 5_000
_LOAD_UNITS_PER_TASK = 16


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    block_size: int = 1500,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose `embedding`s have a cosine similarity of at least `min_cosine`, computed in double precision.

    Returns each row's `vec_id`, `n_links` (number of other rows linked directly), `component_id` (smallest id in its
    connected component) and `kept` (whether the two ids match). Pairs below the threshold are never linked. A pair at
    the threshold is found with probability `recall`, closer pairs with higher probability, and equal vectors always.

    Null, empty and zero vectors, and those with a null or non-finite component, have no links. Vectors of different
    dimensions never link. Duplicate rows link to each other. A row with a null id can connect other rows but is never
    kept. Other columns are ignored, and empty input produces empty output.

    Equal vectors are deduplicated before hashing and comparison. Buckets with more than `block_size` vectors are split
    across tasks, and links within the dense cluster causing the skew are counted without pairwise comparison. Tasks
    return a link count and a component root per vector instead of emitting the pairs.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1], and recall in (0, 1).")
    rows = embeddings.select(
        "vec_id",
        F.when(_is_valid_vector(F.col("embedding")), F.col("embedding")).alias(
            "vector"
        ),
    )
    n_rows = embeddings.count()
    hash_family = HashFamily.plan(
        n_rows, min_cosine, recall, max(1, block_size // 3), seed
    )
    valid_rows = rows.filter(F.col("vector").isNotNull())
    vectors = _hash_distinct(valid_rows, hash_family).withColumn("group", F.col("node"))
    skewed_entries = _find_oversized_buckets(vectors, block_size)
    if not skewed_entries.isEmpty():
        vectors = _group_around_pivots(vectors, skewed_entries, min_cosine)
    tile_plans = plan_tiles(
        skewed_entries.join(vectors, "node").withColumn("load", F.lit(1)),
        "bucket",
        block_size,
    )

    nodes = store(
        _assign_components(
            vectors,
            _find_links(vectors, tile_plans, min_cosine, n_rows * hash_family.tables),
        ),
        "nodes",
    )
    component_ids = nodes.groupBy("family").agg(F.min("first_id").alias("component_id"))
    linked_rows = lookup_join(
        valid_rows.select("vec_id", _key().alias("key")),
        lookup_join(nodes, component_ids, ["family"]),
        ["key"],
    )
    invalid_rows = rows.filter(F.col("vector").isNull()).selectExpr(
        "vec_id", "0L", "vec_id"
    )
    result = linked_rows.select("vec_id", "n_links", "component_id").union(invalid_rows)
    return result.withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is nonzero and has only finite, non-null components.

    Spark sorts NaN above infinity, so checking the largest magnitude catches both.
    """
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")
    return (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & (F.size(F.array_compact(vector)) == F.size(vector))
    )


def _key() -> Column:
    """Hash the vector to a 128-bit join key, so results can be joined back without shuffling vectors."""
    return F.struct(
        F.xxhash64("vector").alias("low"), F.xxhash64(F.lit(1), "vector").alias("high")
    )


def _hash_distinct(rows: DataFrame, hash_family: HashFamily) -> DataFrame:
    """Materialize each distinct `vector` with its `node` id, `key`, `copies`, `first_id`, `buckets` and `sketch`."""

    def hash_batch(vectors: pa.Array) -> pa.Array:
        values, offsets = normalize_vectors(vectors)
        dims = np.diff(offsets)
        buckets = np.empty((len(vectors), hash_family.tables), dtype=np.int64)
        for dim in np.unique(dims).tolist():
            mask = dims == dim
            buckets[mask] = hash_family.buckets(
                values[concat_ranges(offsets[:-1][mask], dims[mask])].reshape(-1, dim)
            )
        return to_lists(
            buckets.ravel(), np.arange(len(vectors) + 1) * hash_family.tables
        )

    distinct_vectors = rows.groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    derived_columns = {
        "key": _key(),
        "buckets": F.arrow_udf(hash_batch, "array<long>")("vector"),
        "sketch": F.arrow_udf(sketch_vectors, "binary")("vector"),
    }
    return store(
        distinct_vectors.withColumns(derived_columns).withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "vectors",
    )


def _find_oversized_buckets(vectors: DataFrame, block_size: int) -> DataFrame:
    """Return the `node`, `bucket` and `pivot` of each entry in a bucket larger than `block_size`.

    The pivot is the bucket's node with the smallest key.
    """
    entries = vectors.select("node", "key.low", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min_by("node", "low").alias("pivot"), F.count("*").alias("size")
    )
    oversized = store(bucket_stats.filter(F.col("size") > block_size), "crowded")
    return store(
        lookup_join(entries, oversized, ["bucket"], "inner").select(
            "node", "bucket", "pivot"
        ),
        "crowding",
    )


def _group_around_pivots(
    vectors: DataFrame, skewed_entries: DataFrame, min_cosine: float
) -> DataFrame:
    """Set each vector's `group` to one of its buckets' pivots within half the threshold angle, if there is one.

    This guarantees that every pair in a group is linked. Choosing the eligible pivot with the smallest key keeps the
    assignment consistent across a cluster.
    """
    pivots = vectors.selectExpr(
        "node AS pivot", "key AS pivot_key", "vector AS pivot_vector"
    )
    pairs = lookup_join(
        skewed_entries.select("node", "pivot").distinct().join(vectors, "node"),
        pivots,
        ["pivot"],
        "inner",
    )
    cosine = F.arrow_udf(paired_cosines, "double").asNondeterministic()(
        "vector", "pivot_vector"
    )
    eligible_pairs = pairs.filter(cosine >= math.sqrt((1 + min_cosine) / 2) + 1e-9)
    assignments = store(
        eligible_pairs.groupBy("node").agg(
            F.min_by("pivot", "pivot_key").alias("pivot")
        ),
        "groups",
    )
    return (
        vectors.join(assignments, "node", "left")
        .withColumn("group", F.coalesce("pivot", "node"))
        .drop("pivot")
    )


def _find_links(
    vectors: DataFrame, tile_plans: DataFrame, min_cosine: float, n_entries: int
) -> DataFrame:
    """Screen all buckets for candidates and verify them with `check_tiles`.

    Each vector would be shuffled once per hash table, so screening uses compact sketches instead. A full vector is
    shuffled only to the buckets where its sketch has a candidate match.
    """
    n_load_units = max(
        _LOAD_UNITS_PER_TASK * task_count(vectors.sparkSession),
        n_entries // _ENTRIES_PER_LOAD_UNIT,
    )

    def compare_tiles(
        entries: DataFrame, compare_fn: Callable, schema: str
    ) -> DataFrame:
        load_unit = F.pmod(F.xxhash64("bucket", "low", "high"), n_load_units)
        tiles = assign_tiles(entries, "bucket", tile_plans).withColumn(
            "load", load_unit
        )
        return apply_to_groups(tiles, ["load"], partial(compare_fn, min_cosine), schema)

    sketches = vectors.select(
        "node", "group", "sketch", F.explode("buckets").alias("bucket")
    )
    candidates = compare_tiles(sketches, screen_tiles, "node long, bucket long")
    entries = (
        vectors.join(
            candidates.groupBy("node").agg(F.collect_set("bucket").alias("suspect_in")),
            "node",
        )
        .select("*", F.posexplode("buckets").alias("table", "bucket"))
        .filter("array_contains(suspect_in, bucket)")
        .selectExpr(
            "node",
            "`group`",
            "copies",
            "vector",
            "bucket",
            "slice(buckets, 1, `table`) AS earlier",
        )
    )
    return store(
        compare_tiles(entries, check_tiles, "node long, links long, root long"), "links"
    )


def _assign_components(vectors: DataFrame, links: DataFrame) -> DataFrame:
    """Combine within-group links with `links` to get each vector's `key`, `first_id`, `n_links` and `family`."""
    edges = links.selectExpr("root AS src", "node AS dst").union(
        vectors.select("group", "node")
    )
    components = connected_components(edges.filter("src != dst").distinct())
    group_sizes = vectors.groupBy("group").agg(F.sum("copies").alias("group_rows"))
    return (
        lookup_join(vectors, group_sizes, ["group"], "inner")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "key",
            "first_id",
            "coalesce(links, 0) + group_rows - 1 AS n_links",
            "coalesce(component, node) AS family",
        )
    )
