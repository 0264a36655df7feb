"""Graph operators for connected components and flow propagation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.operators.joins import lookup_join
from carewalk.sources.scratch import materialize, store

# Much smaller chunks would not contract the graph enough in each pass.
_MIN_EDGES = 100


def connected_components(
    edges: DataFrame, chunk_edges: int = 1_000_000, chunk_bytes: int = 24 << 20
) -> DataFrame:
    """Label each `node` with its connected `component`, identified by a representative node.

    `edges` holds distinct `src`, `dst` pairs of non-null strings or numbers. Use a self-loop for an isolated node.

    Each pass range-partitions the edges, so a high-degree node is split across tasks, and contracts
    every chunk of about `chunk_edges` edges to its roots. Only nodes assigned multiple roots produce edges
    for the next pass, until the remaining edges fit in one chunk. Roots are chosen by hash so that long chains
    also shrink geometrically. For long string IDs, the chunk size is reduced to fit in about `chunk_bytes`.
    """
    edges, levels = materialize(edges), []
    if dict(edges.dtypes)["src"] == "string":
        avg_edge_bytes = (
            edges.agg(F.avg(F.octet_length("src") + F.octet_length("dst"))).first()[0]
            or 1
        )
        chunk_edges = min(
            chunk_edges, max(_MIN_EDGES, int(chunk_bytes / avg_edge_bytes))
        )
    while (n_chunks := math.ceil(edges.count() / chunk_edges)) > 1:
        roots = _contract_chunks(
            edges.repartitionByRange(n_chunks, "src", "dst"), chunk_edges
        )
        min_root = F.min(F.struct(F.xxhash64("root"), "root"))["root"]
        levels.append(roots.groupBy("node").agg(min_root.alias("component")))
        edges = materialize(
            lookup_join(roots, levels[-1], ["node"], "inner")
            .filter(F.col("root") != F.col("component"))
            .select(F.col("component").alias("src"), F.col("root").alias("dst"))
            .distinct()
        )

    labels = _contract_chunks(edges.repartition(1), chunk_edges).toDF(
        "node", "component"
    )
    for level in reversed(levels):
        merged = lookup_join(
            level, labels.toDF("component", "merged_into"), ["component"]
        )
        labels = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return materialize(labels) if levels else labels


def propagate_to_sinks(edges: DataFrame) -> DataFrame:
    """Propagate a unit of flow from each node to the sinks, splitting it evenly among each node's successors.

    `edges` holds distinct `src`, `dst` pairs with the `layer` of `src`, and every edge must point to the next layer.
    A null `dst` declares `src` without adding an edge. Returns the `share` of flow from each `src` to each sink
    `dst`, summed over all paths.

    Layers are processed in reverse order, joining each layer's edges to the flows computed for the next layer. Every
    materialized layer is therefore part of the result, no matter how many paths pass through a high-degree node.
    """
    out_degrees = edges.groupBy("src").agg(F.count("dst").alias("successors"))
    weighted_edges = store(
        lookup_join(edges, out_degrees, ["src"], "inner")
        .filter("dst IS NOT NULL OR successors = 0")
        .selectExpr(
            "layer",
            "src",
            "coalesce(dst, src) AS dst",
            "1 / greatest(successors, 1) AS share",
        ),
        "steps",
    )
    layers = sorted(
        (layer for (layer,) in weighted_edges.select("layer").distinct().collect()),
        reverse=True,
    )
    flows = [weighted_edges.filter(F.col("layer").isin(layers[:1])).drop("layer")]
    for layer in layers[1:]:
        paths = lookup_join(
            weighted_edges.filter(F.col("layer") == layer),
            flows[-1].toDF("dst", "end", "onward"),
            ["dst"],
        )
        share = F.sum(F.col("share") * F.coalesce("onward", F.lit(1.0))).alias("share")
        flows.append(
            materialize(
                paths.groupBy("src", F.coalesce("end", "dst").alias("dst")).agg(share)
            )
        )
    return reduce(DataFrame.union, flows)


def find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component. IDs must be below `count`; edges must fit in one task."""
    parent = np.arange(count)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _contract_chunks(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Return the local `root` of each `node` for every edge chunk that contains the node."""
    node_type = edges.schema["src"].dataType.simpleString()
    return materialize(
        edges.sortWithinPartitions("src")
        .select(
            "src",
            "dst",
            F.xxhash64("src").alias("src_rank"),
            F.xxhash64("dst").alias("dst_rank"),
        )
        .mapInArrow(
            partial(_contract_partition, chunk_edges=chunk_edges),
            f"node {node_type}, root {node_type}",
        )
    )


def _contract_partition(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= chunk_edges:
            yield _contract_edges(pa.Table.from_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _contract_edges(pa.Table.from_batches(chunk))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its connected component within `edges`."""
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[codes] = np.concatenate(
        [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[codes], 2)
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        [nodes, nodes.take(find_component_roots(len(nodes), src, dst))],
        names=["node", "root"],
    )
