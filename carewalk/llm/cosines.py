"""Tiled cosine similarity: a prefilter on quantized sketches with no false negatives, then exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from carewalk.llm.ragged import (
    from_binary,
    from_lists,
    reduce_lists,
    run_offsets,
    to_binary,
)
from carewalk.operators.graphs import find_component_roots

# Sketches are compared in single precision, whose rounding error is well below this margin.
_ROUNDING_MARGIN = 1e-3


def normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize the vectors in double precision, returning their flat values and offsets."""
    values, offsets = _rescale_vectors(vectors)
    return (
        values / np.repeat(np.sqrt(reduce_lists(values**2, offsets)), np.diff(offsets)),
        offsets,
    )


def paired_cosines(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Compute the row-wise cosine similarity between two arrays of vectors."""
    (left, offsets), (right, _) = normalize_vectors(ones), normalize_vectors(others)
    return pa.array(reduce_lists(left * right, offsets))


def sketch_vectors(vectors: pa.Array) -> pa.Array:
    """Quantize each vector to int8, scaling its largest absolute component to 127."""
    values, offsets = _rescale_vectors(vectors)
    max_abs = np.repeat(
        reduce_lists(np.abs(values), offsets, np.maximum), np.diff(offsets)
    )
    return to_binary(np.rint(127 * values / max_abs).astype(np.int8), offsets)


def screen_tiles(min_cosine: float, rows: pa.Table) -> pa.Table:
    """Return the `node` and `bucket` of each candidate whose `sketch` may match one from another group in its tile.

    Quantization error is at most 0.5 per component, which bounds the angle between a vector and its sketch.
    """
    rows, tiles = _split_into_tiles(rows)
    values, offsets = from_binary(rows["sketch"], np.int8)
    groups = rows["group"].to_numpy()
    is_candidate = np.zeros(len(rows), dtype=bool)
    for sides in tiles:
        left, right = (
            _matrix(values, offsets, side).astype(np.float32) for side in sides
        )
        norms = [
            np.linalg.norm(matrix, axis=1, keepdims=True) for matrix in (left, right)
        ]
        angle_errors = [
            math.asin(min(1, math.sqrt(left.shape[1]) / 2 / float(norm.min())))
            for norm in norms
        ]
        threshold = (
            math.cos(min(math.pi, math.acos(min_cosine) + sum(angle_errors)))
            - _ROUNDING_MARGIN
        )
        is_similar = (left / norms[0]) @ (right / norms[1]).T >= threshold
        is_similar &= groups[sides[0], None] != groups[sides[1]]
        is_candidate[sides[0]] |= is_similar.any(axis=1)
        is_candidate[sides[1]] |= is_similar.any(axis=0)
    return pa.table(
        {name: rows[name].to_numpy()[is_candidate] for name in ("node", "bucket")}
    )


def check_tiles(min_cosine: float, rows: pa.Table) -> pa.Table:
    """Return each matched `node`, its matching row count (`links`) and its connected component's `root` in the tile.

    Only pairs from different groups match. Pairs that share an `earlier` bucket are skipped to avoid double counting.
    """
    rows, tiles = _split_into_tiles(rows)
    nodes, groups, copies = (
        rows[name].to_numpy() for name in ("node", "group", "copies")
    )
    (values, offsets), earlier_buckets = _rescale_vectors(rows["vector"]), from_lists(
        rows["earlier"]
    )
    squared_norms = reduce_lists(values**2, offsets)
    links = np.zeros(len(rows), dtype=np.int64)
    roots = nodes.copy()
    for left, right in tiles:
        dot_products = (
            _matrix(values, offsets, left) @ _matrix(values, offsets, right).T
        )
        adjacency = (
            dot_products / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
            >= min_cosine
        )
        adjacency &= (
            groups[left, None] < groups[right]
            if left == right
            else groups[left, None] != groups[right]
        )
        for left_buckets, right_buckets in zip(
            _matrix(*earlier_buckets, left).T, _matrix(*earlier_buckets, right).T
        ):
            adjacency &= left_buckets[:, None] != right_buckets
        if adjacency.any():
            links[left] += adjacency @ copies[right]
            links[right] += copies[left] @ adjacency
            (src, dst), tile = np.nonzero(adjacency), slice(left.start, right.stop)
            roots[tile] = nodes[tile][
                find_component_roots(
                    len(nodes[tile]), src, dst + right.start - left.start
                )
            ]
    return pa.table(
        {"node": nodes[links > 0], "links": links[links > 0], "root": roots[links > 0]}
    )


def _split_into_tiles(
    rows: pa.Table,
) -> tuple[pa.RecordBatch, Iterator[tuple[slice, slice]]]:
    """Return the sorted rows and the (left, right) slices of each tile with pairs. On diagonal tiles, left == right."""
    sort_keys = ["bucket", "low", "high", "slice"]
    (rows,) = (
        rows.sort_by([(name, "ascending") for name in sort_keys])
        .combine_chunks()
        .to_batches()
    )
    buckets, lows, highs, slices = (rows[name].to_numpy() for name in sort_keys)

    def iter_tiles() -> Iterator[tuple[slice, slice]]:
        for start, stop in pairwise(run_offsets(buckets, lows, highs).tolist()):
            split = start + int(np.searchsorted(slices[start:stop], highs[start]))
            if lows[start] == highs[start] and stop - start > 1:
                yield slice(start, stop), slice(start, stop)
            elif start < split < stop:
                yield slice(start, split), slice(split, stop)

    return rows, iter_tiles()


def _matrix(values: np.ndarray, offsets: np.ndarray, rows: slice) -> np.ndarray:
    """Reshape a contiguous range of equal-length lists into a 2D array."""
    return values[offsets[rows.start] : offsets[rows.stop]].reshape(
        rows.stop - rows.start, -1
    )


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cast the vectors to float64 and scale each by a power of two to avoid overflow or underflow when squaring."""
    values, offsets = from_lists(vectors)
    values = values.astype(np.float64)
    _, exponents = np.frexp(reduce_lists(np.abs(values), offsets, np.maximum))
    return np.ldexp(values, -np.repeat(exponents, np.diff(offsets))), offsets
