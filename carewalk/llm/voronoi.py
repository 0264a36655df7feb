"""Similarity join by pivot-based Voronoi partitioning under Jaccard distance, for texts that fit in one task.

Matching texts are at most `r` apart. Each text is assigned to its nearest pivot's cell, or to the outer cell if every
pivot is more than `2r` away. By the triangle inequality, a text can match across a cell boundary only if it is at most
`2r` farther from the other pivot than from its own. Such texts are replicated across the boundary in one direction
only, so every matching pair shares at least one cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carewalk.llm.ragged import lengths_to_offsets, concat_ranges
from carewalk.llm.shingles import Similarity

PIVOTS = 16
# Partition a region only if the resulting cells contain at most this fraction of its pairs.
WORTHWHILE_SHARE = 0.75
# Tolerance added to replication windows, so rounding errors can cause extra replicas but never missing ones.
_EPSILON = 1e-9


class PivotDistances(NamedTuple):
    """Each region member's distance to a pivot, and whether it matches that pivot."""

    distances: np.ndarray
    linked: np.ndarray


class ShingleSpace:
    """Shingle sets indexed by text position. Every text must contain at least one word."""

    def __init__(self, texts: pa.Array, similarity: Similarity) -> None:
        self.rule = similarity
        shingles, self._offsets = similarity.sets(texts)
        vocabulary, self._codes = np.unique(shingles, return_inverse=True)
        self._marked = np.zeros(len(vocabulary), dtype=bool)

    def ruler(self, members: np.ndarray) -> Callable[[int], PivotDistances]:
        """Return a function that computes distances from `members` to a pivot, in time linear in their shingles."""
        sizes = self._offsets[members + 1] - self._offsets[members]
        codes = self._codes[concat_ranges(self._offsets[members], sizes)]
        starts = lengths_to_offsets(sizes)[:-1]

        def compute_distances(pivot: int) -> PivotDistances:
            pivot_codes = self._codes[self._offsets[pivot] : self._offsets[pivot + 1]]
            self._marked[pivot_codes] = True
            intersection = np.add.reduceat(self._marked[codes], starts, dtype=np.int64)
            self._marked[pivot_codes] = False
            union = sizes + len(pivot_codes) - intersection
            return PivotDistances(
                1 - intersection / union, intersection >= self.rule.least_overlap(union)
            )

        return compute_distances


def choose_pivots(
    candidates: np.ndarray, distance_fn: Callable[[int], PivotDistances], radius: float
) -> dict[int, PivotDistances]:
    """Greedily select pivots and compute their distances, skipping candidates within `2 * radius` of a prior pivot."""
    pivots: dict[int, PivotDistances] = {}
    for candidate in candidates[:PIVOTS].tolist():
        if all(pivot.distances[candidate] > 2 * radius for pivot in pivots.values()):
            pivots[candidate] = distance_fn(candidate)
    return pivots


def assign_cells(pivots: dict[int, PivotDistances], radius: float) -> np.ndarray:
    """Return a cell-by-member boolean mask, including replicas. The last row is the outer cell."""
    distances = np.array([pivot.distances for pivot in pivots.values()])
    nearest_pivot = distances.argmin(axis=0)
    min_distance = distances.min(axis=0)
    within_window = (
        distances <= np.minimum(min_distance, radius) + 2 * radius + _EPSILON
    )
    inner_cells = (
        within_window
        & (np.arange(len(pivots))[:, None] <= nearest_pivot)
        & (min_distance <= 2 * radius)
    )
    return np.vstack([inner_cells, min_distance > radius - _EPSILON])


def join_recursively(
    space: ShingleSpace, groups: np.ndarray, every_pair: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield matching pairs as (position, position, distance), possibly with duplicates.

    `groups` labels each text with its known connected component. Unless `every_pair` is set, a match merges two
    groups and pairs within a group are skipped, so a cluster of n near duplicates takes about n comparisons.

    Pivots are removed once compared with their whole region, so the recursion ends even if partitioning does not help.
    """
    groups, regions = groups.copy(), [np.arange(len(groups))]
    while regions:
        members = regions.pop()
        # Every remaining match involves at least one text outside the largest group.
        candidates = np.flatnonzero(
            groups[members] != np.bincount(groups[members], minlength=1).argmax()
        )
        if not len(candidates):
            continue
        distance_fn = space.ruler(members)
        pivots = choose_pivots(
            candidates,
            lambda position: distance_fn(members[position]),
            space.rule.radius,
        )
        for position, (distances, is_match) in pivots.items():
            pivot = members[position]
            neighbors = np.flatnonzero(is_match & (groups[members] != groups[pivot]))
            matched_groups, first_indices = np.unique(
                groups[members[neighbors]], return_index=True
            )
            yield from (
                (pivot, members[neighbor], distances[neighbor])
                for neighbor in neighbors[first_indices]
            )
            if not every_pair:
                groups[np.isin(groups, matched_groups)] = groups[pivot]

        cells = assign_cells(pivots, space.rule.radius)
        if np.square(cells.sum(axis=1)).sum() > WORTHWHILE_SHARE * len(members) ** 2:
            cells = np.ones((1, len(members)), dtype=bool)
        cells[:, list(pivots)] = False
        regions += [members[cell] for cell in cells if cell.sum() > 1]
