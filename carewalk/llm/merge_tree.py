"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf `i` stores the rank of the pair starting at symbol `i`, with `i` packed into the low bits. Each internal node
stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates
three leaves and propagates each update to the root. A piece of n bytes takes O(n log n) steps, even for large n.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from carewalk.llm.ragged import slice_by_weight, lengths_to_offsets, concat_ranges

_GAP = -1
_NO_MERGE = np.iinfo(np.int64).max
_POSITION_MASK = 0xFFFFFFFF
# Process trees in batches that fit in the CPU cache.
_LEAVES_PER_BATCH = 1 << 16
# Below this many trees, a vectorized step is slower than looping over each tree.
_MIN_BATCH_SIZE = 8


class Merges:
    """A tokenizer's merge rules in rank order. Each rule replaces the pair (`left`, `right`) with `merged`."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each symbol list until no rule applies, and return the token ids and their offsets."""
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        # Reserve a leaf for a gap sentinel at each end of the piece.
        heights = np.ceil(np.log2(lengths + 2)).astype(np.int64)
        for height in np.unique(heights).tolist():
            piece_indices = np.flatnonzero(heights == height)
            for batch_slice in slice_by_weight(
                np.full(len(piece_indices), 1 << height), _LEAVES_PER_BATCH
            ):
                batch = piece_indices[batch_slice]
                source_indices = concat_ranges(offsets[batch], lengths[batch])
                target_indices = concat_ranges(
                    (np.arange(len(batch)) << height) + 1, lengths[batch]
                )
                padded = np.full(len(batch) << height, _GAP, dtype=np.int64)
                padded[target_indices] = symbols[source_indices]
                merge_fn = (
                    self._merge_together
                    if len(batch) >= _MIN_BATCH_SIZE
                    else self._merge_in_turn
                )
                merge_fn(padded, self._build_trees(padded, height))
                symbols[source_indices] = padded[target_indices]
        is_token = symbols != _GAP
        return symbols[is_token], lengths_to_offsets(is_token)[offsets]

    def _build_trees(self, symbols: np.ndarray, height: int) -> list[np.ndarray]:
        """Build a batch of segment trees as one concatenated array per level, ordered from leaves to roots."""
        starts = np.flatnonzero(symbols != _GAP)
        levels = [np.full(len(symbols), _NO_MERGE)]
        levels[0][starts] = self._leaves(symbols, starts, starts + 1)
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        return levels

    def _leaves(
        self, symbols: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer(symbols[left] << 32 | symbols[right])
        return np.where(ranks < 0, _NO_MERGE, ranks << 32 | left)

    def _merge_together(self, symbols: np.ndarray, levels: list[np.ndarray]) -> None:
        """Apply merges with vectorized operations, one merge per unfinished tree in each iteration."""
        next_idx = np.arange(len(symbols)) + 1
        prev_idx = np.arange(len(symbols)) - 1
        while len(roots := levels[-1][levels[-1] != _NO_MERGE]):
            left = roots & _POSITION_MASK
            right = next_idx[left]
            before, after = prev_idx[left], next_idx[right]
            symbols[left], symbols[right] = self._merged[roots >> 32], _GAP
            next_idx[left], prev_idx[after] = after, left

            updates = (
                (right, _NO_MERGE),
                (left, self._leaves(symbols, left, after)),
                (before, self._leaves(symbols, before, left)),
            )
            for nodes, values in updates:
                for level in levels[:-1]:
                    level[nodes] = values
                    nodes, values = nodes >> 1, np.minimum(values, level[nodes ^ 1])
                levels[-1][nodes] = values

    def _merge_in_turn(self, symbols: np.ndarray, levels: list[np.ndarray]) -> None:
        """Apply merges one tree at a time with scalar operations, for small batches such as very long pieces."""
        next_idx, prev_idx = (
            memoryview(np.arange(len(symbols)) + step) for step in (1, -1)
        )
        symbols, merged, *lower_levels, roots = map(
            memoryview, (symbols, self._merged, *levels)
        )

        def compute_leaf(left: int, right: int) -> int:
            pair = symbols[left] << 32 | symbols[right]
            return (
                self._pairs.get_loc(pair) << 32 | left
                if pair in self._pairs
                else _NO_MERGE
            )

        for tree_idx in range(len(roots)):
            while (root := roots[tree_idx]) != _NO_MERGE:
                left = root & _POSITION_MASK
                right = next_idx[left]
                before, after = prev_idx[left], next_idx[right]
                symbols[left], symbols[right] = merged[root >> 32], _GAP
                next_idx[left], prev_idx[after] = after, left

                for node, value in (
                    (right, _NO_MERGE),
                    (left, compute_leaf(left, after)),
                    (before, compute_leaf(before, left)),
                ):
                    for level in lower_levels:
                        level[node] = value
                        node, value = node >> 1, min(value, level[node ^ 1])
                    roots[node] = value
