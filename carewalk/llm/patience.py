"""Align two word sequences with the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import takewhile


def align(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the position pairs of matching words, ascending in both sequences.

    Words that occur exactly once on each side are candidates, and their longest common subsequence gives the anchors.
    Each gap between anchors is then aligned in the same way, since more words are unique within it.
    A gap with no candidates falls back to matching the common prefix or suffix.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, stop, template_start, template_stop = gaps.pop()
        text_range, template_range = range(start, stop), range(
            template_start, template_stop
        )
        if not text_range or not template_range:
            continue
        template_positions = _unique_positions(template, template_range)
        candidates = [
            (position, template_positions[word])
            for word, position in _unique_positions(text, text_range).items()
            if word in template_positions
        ]
        anchors = longest_increasing_subsequence(candidates) or _match_prefix_or_suffix(
            text, template, text_range, template_range
        )
        if anchors:
            pairs += anchors
            lower_bounds, upper_bounds = [(start - 1, template_start - 1), *anchors], [
                *anchors,
                (stop, template_stop),
            ]
            gaps += [
                (low[0] + 1, high[0], low[1] + 1, high[1])
                for low, high in zip(lower_bounds, upper_bounds)
            ]
    return sorted(pairs)


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of pairs whose second values strictly increase, using patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_positions(
    words: Sequence[Hashable], search_range: range
) -> dict[Hashable, int]:
    positions: dict[Hashable, int | None] = {}
    for position in search_range:
        positions[words[position]] = None if words[position] in positions else position
    return {
        word: position for word, position in positions.items() if position is not None
    }


def _match_prefix_or_suffix(
    text: Sequence, template: Sequence, text_range: range, template_range: range
) -> list[tuple[int, int]]:
    """Return the position pairs of the ranges' common prefix or, if there is none, their common suffix."""
    for pairs in (
        zip(text_range, template_range),
        zip(reversed(text_range), reversed(template_range)),
    ):
        if matches := sorted(
            takewhile(lambda pair: text[pair[0]] == template[pair[1]], pairs)
        ):
            return matches
    return []
