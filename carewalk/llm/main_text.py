"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share one tag path from the root, and that path contains long, punctuated text.
Menu and footer paths contain short text or links. For each page:

1. Sum text length and punctuation per path, and also average them per block and per container.
2. Smooth these six features across related paths, so that headings, lists and captions are boosted by nearby
   high-scoring paragraphs. Article sections share their features without decay, so that shorter sections are
   not dropped.
3. Combine the features into a score using their geometric mean.
4. Keep the paths that reach a given fraction of the highest score.

Reader comments and ads are also prose, so each path's features are weighted using hints from the markup.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import partial
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame

from carewalk.llm.html_blocks import Block, Element, parse_blocks
from carewalk.llm.page_layout import analyse_layout
from carewalk.llm.texts import with_text_columns

_PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？،؛؟।]")
# Fraction of a path's features propagated to paths in the same container, and through each ancestor level.
_SIBLING_SHARE = 0.7
_LEVEL_SHARE = 0.2


def extract_main_text(
    pages: DataFrame, html_column: str = "html", threshold: float = 0.4
) -> DataFrame:
    """Add or replace a `text` column containing the article text extracted from each full page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Null or empty pages, and pages with no article, produce an empty string. `threshold` is the fraction
    of the highest score that a path must reach, so tied paths are treated equally. No shuffle is required.
    """
    return with_text_columns(
        pages, html_column, partial(_extract_slice, threshold), "text string"
    )


def main_text(html: str, threshold: float = 0.4) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_blocks(html)
    weights, sections = analyse_layout(elements, blocks)
    paths = _tag_paths(elements, weights)
    for block in blocks:
        paths[block.element.number].add(block)
    scores = _fuse_features(
        _smooth(
            list(dict.fromkeys(paths)), {paths[section.number] for section in sections}
        )
    )
    min_score = threshold * max(scores.values(), default=0)
    return "\n".join(
        block.text
        for block in blocks
        if 0 < scores[paths[block.element.number]] >= min_score
    )


def _extract_slice(threshold: float, pages: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            [main_text(html, threshold) for html in pages.to_pylist()], pa.string()
        )
    ]


@dataclass(eq=False)
class _TagPath:
    """A tag path from the root, with aggregate statistics for the blocks at that path."""

    tag: str
    parent: _TagPath | None
    weight: float
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    marks: int = 0
    containers: set[Element | None] = field(default_factory=set)

    def __post_init__(self) -> None:
        self.in_article = self.tag == "article" or (
            self.parent is not None and self.parent.in_article
        )

    def add(self, block: Block) -> None:
        """Add a block to the totals. Article headlines often self-link, so they do not count as link text."""
        self.containers.add(block.element.parent)
        self.blocks += 1
        self.characters += len(block.text)
        self.linked += 0 if self.tag == "h1" and self.in_article else block.linked
        self.marks += len(_PUNCTUATION.findall(block.text))

    def features(self) -> list[float]:
        """Return the weighted non-link text length and punctuation count: in total, per block and per container.

        The punctuation count uses add-one smoothing because some writing systems have no punctuation.
        """
        if not self.blocks:
            return [0.0] * 6
        totals = (self.characters - self.linked, self.marks + 1)
        divisors = (1, self.blocks, len(self.containers))
        return [
            self.weight * total / divisor for total in totals for divisor in divisors
        ]


def _tag_paths(elements: list[Element], weights: list[float]) -> list[_TagPath]:
    """Return each element's tag path. Elements with the same parent path, tag, names and weight share a path."""
    cache, paths = {}, []
    for element, weight in zip(elements, weights):
        parent = paths[element.parent.number] if element.parent else None
        paths.append(
            cache.setdefault(
                (parent, element.tag, element.names, weight),
                _TagPath(element.tag, parent, weight),
            )
        )
    return paths


def _smooth(
    paths: list[_TagPath], sections: set[_TagPath]
) -> dict[_TagPath, list[float]]:
    """Propagate features between related paths, decaying with each level up to their common ancestor.

    Each of the article's `sections` is treated as if it contained the highest-scoring paths.
    """
    raw = {path: path.features() for path in paths}
    maxima = [max(feature) for feature in zip(*raw.values())]
    pooled = dict(raw)
    for path in reversed(paths[1:]):
        pooled[path.parent] = _smooth_with_neighbours(
            _smooth_with_neighbours(pooled[path.parent], raw[path], 1),
            pooled[path],
            _LEVEL_SHARE,
        )
    pooled.update(dict.fromkeys(sections, maxima))
    for path in paths[1:]:
        pooled[path] = _smooth_with_neighbours(pooled[path], pooled[path.parent], 1)
    # A headline and its sibling paragraphs are often one level above the main content, so undo one level of decay.
    headline_parents = {
        path.parent for path in paths if path.tag == "h1" and path.weight
    }
    lead_paths = {
        path
        for path in paths
        if path.parent in headline_parents and path.tag in ("h1", "p")
    }
    factors = {
        path: path.weight * _SIBLING_SHARE / (_LEVEL_SHARE if path in lead_paths else 1)
        for path in paths
    }
    return {
        path: list(
            map(
                min,
                maxima,
                _smooth_with_neighbours(raw[path], pooled[path], factors[path]),
            )
        )
        for path in paths
    }


def _smooth_with_neighbours(
    features: list[float], neighbour_features: list[float], factor: float
) -> list[float]:
    return [
        max(feature, factor * neighbour)
        for feature, neighbour in zip(features, neighbour_features)
    ]


def _fuse_features(features: dict[_TagPath, list[float]]) -> dict[_TagPath, float]:
    """Score each path that has text, penalising link density so that smoothing cannot promote a list of links."""
    return {
        path: prod(values) ** (1 / len(values))
        * (1 - (path.linked / path.characters) ** 2)
        for path, values in features.items()
        if path.blocks
    }
