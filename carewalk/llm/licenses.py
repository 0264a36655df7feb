"""Detect license texts and notices in documents by aligning passages with templates."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carewalk.llm.license_templates import TEMPLATES, LicenseTemplate
from carewalk.llm.patience import align
from carewalk.llm.ragged import parent_indices
from carewalk.llm.texts import with_text_columns
from carewalk.llm.words import normalize_texts, split_terms, split_words

_OUTPUT_SCHEMA = "licenses array<struct<license:string,category:string,coverage:double,start:long,end:long>>"
_ENTRY_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
# Maximum passage length relative to the template. Allows for names, numbering and other insertions.
_WINDOW_LENGTH_RATIO = 1.3


def scan_licenses(
    documents: DataFrame,
    text_column: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add or replace a `licenses` column listing the licenses detected anywhere in each text.

    Each entry contains the `license`, its `category`, the `coverage` (the fraction of template words aligned), and
    the passage's `start` and `end` offsets in code points. Matching ignores case, punctuation and line breaks.

    A passage is assigned to the template with the highest score (aligned words minus missing words), with ties
    broken by template order. Each license is reported once, using its best passage (the earliest on a tie), and
    entries are sorted best first. Null texts and texts with no match get an empty list. No shuffle is required.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must lie in (0, 1].")
    return with_text_columns(
        documents, text_column, _Scanner(templates, min_coverage).scan, _OUTPUT_SCHEMA
    )


class _Pattern(NamedTuple):
    """A template's dictionary-encoded words and required words, and the minimum number of words to align."""

    words: np.ndarray
    required: np.ndarray
    needed: int


class _Match(NamedTuple):
    """A template match. Better matches sort first; `first` and `last` are inclusive word indices."""

    penalty: int
    template: int
    first: int
    last: int
    coverage: float


class _Scanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self._templates = list(templates)
        terms = split_terms(
            pa.array(
                [text for tmpl in templates for text in (tmpl.text, tmpl.required)],
                pa.string(),
            )
        )
        code_lists = np.split(terms.codes, terms.offsets[1:-1])
        self._vocabulary = terms.vocabulary
        self._patterns = [
            _Pattern(words, required, max(1, ceil(round(min_coverage * len(words), 9))))
            for words, required in zip(code_lists[::2], code_lists[1::2])
        ]

    def scan(self, texts: pa.Array) -> list[pa.Array]:
        """Detect licenses in a batch of texts, prefiltering on each template's required words and word overlap."""
        normalized = normalize_texts(texts)
        words = split_words(normalized)
        oov_code = len(self._vocabulary)
        codes = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(oov_code)
            .to_numpy()[words.codes]
        )
        present = np.zeros((oov_code + 1, len(texts)), dtype=bool)
        present[codes, parent_indices(words.offsets)] = True

        matches: list[list[_Match]] = [[] for _ in range(len(texts))]
        for template_idx, pattern in enumerate(self._patterns):
            eligible = present[pattern.required].all(axis=0) & (
                present[pattern.words].sum(axis=0) >= pattern.needed
            )
            for row in np.flatnonzero(eligible):
                matches[row] += _find_passages(
                    codes[words.offsets[row] : words.offsets[row + 1]],
                    pattern,
                    template_idx,
                )
        reports = [
            self._report(hits, normalized[row].as_py()) if hits else []
            for row, hits in enumerate(matches)
        ]
        return [pa.array(reports, pa.list_(_ENTRY_TYPE))]

    def _report(self, matches: list[_Match], normalized_text: str) -> list[tuple]:
        word_spans = np.fromiter(
            (word.span() for word in re.finditer("[^ ]+", normalized_text)),
            (np.int64, 2),
        )
        covered = np.zeros(len(word_spans), dtype=bool)
        entries = {}
        for match in sorted(matches):
            if not covered[match.first : match.last + 1].any():
                covered[match.first : match.last + 1] = True
                template = self._templates[match.template]
                start = word_spans[match.first, 0]
                end = word_spans[match.last, 1]
                entries.setdefault(
                    template.license,
                    (template.license, template.category, match.coverage, start, end),
                )
        return list(entries.values())


def _find_passages(
    words: np.ndarray, pattern: _Pattern, template_idx: int
) -> Iterator[_Match]:
    """Align the template with each candidate window, in descending order of word overlap.

    Alignment uses windows because a word can be unique within one even if the text is long or repeats the notice.
    Windows with nearby starts target the same passage, so those that cannot improve on its best match are pruned.
    """
    size = len(pattern.words)
    template = pattern.words.tolist()
    width = int(_WINDOW_LENGTH_RATIO * size)
    upper_bounds = _count_shared_words(words, pattern.words, width) * np.isin(
        words, pattern.words
    )
    starts = np.flatnonzero(upper_bounds >= pattern.needed)
    best_counts = np.full(len(words), pattern.needed - 1)
    for start in starts[np.lexsort((-starts, -upper_bounds[starts]))].tolist():
        if upper_bounds[start] <= best_counts[start]:
            continue
        aligned = start + np.array(
            [pos for pos, _ in align(words[start : start + width].tolist(), template)],
            np.int64,
        )
        if (
            len(aligned) > best_counts[start]
            and np.isin(pattern.required, words[aligned]).all()
        ):
            nearby_counts = best_counts[
                max(0, aligned[0] - (width - size)) : aligned[0]
                + size
                - pattern.needed
                + 1
            ]
            np.maximum(nearby_counts, len(aligned), out=nearby_counts)
            yield _Match(
                size - 2 * len(aligned),
                template_idx,
                aligned[0],
                aligned[-1],
                len(aligned) / size,
            )


def _count_shared_words(
    words: np.ndarray, template: np.ndarray, width: int
) -> np.ndarray:
    """Count the words that each sliding window shares with the template, ignoring order."""
    deltas = np.zeros(len(words) + 1, dtype=np.int64)
    for word, max_count in zip(*np.unique(template, return_counts=True)):
        positions = np.flatnonzero(words == word)
        # An occurrence counts only in windows that contain it and fewer than `max_count` earlier occurrences.
        saturated_until = np.concatenate([np.full(max_count, -1), positions])[
            : len(positions)
        ]
        np.add.at(deltas, np.maximum(saturated_until, positions - width) + 1, 1)
        deltas[positions + 1] -= 1
    return np.cumsum(deltas[:-1])
