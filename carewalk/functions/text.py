"""Text normalization, word tokenization and template rendering."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each accented lowercase Latin letter to the ASCII base letter of its NFD decomposition.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x1F00))
    if (plain := unicodedata.normalize("NFD", letter)[0]) in string.ascii_lowercase
}


def without_accents(lower_case_text: Column) -> Column:
    """Strip accents, handling both precomposed characters and combining marks."""
    translated = F.translate(
        lower_case_text,
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    return F.regexp_replace(translated, r"\p{M}", "")


def folded(text: Column | str) -> Column:
    """Normalize text for name comparison by trimming spaces and lowercasing."""
    return F.lower(F.trim(text))


def distinct_terms(items: Column | str) -> Column:
    """Normalize an array with `folded` and drop duplicate, null and empty items. Null input gives an empty array."""
    terms = F.array_distinct(
        F.filter(F.transform(items, folded), lambda term: term != "")
    )
    return F.coalesce(terms, F.array())


def words(text: Column, min_length: int = 1) -> Column:
    """Lowercase the text and extract, in order, all a-z tokens of at least `min_length` letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[a-z]{{{min_length},}}"), 0)


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercased words (runs of Unicode letters). Null input gives an empty array."""
    return F.array_distinct(
        F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]++"), 0
        )
    )


def render(template: str, values: Mapping[str, Column] | None = None) -> Column:
    """Substitute each `{name}` placeholder from `values`, falling back to the column of that name.

    Nulls render as empty strings, and `{{` and `}}` are literal braces. The template is parsed once, so
    placeholders inside substituted values are not expanded.
    """
    values = values or {}
    segments = []
    for literal, name, _, _ in string.Formatter().parse(template):
        segments.append(F.lit(literal))
        if name is not None:
            segments.append(
                (values[name] if name in values else F.col(name)).cast("string")
            )
    return F.concat_ws("", *segments)


def placeholders(template: str) -> set[str]:
    """Return the placeholder names used in a template."""
    return {
        name for _, name, _, _ in string.Formatter().parse(template) if name is not None
    }
