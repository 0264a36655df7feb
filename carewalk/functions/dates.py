"""Parsing of free-text dates and durations."""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve".split()

DATE_FORMATS = (
    "{year}-{month}-{day}",
    "{year}-{month}",
    "{year}",
    "{month}/{day}/{year}",
    "{month_name} {day}, {year}",
    "{month_name} {year}",
)
_DATE_PARTS = {
    "year": "(?!0000)[0-9]{4}",
    "month": "[0-9]{1,2}",
    "month_name": "|".join(_MONTHS + _SHORT_MONTHS),
    "day": "[0-9]{1,2}",
}

_COUNT_PATTERN = (
    rf"(?<![0-9])[0-9]++(?:\.[0-9]++)?|(?<![\w-])(?:{'|'.join(_NUMBER_WORDS)})"
)
_DURATION_PATTERN = rf"(?U)(?:{_COUNT_PATTERN})[ -](?:year|month)s?(?!\w)"


def parse_date(text: Column, forms: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first matching format in `forms`, or return null if none matches.

    A format combines literal text with `{year}`, `{month}` or `{month_name}`, and `{day}`, e.g. 'early {year}'.
    Matching ignores case and surrounding spaces. Month names are English, in full or abbreviated to three letters.
    A missing month or day defaults to 1, so the result does not depend on when the job runs.
    """
    text = F.trim(text)
    normalized = F.when(F.lit(False), "")
    for form in forms:
        pattern, groups = _compile_date_format(form)
        year, month, day = (
            f"${groups[part]}" if part in groups else "1"
            for part in ("year", "month", "day")
        )
        replacement = F.lit(f"{year}-{month}-{day}")
        if "month_name" in groups:
            abbr = F.lower(
                F.substring(F.regexp_extract(text, pattern, groups["month_name"]), 1, 3)
            )
            replacement = F.concat_ws(
                "-",
                F.lit(year),
                F.find_in_set(abbr, F.lit(",".join(_SHORT_MONTHS))),
                F.lit(day),
            )
        normalized = normalized.when(
            text.rlike(pattern), F.regexp_replace(text, pattern, replacement)
        )
    return normalized.try_cast("date")


def date_example(form: str) -> str:
    """Return a sample date in the given `parse_date` format. Raises ValueError if the format is invalid."""
    _compile_date_format(form)
    return form.format(year="2021", month="03", month_name="March", day="25")


def _compile_date_format(form: str) -> tuple[str, dict[str, int]]:
    """Return the regex for a date format and the capture group index of each date part."""
    segments = [(literal, part) for literal, part, _, _ in Formatter().parse(form)]
    parts = [part for _, part in segments if part is not None]
    if "year" not in parts or len(set(parts) & _DATE_PARTS.keys()) < len(parts):
        raise ValueError(
            f"The date form {form!r} needs {{year}}, and may name each of {', '.join(_DATE_PARTS)} once."
        )
    pattern = "".join(
        re.escape(literal) + (f"({_DATE_PARTS[part]})" if part else "")
        for literal, part in segments
    )
    return rf"(?iu)^{pattern}\z", {
        part: index for index, part in enumerate(parts, start=1)
    }


def longest_term_months(terms: Column) -> Column:
    """The months of the longest term in a text such as '2 years and 6 months; nine months', or null.

    Terms are separated by semicolons, and the durations within a term add up.
    """

    def to_months(duration: Column) -> Column:
        count = F.regexp_extract(duration, "^[^ -]+", 0)
        word_value = F.nullif(
            F.find_in_set(count, F.lit(",".join(_NUMBER_WORDS))), F.lit(0)
        )
        return F.coalesce(word_value, count.try_cast("double")) * F.when(
            duration.contains("year"), 12
        ).otherwise(1)

    def sum_durations(term: Column) -> Column:
        durations = F.regexp_extract_all(term, F.lit(_DURATION_PATTERN), 0)
        initial = F.lit(None).cast("double")
        return F.aggregate(
            durations,
            initial,
            lambda acc, x: F.coalesce(acc, F.lit(0.0)) + to_months(x),
        )

    return F.array_max(F.transform(F.split(F.lower(terms), ";"), sum_durations))
