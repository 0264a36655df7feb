"""Numeric string parsing and null-safe sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_NUMBER = (
    r"(?U)^\s*+([+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_DOLLAR_FIGURE = r"\$([0-9][0-9,]*+(?:\.[0-9]++)?(?: million)?)"


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def parse_amount(text: Column) -> Column:
    """Parse an amount such as '$1,250.50' as a double, or return null.

    The regex rejects strings that a plain cast would accept, such as 'nan' and '5d'.
    """
    number = F.regexp_extract(F.translate(text, "$,", ""), _DECIMAL_NUMBER, 1)
    return number.try_cast("double")


def dollar_figures(text: Column) -> Column:
    """Extract all dollar amounts, such as '$4,100.50' or '$1.2 million', from lowercase text as doubles."""

    def parse_figure(figure: Column) -> Column:
        amount = F.regexp_replace(figure, "[^0-9.]", "").cast("double")
        return amount * F.when(figure.endswith(" million"), 1e6).otherwise(1.0)

    return F.transform(
        F.regexp_extract_all(text, F.lit(_DOLLAR_FIGURE), 1), parse_figure
    )
