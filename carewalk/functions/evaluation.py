"""Helpers to avoid repeated evaluation of Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so downstream filters cannot inline it. Must be a top-level column of a `select`.

    Predicate pushdown copies a column's expression into each pushed filter, which repeats expensive
    parsing. Spark does not push a filter below the generator that produces the column.
    """
    return F.explode(F.array(expression))
