"""Registry of report queries, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carewalk.catalogs import queries as catalogs
from carewalk.enforcement import queries as enforcement
from carewalk.plans import queries as plans
from carewalk.providers import queries as providers

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (plans, enforcement, catalogs, providers)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
