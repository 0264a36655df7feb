"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join `df` to `lookup_df` on `keys`, allowing adaptive query execution (AQE) to split skewed keys in `df`.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise it shuffles both sides and splits skewed
    partitions, including those of `lookup_df` in an inner join. Skew handling requires each side to have its own
    shuffle, which Spark omits for a DataFrame that was just grouped by the join keys. A null-safe comparison on
    one key forces that shuffle, because Spark then partitions by an expression derived from the key.

    Null keys never match unless `match_nulls` is set.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = (
        lookup_df if match_nulls else drop_nulls(lookup_df, keys)
    ).withColumnsRenamed(key_aliases)
    null_safe_keys = keys if match_nulls else keys[-1:]
    conditions = [
        f"`{key}` {'<=>' if key in null_safe_keys else '='} `{alias}`"
        for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df, F.expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys occur in `lookup_df`, tolerating skew on either side."""
    return lookup_join(df, lookup_df.select(*keys).distinct(), keys, "left_semi")


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the Parquet scan."""
    return df.filter(all_not_null(columns))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all `columns` are non-null."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
