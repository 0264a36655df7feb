"""Compute exact column profiles and check a table against its data dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from carewalk.functions.numbers import sum_or_zero
from carewalk.operators.joins import drop_nulls
from carewalk.sources.dictionaries import flatten_fields, valid_dictionaries


def profile_against_dictionary(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Profile each field and report whether it appears in `df`, the dictionary's `body`, or both."""
    documented_fields = (
        drop_nulls(
            flatten_fields(valid_dictionaries(dictionary.select("body"))), ["field"]
        )
        .groupBy(F.lower("field").alias("field"))
        .agg(F.min(F.struct("category_pos", "category")).alias("first"))
    )
    presence = (
        F.when(F.col("first").isNull(), "undocumented")
        .when(F.col("n_null").isNull(), "absent")
        .otherwise("both")
    )
    profiles = profile_columns(df)
    return profiles.join(documented_fields, "field", "full").select(
        "field", presence.alias("presence"), "first.category", *profiles.columns[1:]
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column (`field`) with null and distinct counts, plus min, max and mean if numeric.

    A single scan unpivots the columns and counts each distinct value. The shuffle is keyed by value, so
    neither a high-cardinality column nor a very frequent value overloads a task.
    """
    unpivoted = df.select(
        F.posexplode(F.array(*map(_to_profile_value, df.schema))).alias(
            "position", "cell"
        )
    )
    histogram = unpivoted.groupBy("position", "cell.text", "cell.number").count()
    is_null = F.col("text").isNull() & F.col("number").isNull()
    count = F.col("count")
    column_stats = histogram.groupBy("position").agg(
        sum_or_zero(F.when(is_null, count)).alias("n_null"),
        F.count_if(~is_null).alias("n_distinct"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        (F.sum(F.col("number") * count) / F.sum(F.when(~is_null, count))).alias(
            "mean_value"
        ),
    )
    column_names = F.lit([name.lower() for name in df.columns])
    fields = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(column_names).alias("position", "field")
    )
    return (
        fields.join(column_stats, "position", "left")
        .fillna(0, ["n_null", "n_distinct"])
        .drop("position")
    )


def _to_profile_value(field: StructField) -> Column:
    """Build a struct with `number` for arithmetic and `text` for types that a double cannot represent exactly."""
    value = F.col(f"`{field.name}`")
    null_literal = F.lit(None)
    text = null_literal if isinstance(field.dataType, DoubleType | FloatType) else value
    number = value if isinstance(field.dataType, NumericType) else null_literal
    return F.struct(
        text.cast("string").alias("text"), number.cast("double").alias("number")
    )
