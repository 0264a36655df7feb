"""Parsing of model replies and classification of failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewalk.functions.evaluation import evaluate_once
from carewalk.functions.json_values import parse_single_value, extract_json_object

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Configure the session's variant parser to keep the last value of duplicate keys, which models can emit.

    Required by `parse_replies`. Jobs and reports call this on startup, and `build_session` enables it by default.
    """
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each `reply`, adding its `json_text`, the parsed `record`, and an `error` if there is no record.

    The error is 'call_failed' for a null reply, 'no_json' if there is no pair of braces, and 'bad_json' if
    the extracted text is not exactly one strict JSON object.
    """
    if replies.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise RuntimeError(
            f"Parsing replies needs {_ALLOW_DUPLICATE_KEYS_CONF}; call accept_repeated_keys(spark) first."
        )
    error = (
        F.when(F.col("reply").isNull(), "call_failed")
        .when(F.col("json_text").isNull(), "no_json")
        .when(F.col("record").isNull(), "bad_json")
    )
    return (
        replies.withColumn("json_text", extract_json_object(F.col("reply")))
        .withColumn("record", evaluate_once(parse_single_value(F.col("json_text"))))
        .withColumn("error", error)
    )


def filter_valid_replies(replies: DataFrame) -> DataFrame:
    """Parse the replies and keep those with a non-null `record`."""
    return parse_replies(replies).filter(F.col("record").isNotNull())
