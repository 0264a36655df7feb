"""Helpers for applying vectorized functions to a text column with bounded memory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carewalk.llm.ragged import slice_by_weight

# Bytes of text a task processes at once. Working memory is tens of times larger.
SLICE_BYTES = 2 << 20


def text_or_empty(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about `slice_bytes`, keeping each text intact."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), slice_bytes)


def with_text_columns(
    df: DataFrame,
    text_column: str,
    batch_fn: Callable[[pa.Array], list],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to slices of `text_column` and add its results as the columns defined by `schema_ddl`.

    Only the text column is serialized to Python workers. Existing columns with the same names are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names

    def compute_batch(texts: pa.Array) -> pa.Array:
        parts = [
            pa.StructArray.from_arrays(batch_fn(texts[chunk]), names)
            for chunk in text_slices(texts, slice_bytes)
        ]
        return pa.concat_arrays(parts)

    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    text_udf = F.arrow_udf(compute_batch, schema).asNondeterministic()
    result_column = f"result_{uuid.uuid4().hex}"
    return (
        df.withColumn(result_column, text_udf(text_or_empty(text_column)))
        .withColumns({name: F.col(result_column)[name] for name in names})
        .drop(result_column)
    )


def filter_texts(
    df: DataFrame,
    text_column: str,
    predicate: Callable[[pa.Array], np.ndarray],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the rows whose text satisfies `predicate`, with all columns unchanged."""
    flag = f"accepted_{uuid.uuid4().hex}"
    flagged_df = with_text_columns(
        df,
        text_column,
        lambda texts: [predicate(texts)],
        f"{flag} boolean",
        slice_bytes,
    )
    return flagged_df.filter(flag).drop(flag)
