"""Pack documents into fixed-length training sequences by concatenating and chunking their token ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewalk.llm.bpe import ByteBpe
from carewalk.llm.ragged import from_binary, to_binary, to_lists
from carewalk.llm.texts import text_or_empty, text_slices
from carewalk.sources.scratch import store

ID_TYPE = np.dtype("<u4")


def pack_documents(
    documents: DataFrame,
    tokenizer: ByteBpe,
    end_id: int,
    sequence_length: int = 2048,
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Concatenate the tokenized documents, each followed by `end_id`, and split every `sequence_length` tokens.

    Returns one boundary record per document segment: `doc_id`, `start` within the document, `length`,
    `doc_tokens`, `sequence_id`, `offset` within the sequence, and `ids` as little-endian 32-bit integers. Only the
    last sequence can be incomplete.

    Documents are ordered by `doc_id` (nulls first), or by its hash if `shuffle_seed` is set. Ties are broken by text
    hash, so the result is independent of partitioning. Every row is packed, including duplicates, and a null or
    empty text produces only `end_id`. Other columns are ignored, and empty input produces empty output.

    The first pass tokenizes each range partition and computes partition-local token offsets. The second pass adds
    each partition's base offset, a prefix sum of the partition totals. Identical rows are interchangeable, so the
    source partition id is the final sort key. This reduces skew by letting a heavily duplicated row span partitions.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive.")
    shuffle_keys = (
        [] if shuffle_seed is None else [F.xxhash64(F.lit(shuffle_seed), "doc_id")]
    )
    tokenized = store(
        documents.select(
            F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
        )
        .orderBy(*shuffle_keys, "doc_id", F.xxhash64("text"), F.spark_partition_id())
        .mapInArrow(
            partial(_tokenize_range, tokenizer, end_id),
            "doc_id long, ids binary, doc_tokens long, before long",
        )
        .withColumn("range", F.spark_partition_id()),
        "tokens",
    )
    # There is one row per first-pass task, so the unpartitioned window and the broadcast are both bounded in size.
    totals = tokenized.groupBy("range").agg(F.sum("doc_tokens").alias("total"))
    base_offsets = totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("base"),
    )
    docs_with_offsets = tokenized.join(F.broadcast(base_offsets), "range").withColumn(
        "first", F.col("base") + F.col("before")
    )
    return _split_at_sequence_boundaries(docs_with_offsets, sequence_length)


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Build one training row per `sequence_id` from `pack_documents`: padded `input_ids`, `n_tokens`, `boundaries`."""

    def unpack_ids(packed: pa.Array) -> pa.Array:
        return to_lists(*from_binary(packed, "<i4"))

    boundary = F.struct("offset", "doc_id", "start", "length")
    sequences = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(boundary.alias("boundary"), "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = F.call_function(
        "rpad", concatenated_ids, F.lit(sequence_length * ID_TYPE.itemsize), padding
    )
    return sequences.select(
        "sequence_id",
        F.arrow_udf(unpack_ids, "array<int>")(padded_ids).alias("input_ids"),
        "n_tokens",
        F.col("pieces.boundary").alias("boundaries"),
    )


def _tokenize_range(
    tokenizer: ByteBpe, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_count = 0
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            ids, offsets = tokenizer.encode(batch["text"][row_slice])
            ids = np.insert(ids.astype(ID_TYPE), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = [
                batch["doc_id"][row_slice],
                to_binary(ids, offsets),
                np.diff(offsets),
                token_count + offsets[:-1],
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "ids", "doc_tokens", "before"]
            )
            token_count += len(ids)


def _split_at_sequence_boundaries(
    docs_with_offsets: DataFrame, sequence_length: int
) -> DataFrame:
    """Split documents at sequence boundaries, using `first` as the global offset of each document's first token."""
    doc_start = F.col("first")
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, sequence_start)
    length = (
        F.least(doc_start + F.col("doc_tokens"), sequence_start + sequence_length)
        - segment_start
    )
    sequence_ids = F.expr(
        f"sequence(first div {sequence_length}, (first + doc_tokens - 1) div {sequence_length})"
    )
    itemsize = ID_TYPE.itemsize
    ids = F.substring(
        "ids",
        ((segment_start - doc_start) * itemsize + 1).cast("int"),
        (length * itemsize).cast("int"),
    )
    return docs_with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        (segment_start - doc_start).alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        ids.alias("ids"),
    )
