"""Tests for sequence packing against a pure-Python reference that splits the concatenated token IDs."""

import zlib
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from carewalk.llm.bpe import ByteBpe
from carewalk.llm.packing import assemble_sequences, pack_documents
from carewalk.llm.queries import packed_pieces
from tests.llm.support import (
    make_documents,
    load_reference_tokenizer,
    random_text,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import assert_rows_equal, data_dir, read_records

TOKENIZER = ByteBpe()
LIBRARY = load_reference_tokenizer()


def expected_pieces(rows, sequence_length):
    pieces, position = [], 0
    for doc_id, text in rows:
        token_ids = [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(token_ids):
            sequence_id, offset = divmod(position, sequence_length)
            piece = token_ids[start : start + sequence_length - offset]
            pieces.append(
                (
                    doc_id,
                    start,
                    len(piece),
                    len(token_ids),
                    sequence_id,
                    offset,
                    np.array(piece, "<u4").tobytes(),
                )
            )
            start = start + len(piece)
            position = position + len(piece)
    return pieces


@pytest.mark.parametrize("sequence_length", [1, 16])
def test_packs_in_doc_id_order_regardless_of_partitioning(
    spark, many_tasks, sequence_length
):
    rng = Random(0)
    rows = [
        (None, "no id"),
        (0, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, " a" * 31),
        (4, random_text(rng, 2_000)),
    ]
    rows += [(doc_id, random_text(rng, rng.randrange(30))) for doc_id in range(5, 80)]
    documents = with_conflicting_columns(
        make_documents_with_ids(spark, rng.sample(rows, len(rows))), "ids", "offset"
    )
    assert_rows_equal(
        pack_documents(documents, TOKENIZER, 1, sequence_length),
        expected_pieces(rows, sequence_length),
    )


def test_heavily_duplicated_row_does_not_skew_partitions(spark, many_tasks):
    documents = spark.range(1600, numPartitions=16).selectExpr(
        "id div 1500 AS doc_id", "'one and the same' AS text"
    )
    pieces = pack_documents(documents, TOKENIZER, 1, 16)
    assert max(pq.read_metadata(file).num_rows for file in pieces.inputFiles()) <= 400
    assert_rows_equal(pieces, expected_pieces(documents.collect(), 16))


def test_sequences_are_padded_and_include_document_boundaries(spark):
    pieces = pack_documents(
        make_documents(spark, ["a b", "c d e f g"]), TOKENIZER, 1, sequence_length=4
    )
    a, b, c, d, e, f, g = (
        LIBRARY.encode(word).ids[0] for word in ["a", " b", "c", " d", " e", " f", " g"]
    )
    assert sorted(
        assemble_sequences(pieces, pad_id=50_256, sequence_length=4).collect()
    ) == [
        (0, [a, b, 1, c], 4, [(0, 0, 0, 3), (3, 1, 0, 1)]),
        (1, [d, e, f, g], 4, [(0, 1, 1, 4)]),
        (2, [1, 50_256, 50_256, 50_256], 1, [(0, 1, 5, 1)]),
    ]


def test_shuffle_seed_reorders_whole_documents(spark):
    texts = [f"text number {i}" for i in range(40)]
    pieces = pack_documents(
        make_documents(spark, texts), TOKENIZER, 1, 8, shuffle_seed=3
    ).collect()
    order = list(
        dict.fromkeys(
            row.doc_id
            for row in sorted(pieces, key=lambda row: (row.sequence_id, row.offset))
        )
    )
    assert order != sorted(order) == list(range(40))
    assert_rows_equal(
        pieces, expected_pieces([(doc_id, texts[doc_id]) for doc_id in order], 8)
    )


def test_handles_empty_input(spark):
    pieces = pack_documents(make_documents(spark, []), TOKENIZER, 1)
    assert not pieces.collect() and not assemble_sequences(pieces, 0).collect()


def test_packed_pieces_matches_reference(spark):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_records(data_dir("sf0.01"), "documents")
    )
    expected = [
        (*piece[:3], zlib.crc32(piece[6]), *piece[3:6])
        for piece in expected_pieces(rows, 2048)
    ]
    assert_rows_equal(packed_pieces(spark, data_dir("sf0.01")), expected)
