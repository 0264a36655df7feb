"""Test BPE encoding and decoding against the `tokenizers` library."""

import os
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carewalk.llm.bpe import ByteBpe, decode, encode
from carewalk.llm.merge_tree import Merges
from carewalk.llm.queries import token_round_trip
from carewalk.llm.ragged import from_lists, to_lists
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    load_reference_tokenizer,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, get_physical_plan, read_records

OWN = ByteBpe()
LIBRARY = load_reference_tokenizer()
FRAGMENTS = [
    *" \n\t'stdmrevlSé1٣²!.\xa0　\x85\x1c\0😀中́",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|endo",
]


def assert_matches_reference_tokenizer(texts):
    ids = to_lists(*OWN.encode(pa.array(texts)))
    assert ids.to_pylist() == [
        encoding.ids
        for encoding in LIBRARY.encode_batch(texts, add_special_tokens=False)
    ]
    assert OWN.decode(ids).to_pylist() == texts


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=1))
def test_arbitrary_text_matches_reference(texts):
    assert_matches_reference_tokenizer(texts)


def test_whitespace_contractions_and_special_tokens_match_reference():
    rng = Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert_matches_reference_tokenizer([*texts, "it'", "s", "<|endof", "text|>"])


def test_unicode_code_points_match_reference():
    code_points = [
        code_point
        for code_point in range(1, 0x32400, 7)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    assert_matches_reference_tokenizer(
        [f"{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points]
    )


def test_long_pretokens_match_reference():
    letters = "".join(Random(1).choices("etaoinsh", k=30_000))
    assert_matches_reference_tokenizer(
        ["a" * 100_001, letters, " " * 5_000 + "x", "=" * 4_097]
    )


@pytest.mark.parametrize("copies", [1, 50])
def test_merges_leftmost_lowest_rank_pair_first(copies):
    merges = Merges(
        *np.array([(2, 3, 10), (1, 1, 11), (1, 2, 12), (1, 10, 13)]).T.copy()
    )
    pretokens = pa.array([[1, 1, 1], [1, 2, 3], [1, 1, 2, 3], [4]] * copies)
    assert (
        to_lists(*merges.apply(*from_lists(pretokens))).to_pylist()
        == [[11, 1], [13], [11, 10], [4]] * copies
    )


def test_decoding_partial_utf8_sequences_matches_reference():
    rng = Random(2)
    id_lists = [
        [rng.choice([rng.randrange(94, 256), 50_256, 60_000]) for _ in range(9)]
        for _ in range(2_000)
    ]
    assert OWN.decode(pa.array(id_lists)).to_pylist() == LIBRARY.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_handles_edge_case_rows(spark):
    texts = [None, "", "same", "same", "long words " * 300_000]
    decoded_df = decode(
        encode(
            with_conflicting_columns(
                make_documents(spark, texts), "token_ids", "decoded"
            ),
            OWN,
        ),
        OWN,
    )
    assert decoded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "token_ids",
        "decoded",
    ]
    assert_rows_equal(
        decoded_df.select("doc_id", "decoded"),
        [(i, text or "") for i, text in enumerate(texts)],
    )
    assert "Exchange" not in get_physical_plan(decoded_df)

    token_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 64],)], "token_ids array<long>"
    )
    assert_rows_equal(decode(token_ids_df, OWN).select("decoded"), [("",), ("a",)])
    assert not decode(encode(make_documents(spark, []), OWN), OWN).collect()


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert decode(encode(invalid_df, OWN), OWN).first().decoded == "a�b"


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_round_trip_query_matches_reference(spark):
    expected = []
    for row in read_records(data_dir("sf0.01"), "documents"):
        ids = LIBRARY.encode(row["text"] or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), LIBRARY.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *[sha256(text.encode()).hexdigest() for text in hash_inputs],
            )
        )
    assert_rows_equal(token_round_trip(spark, data_dir("sf0.01")), expected)
