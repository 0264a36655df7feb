"""Per-stage and end-to-end tests for the pipeline that turns documents into packed sequences."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carewalk.sources.inputs import resolve_table_location
from carewalk.sources.scratch import store
from tests.llm.support import (
    are_similar,
    brute_force_components,
    random_text,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, read_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_expected_rows(spark):
    rng = Random(0)
    clean = [(doc_id, random_text(rng, 120), "ta") for doc_id in range(60)]
    clean += [
        (60, random_text(rng, 100_000), "ta"),
        (61, random_text(rng, 50), None),
        (None, random_text(rng, 50), "ta"),
    ]
    unknown_language = [
        (70, None, "ta"),
        (71, "", None),
        (72, "12 34", "ta"),
        (73, "中文 中文", None),
    ]
    # The low-quality documents are synthetic.
    low_quality = [
        (80 + i, " ".join(f"{word}$$#" for word in random_text(rng, 80).split()), "ta")
        for i in range(8)
    ]
    duplicates = [
        clean[0],
        (90, clean[1][1], "ta"),
        (91, f"{clean[2][1]} Tane riso.", "ta"),
    ]
    rows = [
        (*row, None, None)
        for row in clean + unknown_language + low_quality + duplicates
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "lang_score", "quality_score"
    )
    docs = docs.withColumn("extras", F.create_map(F.lit("a"), F.lit(1)))

    input_dtypes = docs.dtypes
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        [clean + low_quality + duplicates, clean + duplicates, clean],
    ):
        docs = store(stage(spark, docs, "unused"), name)
        assert docs.dtypes == input_dtypes
        assert_rows_equal(docs.select("doc_id", "text", "lang"), expected)
    pieces = corpus_pipeline.pack(spark, docs, "unused")
    assert_rows_equal(
        pieces.filter("start = 0").select("doc_id"), [row[:1] for row in clean]
    )


@pytest.mark.parametrize("rows", [[], [(None,) * 5]], ids=["empty", "all null"])
def test_empty_or_null_input_returns_no_rows(spark, output, rows):
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        resolve_table_location(output, "documents")
    )
    assert not corpus_pipeline.run(spark, output).collect()


def test_sample_corpus_is_filtered_deduplicated_and_packed_without_gaps(spark):
    input_dir = data_dir("sf0.001")
    pieces = (
        corpus_pipeline.run(spark, input_dir)
        .drop("ids")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        position += piece.length

    retained_ids = {piece.doc_id for piece in pieces}
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_records(input_dir, "documents")
    }
    assert len(retained_ids) > len(text_by_id) / 2
    assert not brute_force_components(
        [get_shingles(text_by_id[doc_id]) for doc_id in retained_ids], are_similar
    )[0]
    assert not retained_ids & {
        row["doc_id"]
        for row in read_records(input_dir, "labels")
        if row["quality"] == 0
    }
