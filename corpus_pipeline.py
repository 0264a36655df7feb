"""Convert raw documents to training sequences: language filtering, quality filtering, near-deduplication and packing.

Every stage takes `(spark, docs, sf_dir)` and fits any model on its input `docs` only. The first three return a
subset of those rows with all columns unchanged, regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from carewalk.llm.bpe import ByteBpe
from carewalk.llm.languages import filter_by_language, train_language_model
from carewalk.llm.near_duplicates import drop_near_duplicates
from carewalk.llm.packing import assemble_sequences, pack_documents
from carewalk.llm.quality import filter_by_quality, train_quality_model
from carewalk.llm.queries import END_OF_DOCUMENT
from carewalk.session import build_session
from carewalk.sources.inputs import resolve_table_location
from carewalk.sources.scratch import store


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, match no labelled language, or have no language with a 30% share.

    Documents without a `lang` label are filtered by the same rules, and duplicate rows get the same result.
    """
    return filter_by_language(docs, train_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.5, including null and blank texts.

    The score depends only on the text, so duplicate rows get the same result.
    """
    return filter_by_quality(docs, train_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near duplicates.

    Texts without words are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each segment with its position and token ids.

    A null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs, ByteBpe(), END_OF_DOCUMENT)


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = spark.read.parquet(resolve_table_location(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the stages and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session(), args.data), pad_id=END_OF_DOCUMENT
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
