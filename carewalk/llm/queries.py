"""Queries that run each operator, with its production settings, on a full table from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewalk.llm import bpe
from carewalk.llm.captures import assemble_captures
from carewalk.llm.embeddings import near_duplicate_vectors
from carewalk.llm.languages import identify_languages, train_language_model
from carewalk.llm.licenses import scan_licenses
from carewalk.llm.main_text import extract_main_text
from carewalk.llm.near_duplicates import near_duplicate_groups
from carewalk.llm.packing import pack_documents
from carewalk.llm.quality import score_quality, train_quality_model
from carewalk.llm.search import build_index, search
from carewalk.llm.warc import read_records, write_archives
from carewalk.operators.joins import lookup_join
from carewalk.sources.inputs import resolve_table_location
from carewalk.sources.scratch import new_scratch_path, store

END_OF_DOCUMENT = 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on weak labels, and flag those that meet the threshold."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, train_quality_model(documents))
    return scored.select(
        "doc_id",
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).alias("kept"),
    )


def similar_document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus, using the full text of every hundredth document as a query."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    queries = documents.filter("doc_id % 100 = 0").withColumnRenamed(
        "doc_id", "query_id"
    )
    return search(store(build_index(documents), "index"), queries)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of the token IDs and decoded text."""
    tokenizer = bpe.ByteBpe()
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(documents, tokenizer), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license (null if none) and all licenses detected in it."""
    scanned = scan_licenses(
        _table(spark, data_dir, "documents").select("doc_id", "text")
    )
    best_match_columns = [
        F.get("licenses", 0)[name].alias(name)
        for name in ("license", "category", "coverage")
    ]
    return scanned.select("doc_id", *best_match_columns, "licenses")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of every document, using a model trained with a quarter of the documents held out."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = identify_languages(
        documents, train_language_model(documents.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        F.col("lang_score").alias("score"),
        "languages",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9, and keep the first of each group."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back as captures, and return each page's payload size and digest."""
    archives = write_archives(
        _table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    records = read_records(archives).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.col("fields")["page-id"].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.sha1("payload")).alias(
            "payload_digest"
        ),
    )
    payload_record = F.coalesce("original", "response")
    pages = store(
        assemble_captures(records).select(
            "capture_id",
            F.get("metadata", 0)["page_id"].alias("page_id"),
            payload_record["payload_bytes"].alias("payload_bytes"),
            payload_record["payload_digest"].alias("payload_digest"),
            "response.record_type",
            F.col("response.refers_to").alias("original_id"),
        ),
        "pages",
    )
    originals = pages.select(
        F.col("capture_id").alias("original_id"), F.col("page_id").alias("refers_to")
    )
    revisits = lookup_join(
        pages.filter(F.col("original_id").isNotNull()), originals, ["original_id"]
    )
    responses = pages.filter(F.col("original_id").isNull())
    return revisits.unionByName(responses, allowMissingColumns=True).drop(
        "capture_id", "original_id"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return the position and checksum of every piece."""
    pieces = pack_documents(
        _table(spark, data_dir, "documents"), bpe.ByteBpe(), END_OF_DOCUMENT
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(
        _table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(resolve_table_location(data_dir, name))
