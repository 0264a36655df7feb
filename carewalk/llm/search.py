"""Exact top-k BM25 search over a sharded inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.llm.ragged import (
    count_values,
    from_binary,
    from_lists,
    lengths_to_offsets,
    run_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from carewalk.llm.texts import text_or_empty, text_slices, with_text_columns
from carewalk.llm.wand import Postings, Queries, top_k
from carewalk.llm.words import hash_words, split_terms
from carewalk.operators.joins import semi_join
from carewalk.operators.ordering import with_running_totals
from carewalk.sources.scratch import store, materialize_all

_SHARD_COLUMNS = (
    "n_docs long, n_words long, doc_ids array<long>, lengths array<long>, terms array<long>, "
    "frequencies array<long>, postings binary, counts binary"
)
# Upper bound on the per-query memory overhead in a task, expressed as a number of terms.
_QUERY_WEIGHT = 250
# Fan-in of the tree aggregation that merges per-shard results.
_MERGE_WIDTH = 1000
# Impacts are quantized to multiples of this, so sums are exact and identical documents tie across shards.
_IMPACT_UNIT = 2.0**-32


def build_index(documents: DataFrame, shard_postings: int = 3_000_000) -> DataFrame:
    """Build a full-text index of `text` by `doc_id`, with one row per shard. Persist the result before searching.

    Terms are lowercased alphanumeric tokens, stored as 64-bit hashes. Each task indexes its own partition into shards
    of about `shard_postings` postings, which avoids a shuffle and bounds posting lists by the shard size. Shards
    contain no corpus-level statistics, so two indexes can be combined with a union.

    Null or empty texts are indexed as documents with no terms, and duplicate rows as separate documents. Rows with a
    null ID cannot be retrieved and are dropped. Other columns are ignored.
    """
    docs_df = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return docs_df.filter("doc_id IS NOT NULL").mapInArrow(
        partial(_index_partition, shard_postings), _SHARD_COLUMNS
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    batch_terms: int = 5_000_000,
) -> DataFrame:
    """Return the top `k` documents in a persisted index for each (`query_id`, `text`) row of `queries`.

    The output has `query_id`, a 1-based `rank`, `doc_id` and `score`. Ties are broken by ascending ID. The score sums
    `ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))` over the query's
    distinct terms. `N`, `df` and `avgdl` are computed across all shards, so results are independent of sharding.

    A document must match at least one term, so a null or empty query or an empty index produces no rows. Duplicate
    query rows each get their own results, and `query_id` is only passed through.

    Queries are split into batches of at most `batch_terms` terms plus one query. Each batch is sent to all shards.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    n_shards, n_docs, n_words = index.agg(
        F.count("*"), F.sum("n_docs"), F.sum("n_words")
    ).first()
    scoring = _Scoring(k, k1, b, n_docs or 0, n_words / n_docs if n_words else 1.0)
    batched_df = _batch_queries(queries, batch_terms)
    frequencies = store(_document_frequencies(index, batched_df), "frequencies")

    def search_batch(batch_id: int) -> DataFrame:
        batch_df = batched_df.filter(F.col("batch") == batch_id)
        batch_freqs = semi_join(
            frequencies, batch_df.select(F.explode("terms").alias("term")), ["term"]
        )
        batch = _Batch(
            batch_df.select("query", "terms").toArrow(),
            batch_freqs.toArrow().sort_by("term"),
            scoring,
        )
        hits = index.mapInArrow(
            batch.search_shards,
            "query long, shard long, hits array<struct<cost:double,id:long>>",
        )
        return _merge_top_k(hits, k, n_shards)

    n_batches = (batched_df.agg(F.max("batch")).first()[0] or 0) + 1
    hits_df = materialize_all(map(search_batch, range(n_batches)), "hits").join(
        batched_df.select("query", "query_id"), "query"
    )
    ranked_df = hits_df.select("query_id", F.posexplode("hits").alias("place", "hit"))
    return ranked_df.selectExpr(
        "query_id", "place + 1 AS rank", "hit.id AS doc_id", "-hit.cost AS score"
    )


def _count_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms, term frequencies, number of distinct terms and length in words."""
    words = split_terms(texts)
    codes, counts, offsets = count_values(words.codes, words.offsets)
    terms = hash_words(words.vocabulary).view(np.int64)[codes]
    return terms, counts.astype(np.int32), np.diff(offsets), np.diff(words.offsets)


def _index_partition(
    shard_postings: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            buffer.append(
                (batch["doc_id"][chunk].to_numpy(), *_count_terms(batch["text"][chunk]))
            )
            buffer_size += len(buffer[-1][0]) + len(buffer[-1][1])
            if buffer_size >= shard_postings:
                yield _build_inverted_index(*map(np.concatenate, zip(*buffer)))
                buffer, buffer_size = [], 0
    if buffer:
        yield _build_inverted_index(*map(np.concatenate, zip(*buffer)))


def _build_inverted_index(
    ids: np.ndarray,
    terms: np.ndarray,
    counts: np.ndarray,
    n_terms: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    """Build one shard. Ordering documents by descending length gives similar impacts and tight bounds per block."""
    longest_first = np.argsort(-lengths, kind="stable")
    by_document = concat_ranges(
        lengths_to_offsets(n_terms)[longest_first], n_terms[longest_first]
    )
    documents = np.repeat(np.arange(len(ids), dtype=np.int32), n_terms[longest_first])
    terms = terms[by_document]
    counts = counts[by_document]
    by_term = np.argsort(terms, kind="stable")
    posting_offsets = run_offsets(terms[by_term])

    array_columns = {
        "doc_ids": ids[longest_first],
        "lengths": lengths[longest_first],
        "terms": terms[by_term[posting_offsets[:-1]]],
        "frequencies": np.diff(posting_offsets),
    }
    binary_columns = {"postings": documents[by_term], "counts": counts[by_term]}
    return pa.record_batch(
        {"n_docs": [len(ids)], "n_words": [int(lengths.sum())]}
        | {
            name: to_lists(values, np.array([0, len(values)]))
            for name, values in array_columns.items()
        }
        | {
            name: to_binary(values, np.array([0, len(values)]))
            for name, values in binary_columns.items()
        }
    )


def _batch_queries(queries: DataFrame, batch_terms: int) -> DataFrame:
    """Tokenize and batch the queries, materializing `query_id`, `terms`, a surrogate key `query` and `batch`."""

    def extract_terms(texts: pa.Array) -> list[pa.Array]:
        terms, _, n_terms, _ = _count_terms(texts)
        return [to_lists(terms, lengths_to_offsets(n_terms))]

    parsed_df = with_text_columns(
        queries.select("query_id", "text"), "text", extract_terms, "terms array<long>"
    )
    weight = (F.size("terms") + _QUERY_WEIGHT).alias("weight")
    query_key = F.monotonically_increasing_id().alias("query")
    keyed_df = store(
        parsed_df.select("query_id", "terms", weight, query_key), "queries"
    )
    totals_df = with_running_totals(keyed_df, [], ["query"], "weight")
    batch_id = F.expr(f"running_total div {batch_terms}").alias("batch")
    return store(totals_df.select("query_id", "terms", "query", batch_id), "batches")


def _document_frequencies(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the document `frequency` of each query `term`, summed across all shards."""
    per_shard_df = index.select(F.inline(F.arrays_zip("terms", "frequencies"))).toDF(
        "term", "frequency"
    )
    totals_df = per_shard_df.groupBy("term").agg(F.sum("frequency").alias("frequency"))
    return totals_df.join(
        queries.select(F.explode("terms").alias("term")).distinct(), "term", "left_semi"
    )


def _merge_top_k(hits: DataFrame, k: int, n_shards: int) -> DataFrame:
    """Tree-aggregate shard hits into the top `k` per query. `cost` is the negated score, so the best sorts first."""
    top_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias(
        "hits"
    )
    while n_shards > _MERGE_WIDTH:
        n_shards = -(-n_shards // _MERGE_WIDTH)
        hits = hits.groupBy(
            "query", F.pmod(F.xxhash64("shard"), n_shards).alias("shard")
        ).agg(top_hits)
    return hits.groupBy("query").agg(top_hits)


@dataclass(frozen=True)
class _Scoring:
    k: int
    k1: float
    b: float
    n_docs: int
    mean_length: float


class _Batch:
    """A size-bounded batch of queries, with terms dictionary-encoded in hash order."""

    def __init__(
        self, queries: pa.Table, frequencies: pa.Table, scoring: _Scoring
    ) -> None:
        self._scoring = scoring
        self._numbers = queries["query"].to_numpy()
        self._vocabulary = frequencies["term"].to_numpy()
        doc_freqs = frequencies["frequency"].to_numpy()
        self._weights = np.log1p(
            (scoring.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)
        ) * (scoring.k1 + 1)
        terms, offsets = from_lists(queries["terms"].combine_chunks())
        is_indexed = np.isin(terms, self._vocabulary)
        self._terms = np.searchsorted(self._vocabulary, terms[is_indexed]).astype(
            np.int32
        )
        self._offsets = lengths_to_offsets(is_indexed)[offsets]

    def search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per query with its top hits across a partition's shards. `shard` identifies the last shard."""
        queries = Queries(self._terms, self._offsets, len(self._vocabulary))
        best = None
        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            ids = from_lists(shard["doc_ids"])[0]
            best = top_k(
                self._postings(shard), ids, queries, self._scoring.k, earlier=best
            )
        if best is not None:
            is_hit = best.scores > 0
            hits = pa.StructArray.from_arrays(
                [-best.scores[is_hit], best.ids[is_hit]], ["cost", "id"]
            )
            hit_lists = to_lists(hits, lengths_to_offsets(is_hit.sum(axis=1)))
            yield pa.record_batch(
                {
                    "query": self._numbers,
                    "shard": np.full(queries.count, ids[0]),
                    "hits": hit_lists,
                }
            )

    def _postings(self, shard: pa.RecordBatch) -> Postings:
        """Return the shard's posting lists for this batch's terms, with BM25 impacts from corpus-level statistics."""
        terms, frequencies, lengths = (
            from_lists(shard[name])[0] for name in ("terms", "frequencies", "lengths")
        )
        _, codes, term_indices = np.intersect1d(
            self._vocabulary, terms, assume_unique=True, return_indices=True
        )
        positions = concat_ranges(
            lengths_to_offsets(frequencies)[term_indices], frequencies[term_indices]
        )
        documents, counts = (
            from_binary(shard[name], np.int32)[0][positions]
            for name in ("postings", "counts")
        )

        scoring = self._scoring
        codes = np.repeat(codes.astype(np.int32), frequencies[term_indices])
        length_norms = scoring.k1 * (
            1 - scoring.b + scoring.b * lengths / scoring.mean_length
        )
        impacts = counts / (counts + length_norms[documents])
        impacts *= (self._weights / _IMPACT_UNIT)[codes]
        return Postings(codes, documents, np.ceil(impacts) * _IMPACT_UNIT)
