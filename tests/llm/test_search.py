"""Tests for BM25 search against a pure-Python reference that scores every document."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from carewalk.llm import search as searching
from carewalk.llm.queries import similar_document_search
from carewalk.llm.ragged import lengths_to_offsets
from carewalk.llm.search import build_index, search
from carewalk.llm.wand import Postings, Queries, top_k
from carewalk.sources.scratch import store
from tests.llm.support import with_conflicting_columns, make_documents_with_ids
from tests.support import assert_rows_equal, data_dir, get_physical_plan, read_records


def count_terms(text):
    return Counter(re.findall(r"[^\W_]+", (text or "").lower()))


def brute_force_search(documents, queries, k):
    doc_term_counts = [
        (doc_id, count_terms(text)) for doc_id, text in documents if doc_id is not None
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    mean_length = sum(counts.total() for _, counts in doc_term_counts) / len(
        doc_term_counts
    )

    def compute_bm25(counts, shared_terms):
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        idf = {
            term: math.log((len(doc_term_counts) + 1) / (doc_freqs[term] + 0.5))
            for term in shared_terms
        }
        return math.fsum(
            idf[term] * counts[term] * 2.2 / (counts[term] + length_norm)
            for term in shared_terms
        )

    rows = []
    for query_id, text in queries:
        query_terms = count_terms(text).keys()
        candidates = [
            (doc_id, counts, query_terms & counts.keys())
            for doc_id, counts in doc_term_counts
        ]
        hits = sorted(
            (-compute_bm25(counts, shared_terms), doc_id)
            for doc_id, counts, shared_terms in candidates
            if shared_terms
        )
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(hits[:k], start=1)
        ]
    return rows


def run(spark, documents, queries, shard_postings=1_000_000, **options):
    index = store(
        build_index(
            with_conflicting_columns(make_documents_with_ids(spark, documents)),
            shard_postings,
        ),
        "index",
    )
    return search(
        index,
        with_conflicting_columns(
            make_documents_with_ids(spark, queries).toDF("query_id", "text"),
            "query",
            "batch",
        ),
        **options,
    )


@pytest.mark.parametrize("k", [1, 10])
def test_pruning_skips_most_documents_without_changing_results(k):
    rng = np.random.default_rng(0)
    n_terms, n_docs = 3_000, 4_000
    term_probs = 0.5 / np.arange(1, n_terms + 1)[:, None] ** 0.7
    impacts = (
        (rng.random((n_terms, n_docs)) < term_probs)
        * np.ceil(-np.log(term_probs))
        * rng.integers(3, 5, n_docs)
    )
    query_term_mask = rng.random((300, n_terms)) < term_probs.T
    doc_ids = rng.permutation(n_docs)

    queries = Queries(
        np.nonzero(query_term_mask)[1],
        lengths_to_offsets(query_term_mask.sum(axis=1)),
        n_terms,
    )
    hits = top_k(
        Postings(*np.nonzero(impacts), impacts[impacts > 0]),
        doc_ids,
        queries,
        k,
        block_size=32,
    )
    scores = query_term_mask @ impacts
    order = np.lexsort((np.broadcast_to(doc_ids, scores.shape), -scores))[:, :k]
    assert (hits.ids == doc_ids[order]).all() and (
        hits.scores == np.take_along_axis(scores, order, 1)
    ).all()
    assert hits.pivots < 0.1 * np.count_nonzero(scores)


def test_sharding_batching_and_tree_merge_preserve_results(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(searching, "_MERGE_WIDTH", 3)
    rng = Random(1)
    vocabulary = [f"t{i}" for i in range(300)]
    weights = [1 / rank for rank in range(1, 301)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 60)))
        for _ in range(300)
    ]
    documents = list(enumerate(texts + [texts[0]] * 150))
    rng.shuffle(documents)
    queries = list(enumerate(texts[:12]))
    hits = run(spark, documents, queries, shard_postings=1, k=7, batch_terms=1_500)
    assert_rows_equal(hits, brute_force_search(documents, queries, 7))


def test_handles_edge_case_rows(spark):
    documents = [
        (1, None),
        (2, ""),
        (3, "Éclair, tea"),
        (3, "Éclair, tea"),
        (None, "tea"),
        (4, "?!"),
    ]
    documents.append((5, "filler " * 500_000 + "needle"))
    queries = [
        (1, None),
        (2, "!"),
        (3, "unheard"),
        (4, "ÉCLAIR éclair"),
        (4, "ÉCLAIR éclair"),
        (None, "needle tea"),
    ]
    assert_rows_equal(
        run(spark, documents, queries), brute_force_search(documents, queries, 10)
    )


@pytest.mark.parametrize(
    ("documents", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])],
)
def test_empty_or_null_input_returns_no_rows(spark, documents, queries):
    assert not run(spark, documents, queries).collect()


def test_indexing_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        build_index(make_documents_with_ids(spark, [(1, "a")]))
    )


def test_similar_document_search_matches_brute_force(spark):
    documents = [
        (row["doc_id"], row["text"])
        for row in read_records(data_dir("sf0.01"), "documents")
    ]
    expected = brute_force_search(
        documents, [row for row in documents if row[0] % 100 == 0], 10
    )
    assert_rows_equal(similar_document_search(spark, data_dir("sf0.01")), expected)


def test_top_k_reuses_score_thresholds_from_previous_shards():
    rng = np.random.default_rng(2)
    impacts = (rng.random((600, 1_000)) < 0.05) * rng.integers(
        1, 3, (600, 1_000)
    ).astype(float)
    query_term_mask = rng.random((300, 600)) < 0.05
    doc_ids = rng.permutation(1_000)
    queries = Queries(
        np.nonzero(query_term_mask)[1],
        lengths_to_offsets(query_term_mask.sum(axis=1)),
        600,
    )
    first_shard, second_shard = (
        Postings(*np.nonzero(half), half[half > 0]) for half in np.hsplit(impacts, 2)
    )

    first_hits = top_k(first_shard, doc_ids[:500], queries, 3)
    merged_hits = top_k(second_shard, doc_ids[500:], queries, 3, earlier=first_hits)
    scores = query_term_mask @ impacts
    order = np.lexsort((np.broadcast_to(doc_ids, scores.shape), -scores))[:, :3]
    assert (merged_hits.ids == doc_ids[order]).all() and (
        merged_hits.scores == np.take_along_axis(scores, order, 1)
    ).all()
    assert (
        merged_hits.pivots - first_hits.pivots
        < top_k(second_shard, doc_ids[500:], queries, 3).pivots / 3
    )
