"""Block-max WAND over a single shard, vectorized across a batch of queries.

All queries scan the shard's document blocks together. Each query tracks its current top k and uses the lowest of those
scores as its threshold. Each posting list has a maximum impact per block. Blocks are processed in three steps:

1. A query skips the block if the sum of its terms' block maxima is below its threshold.
2. Otherwise, a document is a pivot if the summed upper bounds of its matching terms reach the threshold. Common terms
   are bounded by their block maximum. Other terms have few postings per block, so their exact impacts serve as bounds
   and are accumulated only once, for all queries together.
3. Pivots are fully scored, then rescored exactly if competitive. They raise the threshold for later blocks and shards.

A bound equal to the threshold is not pruned, because ties are broken by ascending ID.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carewalk.llm.ragged import (
    slice_by_weight,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    to_binary,
)

BLOCK_SIZE = 128
# Number of most common terms stored in dense matrices. All other terms are stored in sparse lists.
_MATRIX_TERMS = 256
# Bounds are summed in float32, so inflate them by more than the worst-case rounding error.
_ROUNDING_MARGIN = 1 + 2.0**-12
# Small enough to fit in the CPU cache.
_POSTINGS_BATCH_SIZE = 1 << 16


class Postings(NamedTuple):
    """Concatenated posting lists in term order. An impact is a term's contribution to a document's score."""

    terms: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray


class TopK(NamedTuple):
    """Top document IDs and scores per query, zero-padded to k. `pivots` counts the documents scored."""

    ids: np.ndarray
    scores: np.ndarray
    pivots: int


class Queries:
    """Query term sets, indexed for looking up queries by term. Term IDs must be less than `n_terms`."""

    def __init__(self, terms: np.ndarray, offsets: np.ndarray, n_terms: int) -> None:
        self.count = len(offsets) - 1
        query_ids = parent_indices(offsets)
        common_terms = np.argsort(-np.bincount(terms, minlength=n_terms))[
            :_MATRIX_TERMS
        ]
        self.columns = np.full(n_terms, -1)
        self.columns[common_terms] = np.arange(len(common_terms))
        is_dense = self.columns[terms] >= 0
        self.matrix = np.zeros((self.count, len(common_terms)), dtype=np.float32)
        self.matrix[query_ids[is_dense], self.columns[terms[is_dense]]] = 1
        self.askers = np.bincount(terms[~is_dense], minlength=n_terms)
        self._type = np.min_scalar_type(self.count)
        queries_by_term = query_ids[~is_dense].astype(self._type)[
            np.argsort(terms[~is_dense])
        ]
        self._listed = to_binary(queries_by_term, lengths_to_offsets(self.askers))

    def listed_under(
        self, terms: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated query IDs for the sparse `terms`, and each term's value repeated per query."""
        repeated = np.repeat(values, self.askers[terms])
        return (
            np.frombuffer(
                self._listed.take(pa.array(terms)).buffers()[2],
                self._type,
                len(repeated),
            ),
            repeated,
        )


def top_k(
    postings: Postings,
    doc_ids: np.ndarray,
    queries: Queries,
    k: int,
    block_size: int = BLOCK_SIZE,
    earlier: TopK | None = None,
) -> TopK:
    """Return each query's top `k` documents by the sum of their positive impacts. `doc_ids` maps positions to IDs.

    Pass the result from previous shards as `earlier` to start from its thresholds and get the combined top `k`.
    """
    earlier = earlier or TopK(
        np.zeros((queries.count, k), dtype=np.int64), np.zeros((queries.count, k)), 0
    )
    best_ids = earlier.ids.copy()
    best_scores = earlier.scores.copy()
    n_pivots = earlier.pivots
    for block_start, block in _iter_blocks(postings, queries, block_size):
        thresholds = np.maximum(best_scores[:, -1], np.finfo(float).tiny)
        active_queries = np.flatnonzero(block.ceilings() >= thresholds)
        if not len(active_queries):
            continue
        query_ids, documents, scores, n_block_pivots = block.hits(
            active_queries, thresholds
        )
        n_pivots += n_block_pivots

        candidate_ids = doc_ids[block_start + documents]
        min_scores = thresholds[query_ids]
        is_better = (scores > min_scores) | (
            (scores == min_scores) & (candidate_ids < best_ids[query_ids, -1])
        )
        _merge_hits(
            best_ids,
            best_scores,
            query_ids[is_better],
            candidate_ids[is_better],
            scores[is_better],
        )
    return TopK(best_ids, best_scores, n_pivots)


def _merge_hits(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    query_ids: np.ndarray,
    doc_ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new hits into the top-k arrays in place. `query_ids` identifies the query for each hit."""
    updated_queries = np.flatnonzero(np.bincount(query_ids))
    k = best_ids.shape[1]
    query_ids = np.append(np.repeat(updated_queries, k), query_ids)
    doc_ids = np.append(best_ids[updated_queries], doc_ids)
    scores = np.append(best_scores[updated_queries], scores)
    order = np.lexsort((doc_ids, -scores, query_ids))
    top_indices = order[
        np.searchsorted(query_ids[order], updated_queries)[:, None] + np.arange(k)
    ]
    best_ids[updated_queries], best_scores[updated_queries] = (
        doc_ids[top_indices],
        scores[top_indices],
    )


def _iter_blocks(
    postings: Postings, queries: Queries, block_size: int
) -> Iterator[tuple[int, _Block]]:
    """Yield (first document position, block) for each block that has postings."""
    block_ids = postings.documents // block_size
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )
    for start, stop in pairwise(run_offsets(block_ids[order])):
        terms, documents, impacts = (column[order[start:stop]] for column in postings)
        block_start = int(block_ids[order[start]]) * block_size
        yield block_start, _Block(
            Postings(terms, documents - block_start, impacts), queries
        )


class _Block:
    """The postings and per-term maximum impacts for one block of documents."""

    def __init__(self, postings: Postings, queries: Queries) -> None:
        self._queries = queries
        self._size = int(postings.documents.max()) + 1
        columns = queries.columns[postings.terms]
        is_dense = columns >= 0
        self._listed = Postings(*(column[~is_dense] for column in postings))
        self._matrix = np.zeros((self._size, queries.matrix.shape[1]))
        self._matrix[postings.documents[is_dense], columns[is_dense]] = (
            postings.impacts[is_dense]
        )
        self._matrix_maxima = (self._matrix.max(axis=0) * _ROUNDING_MARGIN).astype(
            np.float32
        )

    def ceilings(self) -> np.ndarray:
        """Return each query's upper bound on the score of any document in this block."""
        starts = run_offsets(self._listed.terms)[:-1]
        maxima = np.maximum.reduceat(self._listed.impacts, starts) * _ROUNDING_MARGIN
        sparse_bounds = np.bincount(
            *self._queries.listed_under(self._listed.terms[starts], maxima),
            self._queries.count,
        )
        return self._queries.matrix @ self._matrix_maxima + sparse_bounds

    def hits(
        self, active_queries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Return the query, document and score of each pivot that may reach its threshold, and the total pivot count."""
        query_matrix = self._queries.matrix
        relaxed_thresholds = (thresholds / _ROUNDING_MARGIN).astype(np.float32)
        relaxed_thresholds = np.maximum(relaxed_thresholds, np.finfo(np.float32).tiny)
        min_sparse_scores = (
            (self._matrix > 0) * -self._matrix_maxima
        ) @ query_matrix.take(active_queries, axis=0).T
        min_sparse_scores += relaxed_thresholds[active_queries]
        impacts_f32 = self._matrix.astype(np.float32)
        query_ids = []
        scores = []
        n_pivots = 0
        for document, sparse_scores in enumerate(self._listed_scores()):
            pivot_queries = active_queries[
                sparse_scores.take(active_queries) >= min_sparse_scores[document]
            ]
            n_pivots += len(pivot_queries)
            rows = query_matrix.take(pivot_queries, axis=0)
            sparse_scores = sparse_scores[pivot_queries]
            (competitive,) = (
                sparse_scores + rows @ impacts_f32[document]
                >= relaxed_thresholds[pivot_queries]
            ).nonzero()
            query_ids.append(pivot_queries[competitive])
            scores.append(
                sparse_scores[competitive] + rows[competitive] @ self._matrix[document]
            )
        documents = np.repeat(np.arange(self._size), list(map(len, query_ids)))
        return np.concatenate(query_ids), documents, np.concatenate(scores), n_pivots

    def _listed_scores(self) -> Iterator[np.ndarray]:
        """Yield the sparse terms' contribution to each query's score, one document at a time."""
        order = np.argsort(
            self._listed.documents.astype(np.min_scalar_type(self._size)), kind="stable"
        )
        terms = self._listed.terms[order]
        impacts = self._listed.impacts[order]
        posting_offsets = lengths_to_offsets(
            np.bincount(self._listed.documents, minlength=self._size)
        )
        match_offsets = lengths_to_offsets(self._queries.askers[terms])[posting_offsets]
        for chunk in slice_by_weight(np.diff(match_offsets), _POSTINGS_BATCH_SIZE):
            posting_slice = slice(
                posting_offsets[chunk.start], posting_offsets[chunk.stop]
            )
            query_ids, values = self._queries.listed_under(
                terms[posting_slice], impacts[posting_slice]
            )
            for start, stop in pairwise(
                (
                    match_offsets[chunk.start : chunk.stop + 1]
                    - match_offsets[chunk.start]
                ).tolist()
            ):
                yield np.bincount(
                    query_ids[start:stop], values[start:stop], self._queries.count
                )
