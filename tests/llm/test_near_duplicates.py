"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from carewalk.llm.islands import find_candidate_components, profile_texts
from carewalk.llm.metric_join import metric_join
from carewalk.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_texts,
)
from carewalk.llm.queries import document_duplicates
from carewalk.llm.shingles import Similarity
from carewalk.llm.voronoi import (
    ShingleSpace,
    assign_cells,
    choose_pivots,
    join_recursively,
)
from tests.llm.support import (
    are_similar,
    assert_matches_reference_sql,
    make_documents,
    brute_force_components,
    random_words,
    get_shingles,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import assert_rows_equal, data_dir


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.random()}"
    return words


def make_overlapping_texts(seed):
    """Generate a mix of sliding-window chains, near-threshold clusters, texts sharing a passage and unrelated texts."""
    rng = Random(seed)
    source_words = random_words(rng, 700)
    passage = random_words(rng, 30)
    texts = [source_words[start : start + 60] for start in rng.sample(range(640), 110)]
    for base in (random_words(rng, 80) for _ in range(3)):
        texts += [apply_random_edits(rng, base, rng.randrange(4)) for _ in range(25)]
    texts += [passage + random_words(rng, rng.randrange(12)) for _ in range(40)]
    texts += [random_words(rng, rng.randint(1, 9), vocabulary=2) for _ in range(30)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (90, 2), (50, 3), (100, 1)])
@pytest.mark.parametrize("seed", range(3))
def test_local_recursive_join_matches_brute_force(seed, percent, width):
    texts = make_overlapping_texts(seed)
    pairs, roots = brute_force_components(
        [get_shingles(text, width) for text in texts],
        lambda a, b: are_similar(a, b, percent),
    )
    space = ShingleSpace(pa.array(texts), Similarity(percent / 100, width))
    singletons = np.arange(len(texts))

    assert {
        tuple(sorted(edge[:2]))
        for edge in join_recursively(space, singletons, every_pair=True)
    } == set(pairs)
    forest = [
        tuple(sorted(edge[:2]))
        for edge in join_recursively(space, singletons, every_pair=False)
    ]
    assert len(forest) == len(texts) - len(set(roots))
    assert (
        brute_force_components(
            singletons, lambda a, b, edges=frozenset(forest): (a, b) in edges
        )[1]
        == roots
    )


def test_voronoi_cells_reduce_comparisons_and_cover_all_similar_pairs():
    texts = make_overlapping_texts(0)
    members = np.arange(len(texts))
    similarity = Similarity()
    cells = assign_cells(
        choose_pivots(
            members,
            ShingleSpace(pa.array(texts), similarity).ruler(members),
            similarity.radius,
        ),
        similarity.radius,
    )
    assert (
        np.square(cells.sum(axis=1)).sum() < len(texts) ** 2 / 2
        and cells.sum(axis=0).max() > 1
    )
    pairs, _ = brute_force_components(
        [get_shingles(text) for text in texts], are_similar
    )
    assert all((cells[:, a] & cells[:, b]).any() for a, b in pairs)


@pytest.mark.parametrize("region_size", [16, 1000])
def test_groups_match_brute_force(spark, many_tasks, region_size):
    texts = make_overlapping_texts(3)
    shingles = [get_shingles(text) for text in texts]
    groups = near_duplicate_groups(
        make_documents(spark, texts), region_size=region_size
    )
    assert_rows_equal(
        groups,
        zip(
            range(len(texts)),
            map(len, shingles),
            brute_force_components(shingles, are_similar)[1],
        ),
    )


def test_finds_all_similar_pairs_of_distinct_texts_when_regions_are_split(spark):
    texts = sorted(set(make_overlapping_texts(4)))
    shingles = [get_shingles(text) for text in texts]
    pairs, members = find_similar_texts(
        make_documents(spark, texts * 2), region_size=24
    )
    index_by_text_id = {
        row.text_id: row.doc_id % len(texts) for row in members.collect()
    }
    assert len(index_by_text_id) == len(texts)
    assert_rows_equal(
        [
            (*sorted([index_by_text_id[a], index_by_text_id[b]]), similarity)
            for a, b, similarity in pairs.collect()
        ],
        [
            (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
            for a, b in brute_force_components(shingles, are_similar)[0]
        ],
    )


def test_large_near_duplicate_group_emits_about_one_edge_per_text(spark):
    rng = Random(5)
    base = random_words(rng, 150)
    texts = [" ".join(apply_random_edits(rng, base, 1)) for _ in range(3_000)] + [
        " ".join(apply_random_edits(rng, base, 5))
    ]
    candidates = find_candidate_components(
        profile_texts(make_documents(spark, texts).select("text"), Similarity())
    )
    assert (
        2_999
        <= metric_join(
            candidates, Similarity(), every_pair=False, region_size=200
        ).count()
        < 3_100
    )


def test_groups_texts_that_each_exceed_region_size(spark):
    rng = Random(8)
    base = random_words(rng, 6_000)
    texts = [
        " ".join(words)
        for words in (
            base,
            apply_random_edits(rng, base, 100),
            base[:4_700],
            base[1_300:],
            base[2_400:],
        )
    ]
    shingles = [get_shingles(text) for text in texts]
    groups = near_duplicate_groups(make_documents(spark, texts), region_size=3)
    assert_rows_equal(
        groups,
        zip(
            range(len(texts)),
            map(len, shingles),
            brute_force_components(shingles, are_similar)[1],
        ),
    )


def test_only_texts_sharing_rare_shingles_are_join_candidates(spark):
    rng = Random(6)
    boilerplate = random_words(rng, 30)
    texts = [" ".join(boilerplate + random_words(rng, 40)) for _ in range(200)]
    profiles = profile_texts(
        make_documents(spark, [*texts, *texts, f"{texts[0]} more"]).select("text"),
        Similarity(),
    )
    assert {row.text for row in find_candidate_components(profiles).collect()} == {
        texts[0],
        f"{texts[0]} more",
    }


LONG_TEXT = " ".join(random_words(Random(7), 200_000, vocabulary=10**9))
EDGE_CASE_ROWS = [
    (1, None, 0, 1),
    (2, "", 0, 2),
    (3, " \t\r\n\v\f", 0, 3),
    (4, " \t\r\n\v\f", 0, 4),
    (5, "Two words", 1, 5),
    (5, "Two words", 1, 5),
    (6, " TWO\nwords ", 1, 5),
    (7, "two\xa0words", 1, 7),
    (8, "É", 1, 8),
    (9, "é", 1, 9),
    (10, "a b c d e f g", 3, 10),
    (None, "a b c d e f g h", 4, 10),
    (11, "a b c d e f g h i", 5, 10),
    (None, "without any id", 1, None),
    (12, "la " * 5, 1, 12),
    (13, "la " * 500, 1, 12),
    (15, LONG_TEXT, 199_996, 14),
    (14, f"x {LONG_TEXT}", 199_997, 14),
]


def test_handles_edge_case_rows(spark):
    documents = with_conflicting_columns(
        make_documents_with_ids(spark, [row[:2] for row in EDGE_CASE_ROWS]),
        "n_shingles",
        "component_id",
    )
    assert_rows_equal(
        near_duplicate_groups(documents),
        [(doc_id, *expected) for doc_id, _, *expected in EDGE_CASE_ROWS],
    )

    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_rows_equal(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 4, 5, 7, 8, 9, 10, None, 12, 14)],
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_or_null_input(spark, texts):
    assert_rows_equal(
        near_duplicate_groups(make_documents(spark, texts)), [(0, 0, 0)] * len(texts)
    )


def test_document_duplicates_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_reference_sql(
        document_duplicates(spark, input_dir),
        "document_duplicates",
        input_dir,
        "documents",
    )
