"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from carewalk.llm.cosines import screen_tiles, sketch_vectors
from carewalk.llm.embeddings import near_duplicate_vectors
from carewalk.llm.projections import HashFamily
from carewalk.llm.queries import embedding_duplicates
from carewalk.operators.parallelism import apply_to_groups
from tests.llm.support import brute_force_components, with_conflicting_columns
from tests.support import assert_rows_equal, data_dir, read_records


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def brute_force_clusters(vectors):
    similarities = normalize(vectors) @ normalize(vectors).T
    edges, roots = brute_force_components(
        range(len(vectors)), lambda i, j: similarities[i, j] >= 0.9
    )
    degrees = np.bincount(
        np.array(edges, dtype=int).ravel(), minlength=len(vectors)
    ).tolist()
    return [(i, degrees[i], root, i == root) for i, root in enumerate(roots)]


@pytest.mark.parametrize("block_size", [40, 1500])
def test_clusters_chains_and_skewed_group_match_brute_force(
    spark, many_tasks, block_size
):
    rng = np.random.default_rng(0)
    centres = normalize(rng.standard_normal((100, 32)))
    neighbours = rotate_vectors(rng, centres[:60], 0.93)
    cluster = rotate_vectors(rng, np.repeat(centres[-1:], 100, axis=0), 0.99)
    vectors = np.vstack(
        [
            centres,
            7 * neighbours,
            rotate_vectors(rng, neighbours, 0.93),
            cluster,
            cluster[:20],
            centres[:10],
        ]
    )
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    result_df = near_duplicate_vectors(
        embeddings_df, recall=0.9999, block_size=block_size
    )
    assert_rows_equal(result_df, brute_force_clusters(vectors))


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    rng, row_counts = np.random.default_rng(3), []
    cluster = rotate_vectors(
        rng, np.repeat(normalize(rng.standard_normal((1, 16))), 2_000, axis=0), 0.999
    )

    def spy_apply_to_groups(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return apply_to_groups(tiles_df, *args)

    monkeypatch.setattr("carewalk.llm.embeddings.apply_to_groups", spy_apply_to_groups)
    result_df = near_duplicate_vectors(
        make_embeddings(spark, enumerate(cluster.tolist())), block_size=200
    )
    assert_rows_equal(result_df, [(i, 1_999, 0, i == 0) for i in range(2_000)])
    assert row_counts == [
        2_000 * HashFamily.plan(2_000, 0.9, 0.99, 200 // 3, 0).tables,
        0,
    ]


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    centres = normalize(rng.standard_normal((1_000, 64)))
    vectors = np.vstack(
        [
            centres,
            rotate_vectors(rng, centres[:500], 0.900001),
            rotate_vectors(rng, centres[500:], 0.899999),
        ]
    )
    duplicates = (
        near_duplicate_vectors(make_embeddings(spark, enumerate(vectors.tolist())))
        .filter("NOT kept")
        .collect()
    )
    assert all(
        row.component_id == row.vec_id - 1_000 < 500 and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) >= 0.97 * 500


@pytest.mark.parametrize("dimensions", [2, 64, 1_536])
def test_sketch_filter_keeps_pairs_at_threshold_and_drops_distant_pairs(dimensions):
    rng = np.random.default_rng(4)
    centres = normalize(rng.standard_cauchy((400, dimensions)))
    vectors = np.vstack(
        [
            centres,
            rotate_vectors(rng, centres[:200], 0.9),
            rotate_vectors(rng, centres[200:], 0.6),
        ]
    )
    nodes = np.arange(800)
    columns = {
        "node": nodes,
        "group": nodes,
        "bucket": nodes % 400,
        "sketch": sketch_vectors(pa.array(list(vectors))),
    }
    candidates = screen_tiles(
        0.9, pa.table(columns | dict.fromkeys(["low", "high", "slice"], 0 * nodes))
    )
    assert sorted(candidates["node"].to_pylist()) == [*range(200), *range(400, 600)]


def test_larger_tables_get_finer_buckets_at_same_recall():
    rng = np.random.default_rng(2)
    centres = normalize(rng.standard_normal((2_000, 64)))
    neighbours = rotate_vectors(rng, centres, 0.9)
    unrelated = rotate_vectors(rng, centres, 0)
    collision_rates = []
    for n_vectors in (10**3, 10**5, 10**8):
        get_buckets = HashFamily.plan(
            n_vectors, 0.9, recall=0.99, bucket_size=500, seed=0
        ).buckets
        assert (get_buckets(centres) == get_buckets(neighbours)).any(
            axis=1
        ).mean() >= 0.98
        collision_rates.append((get_buckets(centres) == get_buckets(unrelated)).mean())
    assert collision_rates[0] > 5 * collision_rates[1] > 100 * collision_rates[2]


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (None, [3e300, 4e300]),
        (21, [3e-300, 4e-300]),
        (22, [3.0, 4.0, 0.0]),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(
            make_embeddings(spark, [*enumerate(invalid), *rows]), "kept", "copies"
        )
    )
    expected = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
        (22, 0, 22, True),
    ]
    assert_rows_equal(
        result_df, [(i, 0, i, True) for i in range(len(invalid))] + expected
    )


def test_empty_input_returns_no_rows(spark):
    assert not near_duplicate_vectors(make_embeddings(spark, [])).collect()


def test_embedding_duplicates_query_matches_brute_force(spark):
    rows = sorted(
        read_records(data_dir("sf0.01"), "embeddings"), key=lambda row: row["vec_id"]
    )
    assignments = brute_force_clusters(np.array([row["embedding"] for row in rows]))
    expected = [
        (rows[i]["vec_id"], n_links, rows[root]["vec_id"], is_kept)
        for i, n_links, root, is_kept in assignments
    ]
    assert_rows_equal(embedding_duplicates(spark, data_dir("sf0.01")), expected)
