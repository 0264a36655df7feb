"""Test the generic operators against brute-force implementations, using small inputs split across many tasks."""

from collections import Counter, defaultdict
from itertools import accumulate, groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F

from carewalk.operators import copies, graphs
from carewalk.operators.copies import deduplicate_with_counts, expand_copies
from carewalk.operators.graphs import connected_components, propagate_to_sinks
from carewalk.operators.joins import lookup_join
from carewalk.operators.ordering import (
    latest_per_key,
    with_row_numbers,
    with_running_totals,
    top_per_group,
)
from carewalk.operators.spelling import edit_distance_join, fuzzy_match_names
from tests.support import assert_rows_equal, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("", "a")], "x string, y string"
    )
    lookup_df = spark.createDataFrame(
        [(None, "a", 1), ("", "a", 2)], "x string, y string, found int"
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["x", "y"]),
        [("a", None, None), (None, "a", None), ("", "a", 2)],
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["x", "y"], "inner", match_nulls=True),
        [(None, "a", 1), ("", "a", 2)],
    )


def test_lookup_join_matches_int_and_long_keys(spark):
    assert_rows_equal(
        lookup_join(
            spark.range(3),
            spark.range(2).select(F.col("id").cast("int")),
            ["id"],
            "inner",
        ),
        [(0,), (1,)],
    )


def test_lookup_join_allows_aqe_skew_join_with_aggregated_table(spark, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    result = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
        F.sum("count"), F.max("id")
    )
    assert_rows_equal(result, [(30_000**2 + 60_000, 89_999)])
    assert "skew=true" in get_physical_plan(result)


def test_latest_per_key_keeps_whole_rows(spark):
    rows = [
        ("a", 1, 5, "old"),
        ("a", 2, None, None),
        (None, 1, None, "low"),
        (None, 1, 0, "high"),
    ]
    df = spark.createDataFrame(rows, "key string, time int, tie int, value string")
    latest_df = latest_per_key(df, ["key"], ["time", "tie"])
    assert_rows_equal(latest_df, [rows[1], rows[3]])


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("odd", F.col("id") % 2), ["odd"], [F.desc("id")], 2
    )
    assert_rows_equal(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_running_totals_span_partitions_of_skewed_group(spark):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"g{n % 40}"]), n, rng.choice([None, 1, 7]))
        for n in range(600)
    ]
    expected = []
    for _, group_iter in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group_iter)
        totals = list(accumulate(weight or 0 for *_, weight in group))
        for row, total, previous_row in zip(group, totals, [None, *group]):
            expected.append(
                (
                    *row,
                    total,
                    totals[-1],
                    *(previous_row[1:] if previous_row else (None, None)),
                )
            )

    df = spark.createDataFrame(rows, "key string, n int, weight int")
    result = with_running_totals(df, ["key"], ["n"], weight="weight", carry=["weight"])
    assert_rows_equal(
        result.select(
            "key", "n", "weight", "running_total", "group_total", "previous.*"
        ),
        expected,
    )
    partition_assignments = result.select(
        "key", "running_total", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in partition_assignments if row.key == "hot"}) > 1


def test_row_numbers_are_consecutive_in_code_point_order(spark):
    names = [
        f"{prefix}{n}" for prefix in ("a", "B", "é", "ｚ", "😀") for n in range(40)
    ]
    numbered_df = with_row_numbers(
        spark.createDataFrame([(name,) for name in names], "name string"),
        ["name"],
        "number",
        5,
    )
    assert_rows_equal(
        numbered_df,
        [(name, number) for number, name in enumerate(sorted(names), start=5)],
    )


def test_deduplicate_and_expand_round_trip(spark):
    rows = [
        (key,)
        for key, count in [("a", 1), ("b", 4), (None, 5), ("c", 11)]
        for _ in range(count)
    ]
    assert_rows_equal(
        expand_copies(
            deduplicate_with_counts(spark.createDataFrame(rows, "key string")), chunk=4
        ),
        rows,
    )


def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    return min(
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
    )


def test_fuzzy_match_names_matches_brute_force(spark):
    rng = Random(2)
    texts = [
        "".join(letters) for size in range(5) for letters in product("abB", repeat=size)
    ]
    names = [
        (group, text)
        for group in range(4)
        for text in texts[:4] + rng.sample(texts[4:], 30)
    ]
    candidates = [(0, "")] + [
        (group, text) for group in range(3) for text in rng.sample(texts, 6)
    ]

    def find_best_match(group, name):
        matches = [
            (edit_distance(name.lower(), text.lower()), text)
            for candidate_group, text in candidates
            if candidate_group == group
        ]
        return min((match for match in matches if match[0] <= 1), default=(None, None))[
            ::-1
        ]

    input_dfs = [
        spark.createDataFrame(rows, "area int, name string")
        for rows in (names, candidates)
    ]
    assert_rows_equal(
        fuzzy_match_names(*input_dfs, ["area"], "name", F.lower("name")),
        [(*row, *find_best_match(*row)) for row in names],
    )


def test_connected_components_merges_chains_and_hubs_across_chunks(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    shuffled = Random(3).sample(range(100, 220), 120)
    edges = (
        [(n, n + 1) for n in range(60)]
        + list(zip(shuffled, shuffled[1:]))
        + [(300, n) for n in range(301, 380)]
    )
    graph = spark.createDataFrame([*edges, (500, 500), (1, 0)], "src long, dst long")
    labels = connected_components(graph, chunk_edges=8)

    nodes_by_component = defaultdict(list)
    for node, component in labels.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [*range(61)],
        [*range(100, 220)],
        [*range(300, 380)],
        [500],
    ]


def test_propagate_to_sinks_sums_all_paths_in_deep_graph(spark):
    rng = Random(4)
    next_layers = [range(n // 3 * 3 + 3, n // 3 * 3 + 6) for n in range(120)]
    successors = {
        n: rng.sample(layer, rng.choice([0, 1, 1, 2, 2, 3]))
        for n, layer in enumerate(next_layers)
    }
    sink_shares = defaultdict(Counter)
    for node in reversed(range(123)):
        for successor in successors.get(node, []):
            sink_shares[node].update(
                {
                    sink: share / len(successors[node])
                    for sink, share in sink_shares[successor].items()
                }
            )
        sink_shares[node] = sink_shares[node] or Counter({node: 1.0})

    edges = [
        (node // 3, node, successor)
        for node, targets in successors.items()
        for successor in targets or [None]
    ]
    flows = propagate_to_sinks(
        spark.createDataFrame(edges, "layer int, src int, dst int")
    )
    assert_rows_equal(
        flows,
        [
            (node, sink, share)
            for node in successors
            for sink, share in sink_shares[node].items()
        ],
    )


def test_propagate_to_sinks_avoids_cross_product_at_hub(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        graphs, "materialize", lambda df: row_counts.append(df.count()) or df
    )
    edges = [
        edge
        for n in range(1_000)
        for edge in [(0, f"a{n}", "hub"), (1, "hub", f"b{n}"), (2, f"b{n}", "end")]
    ]
    flows = propagate_to_sinks(
        spark.createDataFrame(edges, "layer int, src string, dst string")
    )
    assert_rows_equal(
        flows, [(src, "end", 1.0) for src in {src for _, src, _ in edges}]
    )
    assert row_counts == [1, 1_000]


def test_publish_expanded_rows_shuffles_only_rows_above_copy_threshold(
    spark, output, monkeypatch
):
    shuffled_keys = []
    monkeypatch.setattr(
        copies,
        "spread",
        lambda df: shuffled_keys.extend(df.select("key").collect()) or df,
    )
    counts = {"none": 0, "one": 1, "some": 4, "many": 9}
    counts_df = spark.createDataFrame(counts.items(), "key string, copies long")
    assert_rows_equal(
        copies.publish_expanded_rows(counts_df, output, in_place=4),
        [(key,) for key in Counter(counts).elements()],
    )
    assert shuffled_keys == [("many",)]


def test_edit_distance_join_returns_all_pairs_within_one_edit(spark):
    rng = Random(6)
    left, right = (
        spark.createDataFrame(
            {("".join(rng.choices("ab", k=rng.randrange(7))),) for _ in range(60)},
            [name],
        )
        for name in ("one", "other")
    )
    expected = (
        left.crossJoin(right)
        .selectExpr("*", "levenshtein(one, other) AS distance")
        .filter("distance <= 1")
    )
    assert_rows_equal(edit_distance_join(left, right), expected)


def test_connected_components_reduces_chunk_size_for_long_node_ids(spark, monkeypatch):
    limits = []
    original_contract = graphs._contract_chunks
    monkeypatch.setattr(
        graphs,
        "_contract_chunks",
        lambda edges, limit: limits.append(limit) or original_contract(edges, limit),
    )
    edges = spark.range(2_000).selectExpr(
        "lpad(id, 10000, '0') AS src", "lpad(id div 4 * 4, 10000, '0') AS dst"
    )
    components = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list(F.expr("int(node)"))))
    )
    assert sorted(nodes for _, nodes in components.collect()) == [
        [*range(n, n + 4)] for n in range(0, 2_000, 4)
    ]
    assert max(limits) * 20_000 <= 24 << 20
