"""Partition distinct texts into candidate components so that no near-duplicate pair spans two components.

Nearly all texts are at Jaccard distance 1 from each other, and so from any pivot, which makes triangle inequality
pruning ineffective. Prefix filtering prunes these pairs without false negatives. With shingles ordered from rare to
common, two near-duplicate sets must share a shingle in their prefixes. A text whose prefix shingles occur nowhere
else has no near-duplicates. The remaining texts form components connected by shared prefix shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    reduce_lists,
    run_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from carewalk.llm.shingles import Similarity
from carewalk.operators.graphs import connected_components
from carewalk.operators.joins import lookup_join
from carewalk.operators.parallelism import apply_to_groups, spread
from carewalk.sources.scratch import store

# Texts are hash-partitioned into shards, and shingles into buckets. These are the target input bytes for each.
_SHARD_BYTES = 6 << 20
_BUCKET_BYTES = 12 << 20
_MIN_BUCKETS = 512
_ROW_BYTES = 100
_DIGEST_BYTES = 16


def text_digest(text: Column) -> Column:
    """Return the truncated SHA-256 digest used as the join key to the output of `profile_texts`."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, _DIGEST_BYTES)


def profile_texts(texts: DataFrame, rule: Similarity) -> DataFrame:
    """Materialize one row per distinct `text`, with its `node` id, `digest` and `n_shingles`.

    Near-duplicate candidates also retain their `text` and a `prefix` of the prefix shingles shared with other texts.

    All shingles are counted. Each shard sends one packed row of partial counts per bucket and receives one packed
    row of totals. This avoids skew: even a shingle found in a third of all texts costs only one entry per shard.
    """
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 0
    )
    n_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        ceil(total_bytes / _SHARD_BYTES),
    )
    n_buckets = max(_MIN_BUCKETS, ceil(total_bytes / _BUCKET_BYTES))

    sharded_texts = texts.mapInArrow(_deduplicate_partition, "text string").withColumn(
        "shard", F.pmod(F.xxhash64("text"), n_shards)
    )
    shards = spread(sharded_texts, ["shard"]).distinct()
    partial_counts = apply_to_groups(
        shards,
        ["shard"],
        partial(_count_shard_shingles, rule, n_buckets),
        "shard long, bucket long, keys binary, counts binary",
    )
    freq_levels = apply_to_groups(
        partial_counts,
        ["bucket"],
        _sum_bucket_counts,
        "shard long, bucket long, levels binary",
    )
    cogrouped = shards.groupBy("shard").cogroup(freq_levels.groupBy("shard"))
    schema = (
        "node long, digest binary, n_shingles long, prefix array<long>, text string"
    )
    return store(cogrouped.applyInArrow(partial(_profile_shard, rule), schema), "texts")


def find_candidate_components(profiles: DataFrame) -> DataFrame:
    """Return the component id (`region`), `node`, `n_shingles` and `text` of each text, excluding singletons."""
    entries = profiles.select("node", F.explode("prefix").alias("shingle"))
    hubs = (
        entries.groupBy("shingle")
        .agg(F.min("node").alias("hub"), F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    edges = lookup_join(entries, hubs, ["shingle"], "inner").filter("node != hub")
    components = connected_components(
        edges.select("hub", "node").distinct().toDF("src", "dst")
    )
    members = profiles.filter(F.col("text").isNotNull()).join(components, "node")
    return members.select(
        F.col("component").alias("region"), "node", "n_shingles", "text"
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle, since Spark does no map-side combine when repartitioning."""
    for batch in batches:
        yield pa.record_batch({"text": batch["text"].unique()})


def _count_shard_shingles(
    rule: Similarity, n_buckets: int, shard: pa.Table
) -> pa.Table:
    """Count a shard's shingles and pack the counts into one row per bucket.

    A shingle's high bits select its bucket and its low bits form its key. A collision only overestimates frequency.
    """
    shingles = np.sort(rule.sets(shard["text"].combine_chunks())[0])
    run_bounds = run_offsets(shingles)
    distinct_shingles = shingles[run_bounds[:-1]]
    buckets = (distinct_shingles >> np.uint64(32)).astype(np.int64) * n_buckets >> 32
    offsets = run_offsets(buckets)
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(offsets) - 1),
            "bucket": buckets[offsets[:-1]],
            "keys": to_binary(distinct_shingles.astype(np.uint32), offsets),
            "counts": to_binary(np.diff(run_bounds).astype(np.uint32), offsets),
        }
    )


def _sum_bucket_counts(rows: pa.Table) -> pa.Table:
    """Sum each key's counts and quantize the total to a one-byte log-scale level. Level 0 means a single text."""
    keys, offsets = from_binary(rows["keys"].combine_chunks(), np.uint32)
    counts, _ = from_binary(rows["counts"].combine_chunks(), np.uint32)
    _, codes = np.unique(keys, return_inverse=True)
    freq_levels = np.ceil(6 * np.log2(np.bincount(codes, weights=counts))).astype(
        np.uint8
    )
    return rows.select(["shard", "bucket"]).append_column(
        "levels", to_binary(freq_levels[codes], offsets)
    )


def _profile_shard(rule: Similarity, shard: pa.Table, answers: pa.Table) -> pa.Table:
    texts = shard["text"].combine_chunks().sort()
    shingles, offsets = rule.sets(texts)
    freq_levels, _ = from_binary(answers.sort_by("bucket")["levels"].combine_chunks())
    freq_levels = freq_levels[np.unique(shingles, return_inverse=True)[1]]

    set_sizes = np.diff(offsets)
    n_shared = reduce_lists(freq_levels > 0, offsets)
    prefix_lengths = np.where(
        set_sizes > 0, np.maximum(n_shared - rule.least_overlap(set_sizes) + 1, 0), 0
    )
    shared_indices = np.flatnonzero(freq_levels)
    rarest_first = shared_indices[
        np.argsort(
            parent_indices(offsets)[shared_indices] << 8 | freq_levels[shared_indices],
            kind="stable",
        )
    ]
    prefixes = shingles[
        rarest_first[concat_ranges(lengths_to_offsets(n_shared)[:-1], prefix_lengths)]
    ]
    return pa.table(
        {
            "node": (shard["shard"][0].as_py() << 32) + np.arange(len(texts)),
            "digest": [
                hashlib.sha256(text.as_buffer()).digest()[:_DIGEST_BYTES]
                for text in texts
            ],
            "n_shingles": set_sizes,
            "prefix": to_lists(
                prefixes.view(np.int64), lengths_to_offsets(prefix_lengths)
            ),
            "text": pc.if_else(prefix_lengths > 0, texts, None),
        }
    )
