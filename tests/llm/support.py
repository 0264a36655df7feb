"""Test corpus builders and pure-Python reference implementations of the operators. All texts here are synthetic."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carewalk.definitions import load_definition
from carewalk.llm.bpe import DEFAULT_FILE
from carewalk.sources.inputs import resolve_table_location
from tests.support import assert_rows_equal

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = "node key group region digest hash votes range first payload content terms vector a.b c`d".split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names need quoting or may collide with an operator's internal columns."""
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]
        ],
    )


def random_words(rng: Random, count: int, vocabulary: int = 10_000) -> list[str]:
    """Sample `count` words uniformly from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(
    rng: Random, n_words: int, syllables: str = "ta ne ri so mu ka le pi do an er"
) -> str:
    """Generate sentences in a synthetic language whose words are built from `syllables`."""
    syllable_list, sentences = syllables.split(), []
    while n_words > 0:
        length = min(n_words, rng.randint(5, 16))
        words = [
            "".join(rng.choices(syllable_list, k=rng.choice([1, 1, 2, 3, 3, 4])))
            for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + ".")
        n_words -= length
    return " ".join(sentences)


def load_reference_tokenizer() -> Tokenizer:
    """Load the default tokenizer file with the `tokenizers` library."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def get_shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    """Return the set of word shingles in `text`."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> tuple[list[tuple[int, int]], list[int]]:
    """Compare all pairs and return the edges as index pairs, plus the smallest index in each item's component."""
    edges = [
        (i, j)
        for i, j in combinations(range(len(items)), 2)
        if is_linked(items[i], items[j])
    ]
    roots = list(range(len(items)))
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        if min_root != max_root:
            roots = [min_root if root == max_root else root for root in roots]
    return edges, roots


def are_similar(one: set, other: set, percent: int = 75) -> bool:
    """Return whether two shingle sets have at least `percent`% Jaccard similarity. False if `one` is empty."""
    return bool(one) and 100 * len(one & other) >= percent * len(one | other)


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, sf_dir: str, table: str
) -> None:
    """Assert that `result_df` has the same columns and rows as the named query run in DuckDB."""
    with duckdb.connect() as conn:
        conn.read_parquet(resolve_table_location(sf_dir, table)).create_view(table)
        expected = conn.sql(load_definition(query_name))
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
