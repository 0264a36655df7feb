"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labelling functions vote on every text, a label model turns the votes into soft labels, and those train a
linear scorer on hashed features. The scorer also covers texts on which the labelling functions abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.llm.ragged import from_binary, reduce_lists, to_binary
from carewalk.llm.text_signals import FEATURE_BITS, TextProfile
from carewalk.llm.texts import filter_texts, text_or_empty, with_text_columns
from carewalk.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    apply_labeling_functions,
    fit_label_model,
    sigmoid,
)
from carewalk.operators.parallelism import spread

_FEATURE_DTYPE = np.dtype([("slot", np.int32), ("value", np.float32)])
_INITIAL_STEP_SIZE = 1.0
_FEWEST_UPDATES, _FEWEST_EPOCHS = 20_000, 4


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer's `weights` per hashed feature and `bias`, with the `label_model` that produced its labels."""

    weights: np.ndarray
    bias: float
    label_model: LabelModel

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 for a text with no words."""
        profile = TextProfile(texts)
        feature_indices, values, offsets = profile.features()
        return sigmoid(
            self.bias + reduce_lists(self.weights[feature_indices] * values, offsets)
        ) * (profile.n_words > 0)


def train_quality_model(
    documents: DataFrame,
    text_column: str = "text",
    labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_examples: int = 10_000,
) -> QualityModel:
    """Fit the label model on the votes for all texts, and the scorer on at most `max_examples` weakly labelled ones.

    Texts are deduplicated in both steps, so duplicates cannot dominate the corpus. Examples are sampled by text
    hash, and the model does not depend on partitioning. Null and blank texts are ignored; if no other texts
    remain, the model accepts any text that contains words.
    """
    texts = documents.select(text_or_empty(text_column).alias("text")).filter(
        F.col("text").rlike(r"\S")
    )
    texts = texts.withColumn("hash", F.xxhash64("text"))
    # At most 3 ** len(labellers) vote patterns are collected to the driver, regardless of corpus size.
    vote_patterns = (
        with_text_columns(
            texts, "text", partial(_compute_votes, labellers), "votes binary"
        )
        .groupBy("votes")
        .agg(F.count_distinct("hash").alias("texts"))
        .toArrow()
        .sort_by("votes")
    )
    counts = vote_patterns["texts"].to_numpy()
    label_model = fit_label_model(_unpack_votes(vote_patterns, labellers), counts)

    sampled = texts.filter(
        F.pmod("hash", F.lit(max(int(counts.sum()), 1))) < max_examples
    ).distinct()
    featurized = with_text_columns(
        spread(sampled),
        "text",
        partial(_compute_votes_and_features, labellers),
        "votes binary, features binary",
    )
    examples = featurized.drop("text").orderBy("hash").limit(max_examples).toArrow()
    features, offsets = from_binary(
        examples["features"].combine_chunks(), _FEATURE_DTYPE
    )
    labels = label_model.posteriors(_unpack_votes(examples, labellers))
    return QualityModel(*_fit_scorer(features, offsets, labels), label_model)


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace a `quality_score` column that scores each row's full text from 0 to 1.

    Null texts and texts with no words score 0, and identical texts get the same score. Requires no shuffle.
    """
    return with_text_columns(
        documents,
        text_column,
        lambda texts: [model.score(texts)],
        "quality_score double",
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows that score at least `min_score`, without adding a `quality_score` column."""
    return filter_texts(
        documents, text_column, lambda texts: model.score(texts) >= min_score
    )


def _compute_votes(
    labellers: Sequence[LabelingFunction], texts: pa.Array
) -> list[pa.Array]:
    return [_pack_votes(apply_labeling_functions(labellers, TextProfile(texts)))]


def _compute_votes_and_features(
    labellers: Sequence[LabelingFunction], texts: pa.Array
) -> list[pa.Array]:
    profile = TextProfile(texts)
    feature_indices, values, offsets = profile.features()
    features = np.rec.fromarrays([feature_indices, values], dtype=_FEATURE_DTYPE)
    return [
        _pack_votes(apply_labeling_functions(labellers, profile)),
        to_binary(features, offsets),
    ]


def _pack_votes(votes: np.ndarray) -> pa.Array:
    return to_binary(votes.ravel(), np.arange(len(votes) + 1) * votes.shape[1])


def _unpack_votes(table: pa.Table, labellers: Sequence[LabelingFunction]) -> np.ndarray:
    return from_binary(table["votes"].combine_chunks(), np.int8)[0].reshape(
        -1, len(labellers)
    )


def _fit_scorer(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels using SGD with a step size that decays linearly to 0."""
    weights, bias = np.zeros(1 << FEATURE_BITS), 0.0
    n_updates = max(_FEWEST_UPDATES, _FEWEST_EPOCHS * len(labels)) if len(labels) else 0
    for iteration, step_size in enumerate(
        np.linspace(_INITIAL_STEP_SIZE, 0, n_updates)
    ):
        example_index = iteration % len(labels)
        example_features = features[offsets[example_index] : offsets[example_index + 1]]
        step = step_size * (
            labels[example_index]
            - sigmoid(
                bias + weights[example_features["slot"]] @ example_features["value"]
            )
        )
        weights[example_features["slot"]] += step * example_features["value"]
        bias += step
    return weights.astype(np.float32), float(bias)
