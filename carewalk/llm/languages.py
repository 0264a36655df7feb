"""Language identification for documents that may mix several languages.

A word's likelihood in each language is estimated from its character n-grams. Each document is modelled as a mixture
of languages, and `mixtures` infers which ones are present.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.llm.mixtures import Evidence, select_languages
from carewalk.llm.ragged import count_values, lengths_to_offsets, reduce_lists, to_lists
from carewalk.llm.texts import (
    SLICE_BYTES,
    filter_texts,
    text_or_empty,
    text_slices,
    with_text_columns,
)
from carewalk.llm.words import (
    code_points,
    hash_windows,
    map_characters,
    mix_hashes,
    split_terms,
)

UNDETERMINED = "und"
# The model takes 1.3 MB per language and is shipped to every task.
MAX_LANGUAGES = 256

_MAX_NGRAM_ORDER = 4
# Unigrams have dedicated slots, longer n-grams use feature hashing, and the last slot is a sentinel for no n-gram.
_LETTER_SLOTS, _HASH_BITS = 1 << 16, 18
_NO_NGRAM_SLOT = _LETTER_SLOTS + (1 << _HASH_BITS)
# Smoothing weight of the background distribution (the mean over all languages).
_BACKGROUND_SHARE = 0.01
# Floor on a word's likelihood relative to its most likely language, since any word may be a name or a loanword.
_MIN_LIKELIHOOD = 1e-5
# Minimum probability for an n-gram to count as known in a language, set high enough to exclude training noise.
_KNOWN_NGRAM_THRESHOLD = 1e-6
_OUTPUT_SCHEMA = "lang_pred string, lang_score double, languages array<struct<lang:string,share:double>>"


@dataclass(frozen=True)
class LanguageModel:
    """The sorted `languages`, their `log_probabilities` by slot, and a mask of the letters seen in training.

    `typical_fits` holds the expected fraction of known 3- and 4-grams in unseen text for each language.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    known_letters: np.ndarray
    typical_fits: np.ndarray


def train_language_model(
    documents: DataFrame, text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Train a character n-gram model on labelled texts. Rows with a null label or no letters are ignored.

    Counts are pre-aggregated within each task, and only the totals per language and slot are collected to the driver.
    """
    label = F.col(label_column).cast("string")
    labelled = documents.select(
        label.alias("lang"), text_or_empty(text_column).alias("text")
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values.")
    totals = (
        labelled.mapInArrow(_count_ngrams, "lang string, slot long, count double")
        .groupBy("lang", "slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), _NO_NGRAM_SLOT + 1), dtype=np.float32)
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["slot"].to_numpy()
    ] = totals["count"].to_numpy()

    typical_fits = np.array(
        [_estimate_typical_fit(language_counts) for language_counts in counts]
    )
    counts /= counts.sum(axis=1, keepdims=True)
    background = counts.sum(axis=0) / max(len(languages), 1)
    # Slots unseen in every language get probability 1, so they do not affect the log likelihood.
    counts += np.where(background > 0, _BACKGROUND_SHARE * background, 1)
    return LanguageModel(
        tuple(languages.to_pylist()),
        np.log(counts),
        background[:_LETTER_SLOTS] > 0,
        typical_fits,
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    penalty: float = 4.0,
) -> DataFrame:
    """Identify each document's languages from its full text, without a shuffle. Adds or replaces these columns:

    - `languages`: each detected `lang` with its `share` of the words, in descending order of share.
    - `lang_pred`: the dominant language. Ties are broken alphabetically.
    - `lang_score`: the product of its share, its confidence and the fraction of letters known to the model (0 to 1).

    The result is "und", 0 and an empty list if the text is null or has no letters, or if the model has no languages.
    `penalty` is the log-likelihood cost of each additional language, so larger values favour fewer languages.
    """
    predict = partial(_identify_slice, model, penalty)
    return with_text_columns(
        documents, text_column, predict, _OUTPUT_SCHEMA, _slice_bytes(model)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = 0.25,
    penalty: float = 4.0,
    min_share: float = 0.3,
    min_fit: float = 0.7,
) -> DataFrame:
    """Keep rows, unchanged, whose text is in the model's languages and has a dominant one. Each text must have:

    - A `lang_score` of at least `min_score`. This rejects texts that are null, have no letters or use unknown scripts.
    - At least `min_share` of its words in one language. By default, a mix of up to three languages always passes,
      while an even mix of more does not.
    - At least `min_fit` times the typical fraction of known n-grams for its languages. This rejects gibberish and
      unseen languages in known scripts, unless they are closely related to a trained one or too short to classify.

    If the model has no languages, every text that contains a letter is kept.
    """
    if not model.languages:
        return documents.filter(text_or_empty(text_column).rlike(r"\p{L}"))

    def meets_thresholds(texts: pa.Array) -> np.ndarray:
        word_counts = _count_words(texts)
        shares, scores = _infer(model, penalty, word_counts)
        meets_min_fit = _compute_fit_upper_bounds(model, word_counts) >= min_fit * (
            shares * model.typical_fits
        ).sum(axis=1)
        return (scores >= min_score) & (shares.max(axis=1) >= min_share) & meets_min_fit

    return filter_texts(documents, text_column, meets_thresholds, _slice_bytes(model))


class _WordCounts(NamedTuple):
    """Each text's distinct words, as `codes` into the `vocabulary`, and their `counts`."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def _slice_bytes(model: LanguageModel) -> int:
    """Return the slice size in bytes, scaled down because memory grows with word count times language count."""
    return 8 * SLICE_BYTES // max(8, len(model.languages))


def _compute_ngram_slots(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram slots of the space-padded words, indexed by order and start position, and the word offsets."""
    points, offsets = code_points(pc.binary_join_element_wise(" ", vocabulary, " ", ""))
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(points))
    slots = [np.where(points == ord(" "), _NO_NGRAM_SLOT, points % _LETTER_SLOTS)]
    for order in range(2, _MAX_NGRAM_ORDER + 1):
        hashes = mix_hashes(hash_windows(points.astype(np.uint64), order)) >> np.uint64(
            64 - _HASH_BITS
        )
        slots.append(
            np.where(remaining_chars >= order, _LETTER_SLOTS + hashes, _NO_NGRAM_SLOT)
        )
    return np.array(slots, dtype=np.int32), offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_NO_NGRAM_SLOT + 1))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in text_slices(texts):
                words = split_terms(texts[text_slice], "LM")
                slots, offsets = _compute_ngram_slots(words.vocabulary)
                weights = np.repeat(
                    np.bincount(words.codes, minlength=len(words.vocabulary)),
                    np.diff(offsets),
                )
                for order_slots in slots:
                    totals[language] += np.bincount(
                        order_slots, weights, _NO_NGRAM_SLOT + 1
                    )
    for language, counts in totals.items():
        slots = np.flatnonzero(counts[:_NO_NGRAM_SLOT])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(slots)),
                "slot": slots,
                "count": counts[slots],
            }
        )


def _estimate_typical_fit(counts: np.ndarray) -> float:
    """Estimate a language's expected fraction of known 3- and 4-grams using leave-one-out counts.

    Leave-one-out lowers the estimate for languages with little training data. All unknown n-grams are attributed to
    the 3- and 4-grams, which make up about half or more of the hashed n-grams.
    """
    hashed_counts = counts[_LETTER_SLOTS:]
    return max(
        0.0,
        1
        - 2
        * float(
            hashed_counts[
                hashed_counts - 1 < _KNOWN_NGRAM_THRESHOLD * counts.sum()
            ].sum()
            / hashed_counts.sum()
        ),
    )


def _count_words(texts: pa.Array) -> _WordCounts:
    words = split_terms(texts, "LM")
    return _WordCounts(words.vocabulary, *count_values(words.codes, words.offsets))


def _identify_slice(model: LanguageModel, penalty: float, texts: pa.Array) -> list:
    return _build_output_columns(
        model.languages, *_infer(model, penalty, _count_words(texts))
    )


def _infer(
    model: LanguageModel, penalty: float, word_counts: _WordCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word shares, indexed by text and language, and the score of each text."""
    vocabulary, codes, counts, offsets = word_counts
    points, word_offsets = code_points(vocabulary)
    is_letter = map_characters(points, str.isalpha, bool)
    is_known = is_letter & model.known_letters[points % _LETTER_SLOTS]
    letters_per_word = reduce_lists(np.array([is_letter, is_known]), word_offsets)
    n_letters, n_known = reduce_lists(
        letters_per_word.take(codes, axis=1) * counts, offsets
    )

    shares = np.zeros((len(n_letters), len(model.languages)))
    scores = np.zeros(len(n_letters))
    valid_indices = np.flatnonzero(n_letters)
    if model.languages and len(valid_indices):
        likelihoods = _word_likelihoods(model, vocabulary).take(codes, axis=1)
        proportions, confidence = select_languages(
            Evidence(likelihoods, counts, offsets).take(valid_indices), penalty
        )
        shares[valid_indices] = proportions.T
        scores[valid_indices] = (
            proportions.max(axis=0)
            * confidence
            * n_known[valid_indices]
            / n_letters[valid_indices]
        )
    # Round off floating-point noise that depends on the order in which a batch's words are summed.
    return shares.round(6), scores.round(6)


def _compute_fit_upper_bounds(
    model: LanguageModel, word_counts: _WordCounts
) -> np.ndarray:
    """Return each text's mean word fit plus twice its maximum standard error, to allow for outliers in short texts.

    A word's fit is the highest fraction of its 3- and 4-grams known to any one language.
    """
    slots, offsets = _compute_ngram_slots(word_counts.vocabulary)
    log_probs = (table[slots[2:]] for table in model.log_probabilities)
    known_counts = [
        reduce_lists(
            ((log_prob >= np.log(_KNOWN_NGRAM_THRESHOLD)) & (log_prob < 0)).sum(axis=0),
            offsets,
        )
        for log_prob in log_probs
    ]
    word_fits = np.max(known_counts, axis=0) / reduce_lists(
        (slots[2:] != _NO_NGRAM_SLOT).sum(axis=0), offsets
    ).clip(1)
    n_words = reduce_lists(word_counts.counts, word_counts.offsets).clip(1)
    return (
        reduce_lists(
            word_fits[word_counts.codes] * word_counts.counts, word_counts.offsets
        )
        / n_words
        + n_words**-0.5
    ).round(6)


def _word_likelihoods(model: LanguageModel, vocabulary: pa.Array) -> np.ndarray:
    """Return likelihoods indexed by language and word, relative to each word's most likely language.

    N-grams of different orders overlap, so log likelihoods are averaged across orders.
    """
    slots, offsets = _compute_ngram_slots(vocabulary)
    log_probs = np.array(
        [
            reduce_lists(table[slots].sum(axis=0, dtype=float), offsets)
            for table in model.log_probabilities
        ]
    )
    return (
        np.exp((log_probs - log_probs.max(axis=0)) / _MAX_NGRAM_ORDER) + _MIN_LIKELIHOOD
    )


def _build_output_columns(
    languages: tuple[str, ...], shares: np.ndarray, scores: np.ndarray
) -> list:
    doc_indices, lang_indices = np.nonzero(shares)
    lang_indices = lang_indices[
        np.lexsort((-shares[doc_indices, lang_indices], doc_indices))
    ]
    offsets = lengths_to_offsets(np.count_nonzero(shares, axis=1))
    labels = pa.array([*languages, UNDETERMINED])
    dominant_indices = np.where(
        np.diff(offsets) > 0, np.append(lang_indices, 0)[offsets[:-1]], len(languages)
    )
    entries = pa.StructArray.from_arrays(
        [labels.take(lang_indices), shares[doc_indices, lang_indices]],
        ["lang", "share"],
    )
    return [labels.take(dominant_indices), scores, to_lists(entries, offsets)]
