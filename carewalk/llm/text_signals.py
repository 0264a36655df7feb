"""Language-agnostic text statistics: quality signals for rule-based filters and hashed features for a model."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carewalk.llm.ragged import count_values, reduce_lists
from carewalk.llm.words import (
    Words,
    code_points,
    hash_words,
    map_characters,
    mix_hashes,
    split_words,
)

FEATURE_BITS = 18

_SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(6)
# Sentence-ending punctuation, followed by other punctuation common in prose.
_SENTENCE_TERMINATORS = ".!?…。！？؟।"
_INNER_PUNCTUATION = ",;:-–—'\"()‘’“”„«»¿¡、，；：،؛"
# Approximates one word in scripts written without spaces.
_UNSPACED_WORD = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}]{1,2}|[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]{1,4}"
)


class TextProfile:
    """A tokenized batch of texts, with character class counts for each distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        self._vocabulary, self._codes, self._offsets = _split_multilingual(texts)
        self.n_words = np.diff(self._offsets)
        chars, word_offsets = code_points(self._vocabulary)
        classes = map_characters(chars, _classify_character, np.uint8)
        self._kinds = np.array(
            [
                reduce_lists(classes == char_class, word_offsets)
                for char_class in range(_SYMBOL + 1)
            ]
        )
        self._repeats = self._codes == self._previous(self._codes)

    def signals(self) -> dict[str, np.ndarray]:
        """Return per-text signals by name. All except `variety` are fractions of words, letters or characters."""
        lowercase, uppercase, digits, terminators, punctuation, symbols = self._kinds
        letters = lowercase + uppercase
        codes, counts, offsets = count_values(self._codes, self._offsets)
        n_words = np.maximum(self.n_words, 1)

        def sum_per_text(per_word: np.ndarray) -> np.ndarray:
            return reduce_lists(per_word[codes] * counts, offsets)

        is_plain = (
            (letters > 0)
            & (uppercase <= 1)
            & (digits + symbols == 0)
            & (terminators <= 1)
        )
        return {
            "symbols": sum_per_text(symbols)
            / np.maximum(sum_per_text(self._kinds.sum(axis=0)), 1),
            "capitals": sum_per_text(uppercase) / np.maximum(sum_per_text(letters), 1),
            "letterless_words": sum_per_text(letters == 0) / n_words,
            "mark_runs": sum_per_text(terminators + symbols >= 2) / n_words,
            "short_words": sum_per_text((letters > 0) & (letters <= 4)) / n_words,
            "sentence_ends": sum_per_text(terminators > 0) / n_words,
            "plain_words": reduce_lists(
                is_plain[self._codes] & ~self._repeats, self._offsets
            )
            / n_words,
            "stutter": reduce_lists(self._repeats, self._offsets) / n_words,
            "top_word": reduce_lists(counts, offsets, np.maximum) / n_words,
            "repeated_phrases": 1
            - np.diff(count_values(self._phrases(), self._offsets)[2]) / n_words,
            # Vocabulary size grows roughly as the square root of the word count (Heaps' law).
            "variety": np.diff(offsets) / np.sqrt(n_words),
        }

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an L2-normalized sparse feature vector per text, as indices, values and offsets.

        Each word adds three hashed features: the word, its shape, and its shape bigram with the previous word. A shape
        encodes case, length, digits, punctuation, symbols and whether the word repeats the previous one. Values are
        square roots of relative frequencies.
        """
        lowercase, uppercase, digits, terminators, punctuation, symbols = self._kinds
        shape_attrs = [
            (lowercase + uppercase + 3) // 4,
            uppercase,
            digits,
            terminators,
            punctuation,
            symbols,
        ]
        shapes = (
            2
            * np.ravel_multi_index(shape_attrs, [3] * len(shape_attrs), mode="clip")[
                self._codes
            ]
            + self._repeats
        )
        bigrams = (self._previous(shapes) + 2) << 16 | shapes
        hashes = np.column_stack(
            [
                hash_words(self._vocabulary)[self._codes],
                shapes.view("u8"),
                bigrams.view("u8"),
            ]
        )
        indices = (
            mix_hashes(mix_hashes(hashes.ravel())) >> np.uint64(64 - FEATURE_BITS)
        ).view(np.int64)
        indices, counts, offsets = count_values(indices, 3 * self._offsets)
        return (
            indices,
            np.sqrt(counts / np.repeat(3 * self.n_words, np.diff(offsets))),
            offsets,
        )

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one within each text, using -1 for the first word."""
        previous = np.roll(values, 1)
        previous[self._offsets[:-1][self.n_words > 0]] = -1
        return previous

    def _phrases(self) -> np.ndarray:
        """Return a 32-bit hash of the trigram ending at each word, without crossing text boundaries."""
        word_hashes = hash_words(self._vocabulary).view(np.int64)[self._codes]
        ngram_hashes = word_hashes
        for _ in range(2):
            ngram_hashes = (
                mix_hashes(self._previous(ngram_hashes).view(np.uint64)).view(np.int64)
                + word_hashes
            )
        return ngram_hashes & 0xFFFFFFFF


def _split_multilingual(texts: pa.Array) -> Words:
    """Tokenize on whitespace, segmenting unspaced scripts so that a paragraph does not become one outlier token."""
    words = split_words(texts)
    if pc.any(pc.match_substring_regex(words.vocabulary, _UNSPACED_WORD)).as_py():
        return split_words(
            pc.replace_substring_regex(texts, rf"(?:{_UNSPACED_WORD})\pP*", r"\0 ")
        )
    return words


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    if category[0] == "N":
        return _DIGIT
    return (
        _STOP
        if character in _SENTENCE_TERMINATORS
        else (
            _PAUSE
            if character in _INNER_PUNCTUATION or character.isspace()
            else _SYMBOL
        )
    )
