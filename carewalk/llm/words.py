"""Tokenize and hash batches of texts. Words are dictionary-encoded so each distinct word is processed once."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from carewalk.llm.ragged import from_binary, lengths_to_offsets

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    offsets -= np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], offsets)


def split_terms(texts: pa.Array, categories: str = "LMN") -> Words:
    """Tokenize texts into lowercase runs of the given Unicode categories (by default letters, marks and numbers)."""
    return split_words(normalize_texts(texts, categories))


def normalize_texts(texts: pa.Array, categories: str = "LMN") -> pa.Array:
    """Lowercase texts and replace characters outside `categories` with spaces, preserving character positions."""

    def normalize_char(char: str) -> int:
        return ord(
            char.lower()[0] if unicodedata.category(char)[0] in categories else " "
        )

    codepoints, offsets = code_points(texts)
    normalized = (
        map_characters(codepoints, normalize_char, np.uint32)
        .tobytes()
        .decode("utf-32-le")
    )
    return pa.array(
        [normalized[start:stop] for start, stop in zip(offsets[:-1], offsets[1:])],
        pa.string(),
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit each text."""
    return decode_utf8(from_binary(texts)[0]), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def decode_utf8(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)


def map_characters(
    codepoints: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply `func` to every character through a lookup table, calling it once per distinct character."""
    lookup_table = np.zeros(int(codepoints.max(initial=127)) + 1, dtype=dtype)
    alphabet = [*range(128), *np.unique(codepoints[codepoints > 127]).tolist()]
    lookup_table[alphabet] = [func(chr(codepoint)) for codepoint in alphabet]
    return lookup_table[codepoints]


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values. `mix_hashes(a) + b` is a hash of the sequence (a, b)."""
    mixed = hashes * _MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of `window_size` values starting at each position, zero-padding past the end."""
    window_hashes = hashes
    for offset in range(1, window_size):
        window_hashes = mix_hashes(window_hashes)
        window_hashes[:-offset] += hashes[offset:]
    return window_hashes
