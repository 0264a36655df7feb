"""Split texts into pre-tokens, the units within which a byte-level BPE tokenizer applies merges.

A pre-token is an English contraction, a run of letters, digits or other symbols with at most one leading space,
or a run of whitespace. Boundaries are found by comparing adjacent bytes, so splitting is vectorized over a batch.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from carewalk.llm.ragged import from_binary, concat_ranges, to_binary
from carewalk.llm.words import Words, decode_utf8, map_characters

_LETTER, _DIGIT, _SIGN, _BLANK = range(4)
# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def pretokenize(texts: pa.Array, added_tokens: Collection[bytes]) -> Words:
    """Split each text into pre-tokens, as bytes. An added token is never split and ends the preceding segment."""
    data, offsets = from_binary(texts)
    token_starts, token_ends = _find_tokens(data, offsets, added_tokens)
    segment_boundaries = np.zeros(len(data) + 1, dtype=bool)
    segment_boundaries[np.concatenate([offsets, token_starts, token_ends])] = True

    split_mask = _split_on_char_class(data, segment_boundaries)
    _split_contractions(data, segment_boundaries, split_mask)
    split_mask[concat_ranges(token_starts + 1, token_ends - token_starts - 1)] = False

    split_offsets = np.flatnonzero(split_mask)
    pretokens = to_binary(data, split_offsets).dictionary_encode()
    return Words(
        pretokens.dictionary,
        pretokens.indices.to_numpy(),
        np.searchsorted(split_offsets, offsets),
    )


def _find_tokens(
    data: np.ndarray, offsets: np.ndarray, tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end offsets of token occurrences, using leftmost-longest matching."""
    spans = []
    if tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
        )
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            spans += [match.span() for match in pattern.finditer(data, start, stop)]
    return np.array(spans, dtype=np.int64).reshape(-1, 2).T


def _split_on_char_class(
    data: np.ndarray, segment_boundaries: np.ndarray
) -> np.ndarray:
    char_classes = _classify_bytes(data)
    class_changes = char_classes[1:] != char_classes[:-1]
    split_mask = segment_boundaries.copy()
    split_mask[1:-1] |= class_changes & (data[:-1] != ord(" "))
    # Split off the last character of a whitespace run if more text follows.
    last_whitespace = np.flatnonzero(
        class_changes & (char_classes[:-1] == _BLANK) & ~segment_boundaries[1:-1]
    )
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    split_mask[last_whitespace] = True
    return split_mask


def _split_contractions(
    data: np.ndarray, segment_boundaries: np.ndarray, split_mask: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(split_mask[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~segment_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        split_mask[matches + 1] = False
        split_mask[matches + 1 + len(suffix)] = True


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    classify = partial(_classify_character, ByteLevel(add_prefix_space=False))
    char_classes = map_characters(data & 0x7F, classify, np.uint8)
    non_ascii = np.flatnonzero(data > 127)
    code_points = decode_utf8(data[non_ascii])
    char_classes[non_ascii] = np.repeat(
        map_characters(code_points, classify, np.uint8),
        2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
    )
    return char_classes


def _classify_character(splitter: ByteLevel, character: str) -> int:
    """Classify a character with the tokenizers library, whose Unicode version may differ from Python's."""
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(splitter.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _BLANK
