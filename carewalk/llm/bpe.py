"""Byte-level BPE encoding and decoding. Token ids match the `tokenizers` library for the same tokenizer file.

Neither operation shuffles. Merges are applied once per distinct pre-token in each chunk of texts.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.llm.merge_tree import Merges
from carewalk.llm.pretokenizer import pretokenize
from carewalk.llm.ragged import (
    slice_by_weight,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from carewalk.llm.texts import SLICE_BYTES, with_text_columns

DEFAULT_FILE = "byte_bpe_50k.json"


class ByteBpe:
    """A byte-level BPE tokenizer. The vocabulary and merges are loaded on the driver and serialized to the tasks."""

    def __init__(self, path: str | os.PathLike | None = None) -> None:
        """Load a `tokenizer.json` file. Defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
        config = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        rules = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            dtype=np.int64,
        )

        self._merges = Merges(*rules.reshape(-1, 3).T.copy())
        self._byte_ids = np.array(
            [vocab[character] for character in alphabet], dtype=np.int32
        )
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        to_bytes = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(to_bytes).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: content for content, token_id in self._added.items()}
        # The last entry is an empty fallback for unknown ids.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        pretokens = pretokenize(texts, self._added)
        data, offsets = from_binary(pretokens.vocabulary)
        ids, offsets = self._merges.apply(self._byte_ids[data], offsets)
        lengths = np.diff(offsets)
        for content, token_id in self._added.items():
            if (index := pretokens.vocabulary.index(content).as_py()) >= 0:
                ids[offsets[index]], lengths[index] = token_id, 1
        lengths = lengths[pretokens.codes]
        return (
            ids[concat_ranges(offsets[pretokens.codes], lengths)],
            lengths_to_offsets(lengths)[pretokens.offsets],
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to a string."""
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        unk_id = len(self._spellings) - 1
        decoded_chunks = []
        for chunk in slice_by_weight(lengths, SLICE_BYTES // 4):
            ids = sequences[chunk].flatten().fill_null(unk_id).to_numpy()
            data, offsets = from_binary(
                self._spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
            )
            byte_strings = to_binary(
                data, offsets[lengths_to_offsets(lengths[chunk])]
            ).to_pylist()
            decoded_chunks.append(
                pa.array(
                    [text.decode(errors="replace") for text in byte_strings],
                    pa.string(),
                )
            )
        return pa.concat_arrays(decoded_chunks)


def encode(df: DataFrame, tokenizer: ByteBpe, text_column: str = "text") -> DataFrame:
    """Tokenize `text_column` into `token_ids` without truncation, replacing any existing column of that name.

    Null or empty text yields no ids. Special tokens are not inserted, but any in the text are mapped to their ids.
    """
    return with_text_columns(
        df,
        text_column,
        lambda texts: [to_lists(*tokenizer.encode(texts))],
        "token_ids array<int>",
    )


def decode(
    df: DataFrame, tokenizer: ByteBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode `ids_column` into a `decoded` text column, replacing any existing column of that name.

    Special tokens are kept. Null and unknown ids are skipped, a null array decodes to an empty string, and
    invalid UTF-8 (e.g. at the boundary of a truncated sequence) becomes U+FFFD.
    """

    def decode_batch(sequences: pa.Array) -> pa.Array:
        return tokenizer.decode(sequences)

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "string")(ids_column))


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible characters map to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model.get("type"), pretokenizer.get("type")) == ("BPE", "ByteLevel")
        and pretokenizer.get("use_regex", True)
        and not (
            pretokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or any(map(model.get, options))
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE tokenizers without normalisation, prefixes or suffixes are supported."
        )
