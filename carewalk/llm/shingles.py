"""Word shingling and the Jaccard similarity threshold for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carewalk.llm.ragged import lengths_to_offsets, concat_ranges
from carewalk.llm.words import hash_windows, hash_words, mix_hashes, split_words


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their `words`-word shingle sets is at least `threshold`.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size produces one
    shingle, and a text with no words produces none. Shingles are compared by their 64-bit hashes.
    """

    threshold: float = 0.75
    words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs at least one word."
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching texts."""
        return 1 - self.threshold

    def least_overlap(self, union_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size for a match at each union size. Integer math avoids rounding errors."""
        ratio = Fraction(self.threshold).limit_denominator()
        return -(-union_sizes * ratio.numerator // ratio.denominator)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes as a flat array with per-text offsets."""
        words = split_words(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        padded_offsets = lengths_to_offsets(np.maximum(lengths, self.words))
        hashes = np.zeros(padded_offsets[-1], dtype=np.uint64)
        hashes[concat_ranges(padded_offsets[:-1], lengths)] = hash_words(
            words.vocabulary
        )[words.codes]

        counts = np.maximum(lengths - self.words + 1, np.minimum(lengths, 1))
        shingles = mix_hashes(hash_windows(hashes, self.words))[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles), dtype=bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], offsets - np.searchsorted(
            np.flatnonzero(~is_first), offsets
        )
