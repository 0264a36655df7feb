"""Euclidean p-stable locality-sensitive hashing (LSH): randomly shifted Gaussian projections in equal-width bins."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from carewalk.llm.words import mix_hashes

# Bin width as a multiple of the search radius.
_WIDTH_IN_RADII = 4.0
_MIN_PROJECTIONS = 4


@dataclass(frozen=True)
class HashFamily:
    """An LSH family of `tables` independent hashes, each combining the bins of `projections` projections."""

    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def plan(
        cls,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        bucket_size: int,
        seed: int,
    ) -> HashFamily:
        """Choose parameters so that two unit vectors at `min_cosine` share a bucket with probability `recall`.

        Uses enough projections that each vector shares a bucket with about `bucket_size` unrelated vectors. Larger
        datasets therefore need more tables, but recall is the same at every size, and higher for closer pairs.
        """
        width = _WIDTH_IN_RADII * math.sqrt(max(2 - 2 * min_cosine, 1e-6))
        p_near = collision_probability(_WIDTH_IN_RADII)
        p_far = collision_probability(width / math.sqrt(2))
        projections = max(
            _MIN_PROJECTIONS,
            math.ceil(math.log(bucket_size / max(n_vectors, 1), p_far)),
        )
        return cls(
            width,
            projections,
            math.ceil(math.log(1 - recall, 1 - p_near**projections)),
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key per vector and table, hashed from the table index, dimensionality and bins."""
        dimensions = unit_vectors.shape[1]
        total_projections = self.projections * self.tables
        rng = np.random.default_rng([self.seed, dimensions])
        projected = unit_vectors @ rng.standard_normal(
            (dimensions, total_projections)
        ) / self.width + rng.random(total_projections)
        keys = mix_hashes(
            np.arange(self.tables, dtype=np.uint64) + np.uint64(dimensions << 32)
        )
        for bins in np.hsplit(
            np.floor(projected).astype(np.int64).view(np.uint64), self.projections
        ):
            keys = mix_hashes(keys + bins)
        return keys.view(np.int64)


def collision_probability(width_to_distance_ratio: float) -> float:
    """Return the probability that a single projection maps two points to the same bin."""
    ratio = width_to_distance_ratio
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )
