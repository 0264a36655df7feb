"""Estimate each document's languages and their mixture proportions from per-word likelihoods."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from carewalk.llm.ragged import lengths_to_offsets, reduce_lists, concat_ranges

# Most words clearly belong to one language, so the proportions converge in a few iterations.
_EM_ITERATIONS = 12


class Evidence(NamedTuple):
    """The `likelihoods` (language by word) and `counts` of each document's distinct words. No document may be empty."""

    likelihoods: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def take(self, doc_indices: np.ndarray) -> Evidence:
        """Return the evidence for the documents at the given indices."""
        lengths = np.diff(self.offsets)[doc_indices]
        word_idx = concat_ranges(self.offsets[doc_indices], lengths)
        return Evidence(
            self.likelihoods.take(word_idx, axis=1),
            self.counts[word_idx],
            lengths_to_offsets(lengths),
        )

    def log_likelihoods(self, word_likelihoods: np.ndarray) -> np.ndarray:
        """Compute each document's log-likelihood from its per-word likelihoods."""
        return reduce_lists(np.log(word_likelihoods) * self.counts, self.offsets)

    def blend(self, proportions: np.ndarray) -> np.ndarray:
        """Compute each word's likelihood under its document's mixture proportions."""
        return np.einsum(
            "lw,lw->w",
            np.repeat(proportions, np.diff(self.offsets), axis=1),
            self.likelihoods,
        )


def estimate_proportions(evidence: Evidence, language_mask: np.ndarray) -> np.ndarray:
    """Estimate proportions (language by document) for the languages in `language_mask` by expectation-maximisation.

    Each iteration soft-assigns words to languages by posterior probability and normalises the expected counts.
    """
    proportions = language_mask / language_mask.sum(axis=0)
    for _ in range(_EM_ITERATIONS):
        weights = evidence.counts / evidence.blend(proportions)
        proportions = proportions * reduce_lists(
            evidence.likelihoods * weights, evidence.offsets
        )
        proportions /= proportions.sum(axis=0)
    return proportions


def select_languages(
    evidence: Evidence, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's language proportions (0 if not selected) and the confidence in its primary language.

    Greedy forward selection starts from the most likely single language. The rest are tried in descending order of
    their proportion in the full mixture, as long as each improves the log-likelihood by more than `penalty` plus half
    the log of the word count. Confidence is the primary language's posterior against the unselected languages.
    """
    monolingual_ll = evidence.log_likelihoods(evidence.likelihoods)
    languages = np.arange(len(monolingual_ll))[:, None]
    selected = languages == monolingual_ll.argmax(axis=0)
    best_ll = monolingual_ll.max(axis=0)
    proportions = selected.astype(np.float64)
    full_mixture = estimate_proportions(evidence, np.ones_like(selected))
    min_gain = penalty + np.log(reduce_lists(evidence.counts, evidence.offsets)) / 2

    active = np.arange(len(best_ll))
    for _ in range(len(monolingual_ll) - 1):
        candidate = np.where(selected[:, active], -1, full_mixture[:, active]).argmax(
            axis=0
        )
        trial_mask = selected[:, active] | (languages == candidate)
        trial_mixture = estimate_proportions(evidence, trial_mask)
        trial_ll = evidence.log_likelihoods(evidence.blend(trial_mixture))
        improved = np.flatnonzero(trial_ll - best_ll[active] > min_gain[active])
        if not len(improved):
            break
        active = active[improved]
        evidence = evidence.take(improved)
        selected[:, active], proportions[:, active], best_ll[active] = (
            trial_mask[:, improved],
            trial_mixture[:, improved],
            trial_ll[improved],
        )

    is_primary = languages == proportions.argmax(axis=0)
    masked_ll = np.where(selected & ~is_primary, -np.inf, monolingual_ll)
    odds = np.exp(masked_ll - masked_ll.max(axis=0))
    return proportions, (odds * is_primary).sum(axis=0) / odds.sum(axis=0)
