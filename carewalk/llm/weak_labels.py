"""Weak supervision: heuristic labeling functions vote, and expectation-maximization (EM) estimates their accuracies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from carewalk.llm.text_signals import TextProfile

GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class LabelingFunction:
    """A threshold rule on one of `TextProfile.signals`.

    Votes GOOD at or beyond the `good` threshold, and BAD at or beyond the `bad` threshold in the opposite direction.
    Abstains between the thresholds and on texts with fewer than `min_words` words.
    """

    signal: str
    good: float
    bad: float
    min_words: int = 1

    def vote(self, values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return GOOD, BAD or ABSTAIN for each text."""
        sign = np.sign(self.bad - self.good)
        conditions = [
            n_words < self.min_words,
            sign * values <= sign * self.good,
            sign * values >= sign * self.bad,
        ]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)


LABELING_FUNCTIONS = (
    LabelingFunction("symbols", good=0.03, bad=0.08, min_words=3),
    LabelingFunction("capitals", good=0.2, bad=0.5, min_words=5),
    LabelingFunction("letterless_words", good=0.1, bad=0.25, min_words=3),
    LabelingFunction("mark_runs", good=0.1, bad=0.3, min_words=3),
    LabelingFunction("short_words", good=0.2, bad=0.1, min_words=20),
    LabelingFunction("sentence_ends", good=0.3, bad=0.6, min_words=10),
    LabelingFunction("plain_words", good=0.75, bad=0.55),
    LabelingFunction("stutter", good=0.05, bad=0.25, min_words=10),
    LabelingFunction("top_word", good=0.15, bad=0.3, min_words=20),
    LabelingFunction("repeated_phrases", good=0.2, bad=0.5, min_words=20),
    LabelingFunction("variety", good=3.5, bad=2.0, min_words=20),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and the per-class accuracy of each labeling function."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each text, assuming conditionally independent votes. Abstentions are ignored."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


def apply_labeling_functions(
    lfs: Sequence[LabelingFunction], profile: TextProfile
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeling function."""
    signals = profile.signals()
    return np.column_stack(
        [lf.vote(signals[lf.signal], profile.n_words) for lf in lfs]
    ).astype(np.int8)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iter: int = 500
) -> LabelModel:
    """Estimate labeling function accuracies from vote pattern counts using EM.

    Each iteration computes posteriors from the current accuracies and re-estimates the accuracies from them. The
    prior assumes that a function rarely rejects good text but misses much of the bad text. It acts as a small
    pseudocount, so it dominates where there is little or no evidence.
    """
    prior = LabelModel(
        0.8, np.full(patterns.shape[1], 0.98), np.full(patterns.shape[1], 0.4)
    )
    pseudocount = 10

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior_rate: np.ndarray
    ) -> np.ndarray:
        return (successes + pseudocount * prior_rate) / (trials + pseudocount)

    model = prior
    posteriors = prior.posteriors(patterns)
    for _ in range(max_iter):
        n_good = counts * posteriors
        n_bad = counts * (1 - posteriors)
        model = LabelModel(
            estimate_rate(n_good.sum(), counts.sum(), prior.good_share),
            estimate_rate(
                n_good @ (patterns == GOOD),
                n_good @ (patterns != ABSTAIN),
                prior.accuracy_on_good,
            ),
            estimate_rate(
                n_bad @ (patterns == BAD),
                n_bad @ (patterns != ABSTAIN),
                prior.accuracy_on_bad,
            ),
        )
        posteriors, previous_posteriors = model.posteriors(patterns), posteriors
        if np.allclose(posteriors, previous_posteriors, rtol=0, atol=1e-8):
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
