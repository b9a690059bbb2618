"""A linear-chain conditional random field that tags each word as clean or toxic.

The features are the word itself, its prefixes, and the previous and next words. The feature weights and
the four tag transition weights maximize the L2-regularized conditional likelihood of the training tags. See
Lafferty, McCallum and Pereira, "Conditional random fields" (2001).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgermill.llm.support.chains import MarkovChains, Posterior
from ledgermill.llm.support.fitting import minimize
from ledgermill.llm.support.hashing import HashIndex
from ledgermill.llm.support.ragged import distinct
from ledgermill.llm.support.words import Words

STEM_BYTES = (4, 6)
ITERATIONS = 60
L2_PENALTY = 0.3
# Neighbours are weaker evidence than the word itself, so their weights are regularized more strongly.
_NEIGHBOUR_PENALTY_FACTOR = 10
_INITIAL_BIAS = -4.0
_CHUNK_STEPS = 128
_MAX_LOG_WEIGHT = 60


def lexical_features(words: Words) -> np.ndarray:
    """Return one row of full-word hashes, followed by one row of hashes per prefix length."""
    return np.stack(
        [
            words.hashes(),
            *(words.prefix_hashes(n_bytes) + n_bytes for n_bytes in STEM_BYTES),
        ]
    )


def word_features(words: Words) -> np.ndarray:
    """Return :func:`lexical_features` plus rows for the previous and next word in the same text."""
    lexical = lexical_features(words)
    nonempty_rows = np.flatnonzero(words.counts)
    prev_hashes = np.roll(lexical[0], 1)
    next_hashes = np.roll(lexical[0], -1)
    (
        prev_hashes[words.offsets[nonempty_rows]],
        next_hashes[words.offsets[nonempty_rows + 1] - 1],
    ) = (0, 0)
    return np.vstack([lexical, prev_hashes + 1, next_hashes + 2])


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF. ``weights`` has one entry per known feature, then the bias, then four log transition weights."""

    features: HashIndex
    weights: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being toxic, given its full text."""
        chains = MarkovChains(words.offsets, _CHUNK_STEPS)
        feature_weights = np.append(self.weights[: self.features.size], 0.0)
        scores = sum(
            feature_weights[self.features.find(row)] for row in word_features(words)
        )
        return chains.in_text_order(
            _posterior(chains, scores, self.weights).marginals[1]
        )


def fit_span_tagger(
    words: Words,
    tags: np.ndarray,
    l2_penalty: float = L2_PENALTY,
    iterations: int = ITERATIONS,
) -> SpanTagger:
    """Fit the CRF to per-word boolean ``tags``. Features whose only occurrence is on a clean word are dropped."""
    hashes = word_features(words)
    unique_hashes, counts = distinct(np.append(hashes, hashes[:, tags]))
    features = HashIndex.of(unique_hashes[counts > 1])
    feature_ids = features.find(hashes.ravel()).reshape(hashes.shape) % (
        features.size + 1
    )
    penalties = np.full(features.size + 5, float(l2_penalty))
    penalties[feature_ids[-2:][feature_ids[-2:] < features.size]] = (
        l2_penalty * _NEIGHBOUR_PENALTY_FACTOR
    )
    chains = MarkovChains(words.offsets, _CHUNK_STEPS)

    def count_features(toxic_probs: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        feature_counts = sum(
            np.bincount(row, toxic_probs, features.size + 1) for row in feature_ids
        )
        return np.concatenate(
            [feature_counts[:-1], [toxic_probs.sum()], transitions.ravel()]
        )

    non_initial = np.setdiff1d(np.arange(len(words)), words.offsets, assume_unique=True)
    observed = count_features(
        tags.astype(float),
        np.bincount(2 * tags[non_initial - 1] + tags[non_initial], minlength=4),
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = _posterior(
            chains,
            np.append(weights[: features.size], 0.0)[feature_ids].sum(axis=0),
            weights,
        )
        expected = count_features(
            chains.in_text_order(posterior.marginals[1]), posterior.transitions
        )
        loss = (
            posterior.log_weight.sum() - weights @ observed + penalties @ weights**2 / 2
        )
        return loss, expected - observed + penalties * weights

    initial_weights = np.zeros(features.size + 5)
    initial_weights[-5] = _INITIAL_BIAS
    return SpanTagger(
        features,
        (
            minimize(loss_and_gradient, initial_weights, iterations)
            if tags.any()
            else initial_weights
        ),
    )


def _posterior(
    chains: MarkovChains, scores: np.ndarray, weights: np.ndarray
) -> Posterior:
    """Compute the posterior from ``scores``, the toxic tag's summed feature weights. The clean tag always scores 0."""
    toxic_potentials, transitions = (
        np.exp(np.clip(log_weights, -_MAX_LOG_WEIGHT, _MAX_LOG_WEIGHT))
        for log_weights in (
            scores[chains.positions] + weights[-5],
            weights[-4:].reshape(2, 2),
        )
    )
    return chains.posterior(
        np.ones(2),
        transitions,
        np.stack([np.ones_like(toxic_potentials), toxic_potentials]),
    )
