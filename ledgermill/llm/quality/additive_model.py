"""Generalised additive model with pairwise interactions (GA2M) for binary classification.

The log-odds are a sum of terms, each a lookup table over the bins of one or two features. The
tables are learned by cyclic gradient boosting: terms are updated round-robin with a shallow tree
fitted to the residuals and scaled by the learning rate. Main effects are fitted first. Feature pairs
are then ranked by the gain of one split per feature, and the top pairs are boosted in the same way. See
Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from ledgermill.llm.support.fitting import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``damping`` is L2 regularisation added to each leaf's Hessian to shrink small leaves."""

    cycles: int = 120
    pair_cycles: int = 40
    n_pairs: int = 6
    bins: int = 64
    pair_bins: int = 16
    tree_depth: int = 2
    learning_rate: float = 0.05
    damping: float = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature. On each axis, ``cuts[i]`` is the exclusive upper edge of bin ``i``."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, X[:, feature], "right")
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(X), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(X))
        return sigmoid(log_odds)


def fit_additive_model(
    X: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to the feature matrix ``X``. If either class is missing, it predicts the smoothed base rate."""
    n_positive = int(labels.sum())
    intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(X), intercept)

    main_edges, pair_edges = (
        [_cuts(column, n_bins) for column in X.T]
        for n_bins in (config.bins, config.pair_bins)
    )
    main_effects = [
        _empty_term((feature,), main_edges) for feature in range(X.shape[1])
    ]
    _boost(main_effects, X, labels, log_odds, config.cycles, config)

    def interaction_gain(term: Term) -> float:
        return _fit_pair_tree(
            _histogram(term, term.cells(X), labels, log_odds), config.damping
        )[0]

    candidates = [
        _empty_term(pair, pair_edges) for pair in combinations(range(X.shape[1]), 2)
    ]
    interactions = sorted(candidates, key=interaction_gain, reverse=True)[
        : config.n_pairs
    ]
    _boost(interactions, X, labels, log_odds, config.pair_cycles, config)
    return AdditiveModel(intercept, main_effects + interactions)


def _cuts(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between values: half at quantiles, half evenly spaced so sparse tails also get bins."""
    values = np.sort(values).astype(np.float64)
    levels = np.linspace(0, 1, n_bins // 2, endpoint=False)
    candidates = np.concatenate(
        [np.quantile(values, levels), values[0] + levels * (values[-1] - values[0])]
    )
    upper_idx = np.unique(np.searchsorted(values, candidates, "right"))
    upper_idx = upper_idx[upper_idx < len(values)]
    return (values[upper_idx - 1] + values[upper_idx]) / 2


def _empty_term(features: tuple[int, ...], bin_edges: list[np.ndarray]) -> Term:
    term_edges = tuple(bin_edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _boost(
    terms: list[Term],
    X: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    config: BoostingConfig,
) -> None:
    """Boost ``terms`` round-robin, updating their tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(X) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            histogram = _histogram(term, cells, labels, log_odds)
            if len(term.features) == 1:
                tree = _fit_tree(histogram, config.tree_depth, config.damping)
            else:
                _, tree = _fit_pair_tree(histogram, config.damping)
            step = config.learning_rate * tree
            np.add(term.table, step, out=term.table)
            log_odds += step.take(cells)


def _histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the residuals and Hessians of the logistic loss per cell, stacked along the last axis."""
    predicted = sigmoid(log_odds)
    sums = [
        np.bincount(cells, values, term.table.size)
        for values in (labels - predicted, predicted * (1 - predicted))
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _fit_tree(histogram: np.ndarray, depth: int, damping: float) -> np.ndarray:
    """Fit a greedy regression tree on one feature and return its prediction for each bin."""
    total = histogram.sum(axis=0)
    left = histogram.cumsum(axis=0)[:-1]
    gains = _gain(left, damping) + _gain(total - left, damping)
    if not depth or gains.max(initial=0) <= _gain(total, damping):
        return np.full(len(histogram), _leaf_value(total, damping))
    return np.concatenate(
        [
            _fit_tree(child, depth - 1, damping)
            for child in np.split(histogram, [gains.argmax() + 1])
        ]
    )


def _fit_pair_tree(histogram: np.ndarray, damping: float) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features and return its gain and per-cell predictions.

    The splits are chosen jointly, since in a pure interaction neither has any gain on its own.
    """
    low_low = histogram.cumsum(axis=0).cumsum(axis=1)
    low_high = low_low[:, -1:] - low_low
    high_low = low_low[-1:] - low_low
    quadrants = np.array(
        [
            [low_low, low_high],
            [high_low, low_low[-1, -1] - low_low - low_high - high_low],
        ]
    )
    gains = _gain(quadrants, damping).sum(axis=(0, 1))
    split_row, split_column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    leaves = _leaf_value(quadrants[:, :, split_row, split_column], damping)
    return (
        gains.max(),
        leaves[(rows > split_row).astype(int), (columns > split_column).astype(int)],
    )


def _leaf_value(sums: np.ndarray, damping: float) -> np.ndarray:
    return sums[..., 0] / (sums[..., 1] + damping)


def _gain(sums: np.ndarray, damping: float) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + damping)
