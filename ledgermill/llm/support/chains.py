"""The scaled forward-backward algorithm, vectorised over a batch of sequences.

The weight of a path is the product of ``initial[first state]``, ``transitions[state, next state]``
for every step and ``weights[state, position]`` for every position. This covers both hidden
Markov models and linear-chain conditional random fields.

All sequences are processed together, one array operation per step. Long sequences are split into
chunks that run in parallel, which avoids many steps with a small batch. The product of a chunk's
step matrices gives the exact messages to adjacent chunks, so chunking does not affect the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgermill.llm.support.ragged import (
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_ids,
)


@dataclass(frozen=True)
class Posterior:
    log_weight: np.ndarray
    """The log partition function of each sequence: the natural log of the total weight of all paths."""
    marginals: np.ndarray
    """The probability of each state at each position, in ``MarkovChains.positions`` order."""
    transitions: np.ndarray
    """The expected transition count for each pair of states, summed over all sequences."""
    initial: np.ndarray
    """The expected number of sequences that begin in each state."""


class MarkovChains:
    """A batch of sequences delimited by ``offsets``. Weights must be passed in :attr:`positions` order."""

    def __init__(self, offsets: np.ndarray, chunk_size: int):
        self._offsets = offsets
        n_chunks = -(-np.diff(offsets) // chunk_size)
        sequence_idx = offsets_to_row_ids(sizes_to_offsets(n_chunks))
        chunk_idx = concat_ranges(0, n_chunks)
        starts = offsets[sequence_idx] + chunk_idx * chunk_size
        sizes = np.minimum(chunk_size, offsets[sequence_idx + 1] - starts)

        # Assign one lane per chunk, longest first, so the active lanes at each step form a prefix.
        by_size = np.argsort(-sizes, kind="stable")
        lanes = np.argsort(by_size)
        widths = np.bincount(sizes, minlength=1)[:0:-1].cumsum()[::-1]
        bounds = sizes_to_offsets(widths)
        self.positions = starts[by_size][concat_ranges(0, widths)] + offsets_to_row_ids(
            bounds
        )
        self._steps = [
            slice(start, end)
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())
        ]
        self._widths = widths.tolist()
        self._n_lanes = len(lanes)
        self._first_lanes = lanes[chunk_idx == 0]
        self._cut_lanes = np.sort(lanes[n_chunks[sequence_idx] > 1])

        successors = np.flatnonzero(chunk_idx > 0)
        successors = successors[np.argsort(chunk_idx[successors], kind="stable")]
        groups = (
            np.split(successors, np.flatnonzero(np.diff(chunk_idx[successors])) + 1)
            if len(successors)
            else []
        )
        self._cuts = [(lanes[chunks - 1], lanes[chunks]) for chunks in groups]

    def in_text_order(self, values: np.ndarray) -> np.ndarray:
        """Reorder ``values`` from :attr:`positions` order to the original sequence order."""
        ordered = np.empty_like(values)
        ordered[self.positions] = values
        return ordered

    def log_weight(
        self, initial: np.ndarray, transitions: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute each sequence's log partition function using only the forward pass."""
        priors, _ = self._messages(initial, transitions, weights)
        return self._log_sums(self._forward(priors, transitions, weights)[1])

    def posterior(
        self, initial: np.ndarray, transitions: np.ndarray, weights: np.ndarray
    ) -> Posterior:
        priors, suffix_weights = self._messages(initial, transitions, weights)
        state_probs, scales = self._forward(priors, transitions, weights)
        pairs = np.zeros(transitions.shape)
        beta = np.ones((len(initial), self._n_lanes), weights.dtype)
        if self._cuts:
            lanes = np.concatenate([prev_lanes for prev_lanes, _ in self._cuts])
            last_alpha = state_probs[:, self._steps[-1].start + lanes]
            message = suffix_weights[:, lanes] / (
                last_alpha * (transitions @ suffix_weights[:, lanes])
            ).sum(axis=0)
            pairs += last_alpha @ message.T
            beta[:, lanes] = transitions @ message

        scaled = weights / scales
        for t in reversed(range(len(self._steps))):
            step, width = self._steps[t], self._widths[t]
            state_probs[:, step] *= beta[:, :width]
            if t:
                message = beta[:, :width] * scaled[:, step]
                pairs += state_probs[:, self._steps[t - 1]][:, :width] @ message.T
                beta[:, :width] = transitions @ message
        return Posterior(
            self._log_sums(scales),
            state_probs,
            pairs * transitions,
            state_probs[:, self._first_lanes].sum(axis=1),
        )

    def _forward(
        self, priors: np.ndarray, transitions: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the filtered state probabilities and the scaling factor at each position."""
        state_probs = np.empty_like(weights)
        scales = np.empty(weights.shape[1], weights.dtype)
        predicted = priors
        transitions_t = np.ascontiguousarray(transitions.T)
        for step, width in zip(self._steps, self._widths):
            alpha = predicted[:, :width] * weights[:, step]
            alpha /= np.add.reduce(alpha, axis=0, out=scales[step])
            state_probs[:, step] = alpha
            predicted = transitions_t @ alpha
        return state_probs, scales

    def _messages(
        self, initial: np.ndarray, transitions: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each lane's boundary messages: its state prior, and the remaining sequence's weight by next state."""
        priors = np.repeat(initial[:, None], self._n_lanes, axis=1)
        suffix_weights = np.ones_like(priors)
        beta = np.ones_like(priors)
        if not self._cuts:
            return priors, suffix_weights
        products = self._products(transitions, weights)
        product_idx = np.zeros(self._n_lanes, np.int64)
        product_idx[self._cut_lanes] = np.arange(len(self._cut_lanes))
        for prev_lanes, next_lanes in self._cuts:
            last_alpha = np.einsum(
                "in,ijn->jn",
                priors[:, prev_lanes],
                products[:, :, product_idx[prev_lanes]],
            )
            priors[:, next_lanes] = transitions.T @ (
                last_alpha / last_alpha.sum(axis=0)
            )
        for prev_lanes, next_lanes in reversed(self._cuts):
            message = np.einsum(
                "ijn,jn->in",
                products[:, :, product_idx[next_lanes]],
                beta[:, next_lanes],
            )
            suffix_weights[:, prev_lanes] = message / message.sum(axis=0)
            beta[:, prev_lanes] = transitions @ suffix_weights[:, prev_lanes]
        return priors, suffix_weights

    def _products(self, transitions: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the transfer matrix (first state by last state) of each chunk of a split sequence, up to scale."""
        lanes = self._cut_lanes
        transitions_t = np.ascontiguousarray(transitions.T)
        products = (
            np.eye(len(transitions), dtype=weights.dtype)[:, :, None]
            * weights[:, lanes]
        )
        for step, width in zip(
            self._steps[1:], np.searchsorted(lanes, self._widths[1:]).tolist()
        ):
            product = transitions_t @ products[:, :, :width]
            scaled = weights[:, step][:, lanes[:width]] / product.sum(axis=(0, 1))
            np.multiply(product, scaled, out=products[:, :, :width])
        return products

    def _log_sums(self, scales: np.ndarray) -> np.ndarray:
        return row_sums(
            np.log(self.in_text_order(scales), dtype=np.float64), self._offsets
        )
