"""Partition-based signatures that similar sets must share, by the pigeonhole principle.

Sets are grouped into bands by size, and each band partitions the shingle hash space into segments.
A set's shingles in one segment form a *subset*, and removing any one shingle from it gives a
*deletion*. A set is indexed under all its subsets and deletions, in its own band and in each higher
band that could contain a match.

A set differs from a match of equal or smaller size by at most ``max_distance`` shingles, so it
allocates ``max_distance + 1`` probe units across its segments. A segment's first unit probes the
subset, which finds sets that are identical in that segment. The second probes the deletions, which
finds sets that differ there by one shingle. Any set missed by all probes must exceed the maximum
distance. Every allocation is correct, so units are assigned to the shortest posting lists. See Deng,
Li, Wen and Feng, "An efficient partition based method for exact set similarity joins" (2015).

Empty subsets have no signature because they would match a large fraction of a band. In the rare case
that a set's non-empty segments provide too few units, it probes its entire band instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgermill.llm.support.hashing import WindowHashes, mix64
from ledgermill.llm.support.ragged import (
    distinct_by_row,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_ids,
    find_run_offsets,
)
from ledgermill.llm.support.words import Words

# Extra segments make it very unlikely that a small set's shingles hash into too few segments.
SPARE_SEGMENTS = 24
_COST_BITS = 40


@dataclass(frozen=True)
class Similarity:
    """Match threshold: a Jaccard similarity of at least ``percent`` percent on shingles of ``shingle_words`` words."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )

    def max_distance(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between a set and a match of equal or smaller size."""
        return 2 * sizes * (100 - self.percent) // (100 + self.percent)


class ShingleSets:
    """Each text's shingle set, stored as sorted hashes. A text shorter than the shingle size is a single shingle."""

    def __init__(self, texts: pa.Array, similarity: Similarity):
        self._similarity = similarity
        self._words = Words(texts)
        self._starts, self._lengths, self._window_offsets = self._words.windows(
            similarity.shingle_words
        )
        hashes = mix64(
            WindowHashes(self._words.hashes()).at(self._starts, self._lengths)
        )
        self.hashes, _, self.offsets = distinct_by_row(hashes, self._window_offsets)
        self.sizes = np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        return row_sums(self.hashes, self.offsets).view(np.int64)

    def exact(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets and their offsets, using collision-free shingle ids based on words rather than hashes."""
        shingle_ids = self._words.number_windows(self._starts, self._lengths)
        shingle_ids, _, offsets = distinct_by_row(shingle_ids, self._window_offsets)
        return shingle_ids, offsets

    def index_entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and signature of every inverted index entry."""
        base_bands = _size_band(self.sizes)
        n_bands = (
            _size_band(self.sizes * 100 // self._similarity.percent) - base_bands + 1
        )
        set_indices = np.repeat(np.arange(len(self.sizes)), n_bands)
        bands = concat_ranges(base_bands, n_bands)
        owners, subsets, deletions, deletion_offsets = self._partition(
            set_indices, bands
        )
        all_owners = np.concatenate(
            [owners, np.repeat(owners, np.diff(deletion_offsets)), set_indices]
        )
        return all_owners, np.concatenate([subsets, deletions, mix64(bands)])

    def probes(
        self, cost_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and signature of every probe, selected by lowest ``cost_fn(set_indices, signatures)``."""
        set_indices = np.arange(len(self.sizes))
        bands = _size_band(self.sizes)
        owners, subsets, deletions, deletion_offsets = self._partition(
            set_indices, bands
        )
        n_deletions = np.diff(deletion_offsets)
        deletion_owners = np.repeat(owners, n_deletions)
        subsets_with_deletions = np.flatnonzero(n_deletions)

        # A deletion probe's cost includes that of its subset probe, so it is never selected without it.
        subset_costs = cost_fn(owners, subsets)
        deletion_costs = subset_costs + row_sums(
            cost_fn(deletion_owners, deletions), deletion_offsets
        )
        unit_owners = np.append(owners, owners[subsets_with_deletions])
        costs = np.append(subset_costs, deletion_costs[subsets_with_deletions])
        cost_order = np.argsort(
            unit_owners << _COST_BITS | np.minimum(costs, (1 << _COST_BITS) - 1),
            kind="stable",
        )
        n_available = np.bincount(unit_owners, minlength=len(set_indices))
        n_required = self._similarity.max_distance(self.sizes) + 1
        needs_band_scan = n_available < n_required
        selected = cost_order[
            concat_ranges(
                sizes_to_offsets(n_available)[:-1],
                np.where(needs_band_scan, 0, n_required),
            )
        ]

        subset_units = selected[selected < len(subsets)]
        deletion_units = subsets_with_deletions[
            selected[selected >= len(subsets)] - len(subsets)
        ]
        deletion_indices = concat_ranges(
            deletion_offsets[deletion_units], n_deletions[deletion_units]
        )
        all_owners = np.concatenate(
            [
                owners[subset_units],
                deletion_owners[deletion_indices],
                set_indices[needs_band_scan],
            ]
        )
        return all_owners, np.concatenate(
            [
                subsets[subset_units],
                deletions[deletion_indices],
                mix64(bands[needs_band_scan]),
            ]
        )

    def _partition(
        self, set_indices: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Partition the given sets into the segments of their ``bands``.

        Return each subset's set index and signature, followed by the deletion signatures and their offsets.
        """
        sizes = self.sizes[set_indices]
        hashes = self.hashes[concat_ranges(self.offsets[set_indices], sizes)]
        row_ids = offsets_to_row_ids(sizes_to_offsets(sizes))
        n_segments = (
            self._similarity.max_distance((1 << bands) - 1) + 1 + SPARE_SEGMENTS
        )
        subset_offsets = find_run_offsets(
            row_ids, (hashes >> 32) * n_segments.astype(np.uint64)[row_ids] >> 32
        )
        subset_rows = row_ids[subset_offsets[:-1]]
        subset_sizes = np.diff(subset_offsets)
        subsets = row_sums(hashes, subset_offsets) + mix64(bands)[subset_rows]
        deletions = (np.repeat(subsets, subset_sizes) - hashes)[
            np.repeat(subset_sizes > 1, subset_sizes)
        ]
        return (
            set_indices[subset_rows],
            subsets,
            deletions,
            sizes_to_offsets(np.where(subset_sizes > 1, subset_sizes, 0)),
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, defined as its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)
