"""Find similar pairs within tiles. A tile holds the texts of one block, or of two blocks with matching signatures.

Each tile's shingle sets are indexed and probed again, this time per set, and each candidate pair is
verified against the exact shingles. Every pair of sets belongs to only one tile, so matches can be
counted locally without deduplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgermill.llm.jaccard.partitions import ShingleSets, Similarity
from ledgermill.llm.support.hashing import HashIndex, mix64
from ledgermill.llm.support.ragged import (
    distinct,
    chunk_by_size,
    row_ids_to_offsets,
    sizes_to_offsets,
    offsets_to_row_ids,
    find_run_offsets,
)

_WORDS_PER_STEP = 1 << 17
_SETS_PER_STEP = 128


class Tiles:
    """A batch of tiles, each a list of ``members`` with ``set_id``, ``block``, ``copies`` and ``text``."""

    def __init__(self, members: pa.ListArray, similarity: Similarity):
        self._percent = similarity.percent
        self._tile_offsets = sizes_to_offsets(members.value_lengths().to_numpy())
        self._tile_of = offsets_to_row_ids(self._tile_offsets)
        flat_members = members.flatten()
        self._set_ids = flat_members.field("set_id").to_numpy()
        self._blocks = flat_members.field("block").to_numpy()
        self._copies = flat_members.field("copies").to_numpy()
        self._sets = ShingleSets(flat_members.field("text"), similarity)

    def pairs(self) -> pa.RecordBatch:
        """Return one row per matching pair: set ids ``one`` and ``other``, and their ``jaccard`` similarity."""
        left, right, jaccard = self._links()
        return pa.record_batch(
            {
                "one": self._set_ids[left],
                "other": self._set_ids[right],
                "jaccard": jaccard,
            }
        )

    def summary(self) -> pa.RecordBatch:
        """Return each matched ``set_id`` with its component root and the number of documents it matches.

        The root is the lowest set id in the set's connected component within its tile.
        """
        left, right, _ = self._links()
        n_links = np.zeros(len(self._set_ids), np.int64)
        np.add.at(n_links, left, self._copies[right])
        np.add.at(n_links, right, self._copies[left])
        labels = _label_components(len(n_links), left, right)
        roots = self._set_ids.copy()
        matched = np.flatnonzero(n_links)
        np.minimum.at(roots, labels, self._set_ids)
        return pa.record_batch(
            {"set_id": self._set_ids, "root": roots[labels], "n_links": n_links}
        ).take(matched)

    def _links(self) -> tuple[np.ndarray, ...]:
        bitmaps, sizes = self._shared_shingles()
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for left_candidates, right_candidates in self._candidates():
            for chunk in chunk_by_size(
                np.full(len(left_candidates), bitmaps.shape[1]), _WORDS_PER_STEP
            ):
                left = left_candidates[chunk]
                right = right_candidates[chunk]
                intersection = np.bitwise_count(bitmaps[left] & bitmaps[right]).sum(
                    axis=1, dtype=np.int64
                )
                union = sizes[left] + sizes[right] - intersection
                is_match = 100 * intersection >= self._percent * union
                matches.append(
                    (
                        left[is_match],
                        right[is_match],
                        intersection[is_match] / union[is_match],
                    )
                )
        return tuple(map(np.concatenate, zip(*matches)))

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each set with the smaller sets its probes hit. Two-block tiles yield only cross-block pairs."""
        sizes = self._sets.sizes
        blocks = self._blocks
        tile_starts = self._tile_offsets[self._tile_of]
        has_two_blocks = (
            np.bincount(self._tile_of, blocks != blocks[tile_starts])[self._tile_of] > 0
        )
        probe_sets, hit_bitmaps = self._lookups()
        for start in range(0, len(probe_sets), _SETS_PER_STEP):
            bits = np.unpackbits(
                hit_bitmaps[start : start + _SETS_PER_STEP].view(np.uint8),
                axis=1,
                bitorder="little",
            )
            rows, positions = np.divmod(np.flatnonzero(bits.view(bool)), bits.shape[1])
            left = probe_sets[start + rows]
            right = tile_starts[left] + positions
            is_smaller = (sizes[right] < sizes[left]) | (
                sizes[right] == sizes[left]
            ) & (right < left)
            is_candidate = is_smaller & (
                100 * sizes[right] >= self._percent * sizes[left]
            )
            is_candidate &= (blocks[left] != blocks[right]) == has_two_blocks[left]
            yield left[is_candidate], right[is_candidate]

    def _lookups(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets whose probes hit another set, each with a bitmap of hits by position in the tile."""
        salts = mix64(mix64(self._tile_of))
        indexed_sets, signatures = self._sets.index_entries()
        keys, counts = distinct(signatures + salts[indexed_sets])
        shared_index = HashIndex.of(keys[counts > 1])
        n_others = np.append(counts[counts > 1] - 1, 0)
        probe_sets, probe_keys = self._sets.probes(
            lambda sets, sigs: n_others[shared_index.find(sigs + salts[sets])]
        )

        probe_keys += salts[probe_sets]
        hits = np.flatnonzero(shared_index.find(probe_keys) >= 0)
        hits = hits[np.argsort(probe_sets[hits], kind="stable")]
        probe_sets = probe_sets[hits]
        probe_keys = probe_keys[hits]
        probe_index = HashIndex.of(distinct(probe_keys)[0])
        key_ids = probe_index.find(signatures + salts[indexed_sets])
        indexed_sets = indexed_sets[key_ids >= 0]
        bitmaps = _build_bitmaps(
            key_ids[key_ids >= 0],
            indexed_sets - self._tile_offsets[self._tile_of[indexed_sets]],
            probe_index.size,
        )
        run_starts = find_run_offsets(probe_sets)[:-1]
        return probe_sets[run_starts], np.bitwise_or.reduceat(
            bitmaps[probe_index.find(probe_keys)], run_starts, axis=0
        )

    def _shared_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's bitmap over the shingles shared by multiple sets in its tile, and its exact size."""
        shingle_ids, offsets = self._sets.exact()
        sets = offsets_to_row_ids(offsets)
        keys = (self._tile_of[sets] << 32 | shingle_ids).view(np.uint64)
        unique_keys, counts = distinct(keys)
        shared_keys = unique_keys[counts > 1]
        tile_starts = row_ids_to_offsets(
            (shared_keys >> 32).view(np.int64), len(self._tile_offsets) - 1
        )
        positions = HashIndex.of(shared_keys).find(keys)
        sets = sets[positions >= 0]
        positions = positions[positions >= 0]
        return _build_bitmaps(
            sets, positions - tile_starts[self._tile_of[sets]], len(self._tile_of)
        ), np.diff(offsets)


def _build_bitmaps(rows: np.ndarray, positions: np.ndarray, n_rows: int) -> np.ndarray:
    bitmaps = np.zeros((n_rows, positions.max(initial=0) // 64 + 1), "<u8")
    np.bitwise_or.at(
        bitmaps.ravel(),
        rows * bitmaps.shape[1] + (positions >> 6),
        (1 << (positions & 63)).view(np.uint64),
    )
    return bitmaps


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node in its connected component, given undirected ``src``-``dst`` edges."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return parents
