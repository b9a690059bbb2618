"""Vectorised 64-bit hashing of byte ranges and word windows, and a hash table for lookups.

The hashes are deterministic across processes, so they can be compared across tasks and retries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgermill.llm.support.ragged import sizes_to_offsets, concat_ranges

# 2**64 divided by the golden ratio, and the multipliers of the SplitMix64 finalizer.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(_GOLDEN_RATIO), -1, 1 << 64))
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to each integer."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte range of ``data``. The buffer must be padded because it is read eight bytes at a time."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _BYTE_MASKS.take(bytes_left, mode="clip")
        return mix64(chunks + bytes_left.view(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_tail = (lengths[long_idx] - 1) >> 3
    offsets = 8 * concat_ranges(1, n_tail)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_idx], n_tail) + offsets,
        np.repeat(lengths[long_idx], n_tail) - offsets,
    )
    hashes[long_idx] += np.add.reduceat(tail_hashes, sizes_to_offsets(n_tail)[:-1])
    return hashes


class WindowHashes:
    """Polynomial rolling hash over a sequence of hashes, with constant-time lookup for any window."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _GOLDEN_RATIO).cumprod(), out=self._sums[1:]
        )
        self._inverse_powers = np.full(len(hashes), _GOLDEN_RATIO_INVERSE).cumprod()

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode the rows of ``matrix`` as zero-based ids. Two rows share an id if and only if they are equal."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type,
        len(matrix),
        [None, pa.py_buffer(np.ascontiguousarray(matrix).ravel())],
    )
    return rows.dictionary_encode().indices.to_numpy()


class HashIndex:
    """Vectorised open-addressing hash table that assigns ids to distinct 64-bit keys in insertion order."""

    def __init__(self, capacity: int):
        self._bits = max(3 * capacity, 1).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int32)
        self._keys = np.zeros(capacity + 1, np.uint64)
        self.capacity = capacity
        self.size = 0

    @classmethod
    def of(cls, keys: np.ndarray) -> HashIndex:
        index = cls(len(keys))
        index.add(keys)
        return index

    def add(self, keys: np.ndarray) -> None:
        """Insert ``keys``, which must be unique and not already in the index."""
        ids = np.arange(self.size, self.size + len(keys))
        self._keys[ids] = keys
        self.size += len(keys)
        slots = self._first_slots(keys)
        while len(ids):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = ids[is_free]
            is_collision = self._slots[slots] != ids
            ids = ids[is_collision]
            slots = self._next_slots(slots[is_collision])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or -1 if it is missing."""
        slots = self._first_slots(keys)
        result = self._slots[slots].astype(np.int64)
        pending = np.flatnonzero((result >= 0) & (self._keys[result] != keys))
        slots = slots[pending]
        while len(pending):
            slots = self._next_slots(slots)
            result[pending] = ids = self._slots[slots]
            is_collision = (ids >= 0) & (self._keys[ids] != keys[pending])
            pending = pending[is_collision]
            slots = slots[is_collision]
        return result

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _GOLDEN_RATIO >> 64 - self._bits).view(np.int64)

    def _next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)
