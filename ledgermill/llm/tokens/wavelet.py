"""A wavelet matrix that stores an integer sequence as one bit-plane per bit and supports rank and select.

The first plane holds every value's most significant bit. The values are then stably sorted by that bit, the
next plane holds their next bit in the new order, and so on. Following a position down the planes
reads its value, and following a value down and back up finds its positions. See Claude, Navarro and
Ordóñez, "The wavelet matrix" (2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_WORD_BITS, _BLOCK_WORDS = 64, 8
_BLOCK_BITS = _WORD_BITS * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(_WORD_BITS + 1)], np.uint64)


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit blocks, with a rank directory counting the set bits before each block (6% overhead)."""

    length: int
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        blocks = packed.view("<u8").reshape(-1, _BLOCK_WORDS)
        return cls(
            len(bits),
            blocks,
            np.append(0, np.bitwise_count(blocks).sum(axis=1, dtype=np.int64).cumsum()),
        )

    @classmethod
    def from_bytes(cls, length: int, data: memoryview | bytes) -> BitPlane:
        blocks = np.frombuffer(
            data, "<u8", (length // _BLOCK_BITS + 1) * _BLOCK_WORDS
        ).reshape(-1, _BLOCK_WORDS)
        return cls(
            length,
            blocks,
            np.frombuffer(data, "<u4", offset=blocks.nbytes).astype(np.int64),
        )

    def to_bytes(self) -> bytes:
        """Serialize the blocks, least significant bit first, then the rank directory as little-endian uint32."""
        return self.blocks.tobytes() + self.ones_before.astype("<u4").tobytes()

    @property
    def n_zeros(self) -> int:
        return self.length - int(self.ones_before[-1])

    def all_bits(self) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_idx, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS.take(
            bit_offset[:, None] - _WORD_BITS * np.arange(_BLOCK_WORDS), mode="clip"
        )
        return self.ones_before[block_idx] + np.bitwise_count(
            self.blocks[block_idx] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self.ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self.ones_before)) - self.ones_before
        )
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        query_idx = np.arange(len(ranks))
        words = self.blocks[block_idx] if bit else ~self.blocks[block_idx]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = (ranks - block_ranks[block_idx])[:, None] - (
            popcounts.cumsum(axis=1) - popcounts
        )
        word_idx = (remaining >= 0).sum(axis=1) - 1
        words = words[query_idx, word_idx]
        remaining = remaining[query_idx, word_idx]
        bit_offset = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (
                np.bitwise_count(words & _LOW_BIT_MASKS[bit_offset + step]) <= remaining
            )
        return block_idx * _BLOCK_BITS + word_idx * _WORD_BITS + bit_offset

    def below(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``positions`` with the given ``bits`` to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)


@dataclass(frozen=True)
class WaveletMatrix:
    planes: list[BitPlane]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """Build a matrix from non-negative ``values``, with one plane per bit of the maximum value."""
        max_value = max(int(values.max(initial=0)), 1)
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for bit in reversed(range(max_value.bit_length())):
            bits = (values & 1 << bit) != 0
            planes.append(BitPlane.of(bits))
            if bit:
                values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Decode all values by inverting the sorts from the last plane up. Much faster than :meth:`access`."""
        values = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        for bit, plane in enumerate(reversed(self.planes)):
            bits = plane.all_bits()
            unsorted = np.empty_like(values)
            unsorted[np.flatnonzero(~bits)] = values[: plane.n_zeros]
            unsorted[np.flatnonzero(bits)] = values[plane.n_zeros :] | 1 << bit
            values = unsorted
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            values = values << 1 | bits
            positions = plane.below(positions, bits)
        return values

    def count(self, values: np.ndarray) -> np.ndarray:
        """Count the occurrences of each of ``values``."""
        start, end = self._final_range(values)
        return end - start

    def positions_of(self, value: int) -> np.ndarray:
        """Return all positions of ``value`` in ascending order."""
        start, end = self._final_range(np.array([value]))
        positions = np.arange(start[0], end[0])
        for bit, plane in enumerate(reversed(self.planes)):
            is_set = value >> bit & 1
            positions = plane.select(is_set, positions - is_set * plane.n_zeros)
        return positions

    def _final_range(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each value's ``[start, end)`` range after the last plane, where equal values are contiguous."""
        start = np.zeros(len(values), np.int64)
        end = np.where(values >> len(self.planes) == 0, len(self), 0)
        for level, plane in enumerate(self.planes, start=1):
            bits = values >> len(self.planes) - level & 1
            start = plane.below(start, bits)
            end = plane.below(end, bits)
        return start, end
