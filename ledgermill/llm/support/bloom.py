"""A blocked Bloom filter, built from a Spark column and broadcast to the executors.

All bits for a key fall in one 512-bit block, so a lookup touches one cache line. See Putze, Sanders
and Singler, "Cache-, hash- and space-efficient Bloom filters" (2007).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    bit_or,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgermill.llm.support.hashing import mix64
from ledgermill.llm.support.ragged import list_array, sizes_to_offsets
from ledgermill.llm.support.tasks import Batches, make_arrow_udf, map_batches

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
MAX_FILTER_BYTES = 64 << 20
_LANES = [f"lane{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_LANES)


class BlockedBloomFilter:
    """Bloom filter over ``keys``, a single-column DataFrame with approximately ``n_keys`` keys.

    The filter size is capped at ``max_bytes``. Beyond that capacity the false positive rate rises,
    but there are never false negatives.
    """

    def __init__(self, keys: DataFrame, n_keys: int, max_bytes: int = MAX_FILTER_BYTES):
        n_blocks = max(1, min(n_keys * BITS_PER_KEY // 8, max_bytes) // _BLOCK_BYTES)

        def compute_masks(batches: Batches) -> Batches:
            for batch in batches:
                blocks, masks = _bits(batch["hash"], n_blocks)
                yield pa.record_batch(
                    [blocks, *masks.T.view(np.int64)], names=["block", *_LANES]
                )

        hashes = keys.select(xxhash64(keys[0]).alias("hash"))
        key_masks = map_batches(
            hashes,
            compute_masks,
            ", ".join(f"{name} long" for name in ["block", *_LANES]),
        )
        merged = (
            key_masks.groupBy("block")
            .agg(*(bit_or(lane).alias(lane) for lane in _LANES))
            .toArrow()
        )
        table = np.zeros((n_blocks, len(_LANES)), np.int64)
        table[merged["block"].to_numpy()] = np.column_stack(
            [merged[lane].to_numpy() for lane in _LANES]
        )
        self._spark = keys.sparkSession
        self._table = self._spark.sparkContext.broadcast(table.view(np.uint64))
        self.n_bytes = table.nbytes

    def might_hold(self, value: Column) -> Column:
        """Test ``value`` for membership. False means it is definitely not a key."""
        table = self._table
        return make_arrow_udf(
            self._spark, lambda hashes: _probe(table.value, hashes), "boolean"
        )(xxhash64(value))

    def possible_keys(self, values: Column) -> Column:
        """Filter the array column ``values`` to the elements that might be keys."""
        table = self._table

        def probe_lists(hashes: pa.ListArray) -> pa.ListArray:
            return list_array(
                sizes_to_offsets(hashes.value_lengths().to_numpy()),
                _probe(table.value, hashes.flatten()),
            )

        hashes = transform(values, lambda value: xxhash64(value))
        matches = make_arrow_udf(self._spark, probe_lists, "array<boolean>")(hashes)
        return array_compact(
            zip_with(values, matches, lambda value, is_match: when(is_match, value))
        )


def _bits(hashes: pa.Array, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and a single-bit mask for each lane of that block."""
    unsigned = hashes.to_numpy().view(np.uint64)
    bit_positions = (
        mix64(unsigned)[:, None] >> 6 * np.arange(len(_LANES), dtype=np.uint64) & 63
    )
    return (unsigned % n_blocks).view(np.int64), np.uint64(1) << bit_positions


def _probe(table: np.ndarray, hashes: pa.Array) -> pa.BooleanArray:
    blocks, masks = _bits(hashes, len(table))
    return pa.array((table[blocks] & masks).all(axis=1))
