"""Find the few keys shared by multiple owners in a corpus that produces several keys per word.

One Spark row per key would be many times the size of the text. Each task therefore packs its keys
into one binary value per bucket, and only the shared keys are emitted as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermill.llm.support.hashing import HashIndex, mix64
from ledgermill.llm.support.ragged import (
    distinct,
    list_array,
    pack,
    find_run_offsets,
    unpack,
)
from ledgermill.llm.support.tasks import Batches, map_batches

KEYS_PER_BUCKET = 1 << 20
KEYS_PER_BATCH = 1 << 21
_MIN_BUCKETS = 16
# A key is hot if it has at least this many owners in one batch.
_HOT_KEY_MIN_OWNERS = 8
_SENTINEL_OWNER = np.iinfo(np.int64).min

Entries = tuple[np.ndarray, np.ndarray]


def shared_keys(
    df: DataFrame,
    entries_fn: Callable[[pa.RecordBatch], Iterable[Entries]],
    n_entries: int,
) -> DataFrame:
    """Return each ``owner`` with the ``keys`` it shares with other owners, possibly across several rows.

    ``entries_fn`` yields arrays of owners and keys for a batch of ``df``, and must keep each owner's
    keys contiguous. If it yields an owner twice, that owner's shared keys may be duplicated in the
    output. ``n_entries`` is the estimated total number of entries.
    """
    n_buckets = max(_MIN_BUCKETS, n_entries // KEYS_PER_BUCKET)

    def bucket_entries(batches: Batches) -> Batches:
        for owners, keys in _rebatch_entries(
            chunk for batch in batches for chunk in entries_fn(batch)
        ):
            yield _pack_buckets(*_assign_buckets(owners, keys, n_buckets))

    packed_df = map_batches(
        df, bucket_entries, "bucket long, owners binary, n_keys binary, keys binary"
    )
    return packed_df.groupBy("bucket").applyInArrow(
        _find_shared_keys_in_bucket, "owner long, keys array<long>"
    )


def _rebatch_entries(chunks: Iterable[Entries]) -> Iterator[Entries]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= KEYS_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _assign_buckets(
    owners: np.ndarray, keys: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash-partition entries by key and return their buckets, owners and keys, sorted by bucket.

    Hot keys are salted per batch, so a batch's entries for a key stay co-located and are still detected
    as shared. One sentinel entry goes to the key's unsalted bucket to match owners from other batches.
    """
    owners, keys, hot_keys = _deduplicate_hot_keys(owners, keys)
    salts = (HashIndex.of(hot_keys).find(keys) >= 0) * keys.sum()
    buckets = (mix64(np.append(keys + salts, hot_keys)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    return (
        buckets[order],
        np.append(owners, np.full(len(hot_keys), _SENTINEL_OWNER))[order],
        np.append(keys, hot_keys)[order],
    )


def _deduplicate_hot_keys(
    owners: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate frequent keys per owner, and return the remaining entries and the keys that are still frequent.

    Duplicates must not make a key hot: its only owner would have no other owner to match in the salted bucket.
    """
    drop_mask = HashIndex.of(_find_frequent_keys(keys)).find(keys) >= 0
    indices = np.flatnonzero(drop_mask)
    indices = indices[np.lexsort((owners[indices], keys[indices]))]
    first_indices = indices[find_run_offsets(keys[indices], owners[indices])[:-1]]
    drop_mask[first_indices] = False
    return (
        owners[~drop_mask],
        keys[~drop_mask],
        _find_frequent_keys(keys[first_indices]),
    )


def _find_frequent_keys(keys: np.ndarray) -> np.ndarray:
    values, counts = distinct(keys)
    return values[counts >= _HOT_KEY_MIN_OWNERS]


def _pack_buckets(
    buckets: np.ndarray, owners: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    bucket_bounds = find_run_offsets(buckets)
    owner_bounds = find_run_offsets(buckets, owners)
    owner_offsets = np.searchsorted(owner_bounds, bucket_bounds)
    columns = {
        "bucket": buckets[bucket_bounds[:-1]].astype(np.int64),
        "owners": pack(owners[owner_bounds[:-1]], owner_offsets),
        "n_keys": pack(np.diff(owner_bounds).astype(np.int32), owner_offsets),
        "keys": pack(keys, bucket_bounds),
    }
    return pa.record_batch(columns)


def _find_shared_keys_in_bucket(bucket: pa.Table) -> pa.Table:
    keys = unpack(bucket["keys"], np.uint64)[0]
    owners = np.repeat(
        unpack(bucket["owners"], np.int64)[0], unpack(bucket["n_keys"], np.int32)[0]
    )
    values, counts = distinct(keys)
    duplicate_keys = HashIndex.of(values[counts > 1])
    key_ids = duplicate_keys.find(keys)
    keys, owners, key_ids = (column[key_ids >= 0] for column in (keys, owners, key_ids))

    reference_owner = np.empty(duplicate_keys.size, np.int64)
    is_shared = np.zeros(duplicate_keys.size, bool)
    reference_owner[key_ids] = owners
    is_shared[key_ids[owners != reference_owner[key_ids]]] = True
    shared_indices = np.flatnonzero(is_shared[key_ids] & (owners != _SENTINEL_OWNER))
    shared_indices = shared_indices[np.argsort(owners[shared_indices])]
    owner_bounds = find_run_offsets(owners[shared_indices])
    return pa.table(
        {
            "owner": owners[shared_indices[owner_bounds[:-1]]],
            "keys": list_array(owner_bounds, keys[shared_indices].view(np.int64)),
        }
    )
