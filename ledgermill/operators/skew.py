"""Helpers for mitigating data skew, so that a hot key does not overload a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, broadcast, col, explode, expr, xxhash64

from ledgermill.sources.scratch import materialize_and_count

HOT_GROUP_ROWS = 250_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
# About 20 MB for rows with a few numeric or date columns.
BROADCAST_ROWS = 500_000
# The Bloom filter uses one 64-bit word for every few keys and is capped at about 40 MB.
_KEYS_PER_WORD, _SIEVE_WORDS = 4, 1 << 20


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if ``n_rows`` is small enough. Assumes that ``rows`` are narrow."""
    return broadcast(rows) if n_rows <= BROADCAST_ROWS else rows


def bloom_prefilter(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Keep the ``rows`` that match one of about ``n_keys`` ``keys``, plus false positives, without shuffling ``rows``.

    The keys are broadcast as a Bloom filter of bounded size. Use this before a highly selective exact join.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(
        f"shiftrightunsigned({key_hash}, 18) % {min(n_keys // _KEYS_PER_WORD + 1, _SIEVE_WORDS)}"
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def select_join_keys(
    rows: DataFrame, key: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Select the join keys of ``rows`` for a semi or anti join.

    Keys are deduplicated so that a hot key cannot overload one task. That shuffle is skipped if ``n_rows``
    shows that the whole input fits in one task.
    """
    keys = rows.select(*key)
    return keys if n_rows is not None and n_rows <= HOT_GROUP_ROWS else keys.distinct()


def prepare_for_skew_join(lookup: DataFrame, key: str) -> DataFrame:
    """Prepare ``lookup`` for a join on ``key`` in which the other side may be skewed.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. A side that was just grouped or windowed by the key would skip its shuffle, leaving the
    hot key in one task. Passing the key through ``explode`` hides that partitioning from the planner.
    """
    return lookup.withColumn(key, explode(array(key)))


def hot_groups(
    rows: DataFrame, group: Sequence[str], min_rows: int | None = None
) -> DataFrame | None:
    """Return the ``group_hash`` of each group estimated to be too large for one task, or None if there are none.

    Sizes are estimated from a sample. This only affects how a group is computed, never its result.
    """
    min_rows = min_rows or HOT_GROUP_ROWS
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts = (
        rows.sample(fraction=fraction, seed=0)
        .groupBy(xxhash64(*group).alias("group_hash"))
        .count()
    )
    hot_keys, n_hot = materialize_and_count(
        counts.where(col("count") >= min_rows * fraction).drop("count"), "hot-groups"
    )
    return hot_keys if n_hot else None
