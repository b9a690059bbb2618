"""Join and aggregate word vectors over text blocks when the vocabulary is too large to broadcast.

Words are hash-partitioned into *shards*, stored as one row each. A word's *slot* is its index in its shard.
Each block-shard pair exchanges a single row of packed arrays, so Spark never shuffles one row per
word, and the word strings are compared only once no matter how often their vectors are fetched.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct

from ledgermill.llm.support.ragged import (
    list_array,
    sizes_to_offsets,
    pack,
    find_run_offsets,
    struct_array,
    unpack,
)
from ledgermill.llm.support.tasks import make_text_udf
from ledgermill.llm.support.words import Words

REQUESTS_TYPE = "array<struct<shard long, first long, words string>>"
PARTS_SCHEMA = "shard long, slots binary, vectors binary"


def shard_words(counts_df: DataFrame, n_shards: int) -> DataFrame:
    """Group ``word`` and ``n`` rows into one row per ``shard``, with space-separated ``words`` and their ``n``."""
    shard_id = make_text_udf(
        counts_df.sparkSession,
        lambda words: pa.array(_shard_ids(words, n_shards)),
        "long",
    )("word")
    entries = sort_array(collect_list(struct("word", "n"))).alias("entries")
    shards_df = counts_df.withColumn("shard", shard_id).groupBy("shard").agg(entries)
    return shards_df.select(
        "shard",
        array_join("entries.word", " ").alias("words"),
        col("entries.n").alias("n"),
    )


def unpack_words(table: pa.Table) -> pa.ListArray:
    return pc.split_pattern(table["words"].combine_chunks(), " ")


def build_lookup_requests(
    words: pa.Array, n_shards: int
) -> tuple[pa.StructArray, np.ndarray]:
    """Return a block's distinct ``words`` grouped by shard, and the sort order that ``places`` indexes into."""
    shard_ids = _shard_ids(words, n_shards)
    order = np.argsort(shard_ids, kind="stable")
    offsets = find_run_offsets(shard_ids[order])
    joined_words = pc.binary_join(list_array(offsets, words.take(order)), " ")
    return (
        struct_array(
            shard=shard_ids[order[offsets[:-1]]], first=offsets[:-1], words=joined_words
        ),
        order,
    )


def find_words(requests_df: DataFrame, shards_df: DataFrame) -> DataFrame:
    """Look up the requested words and return the ``places`` and ``slots`` of matches per ``block`` and ``shard``."""

    def lookup_slots(requests: pa.Table, shard: pa.Table) -> pa.Table:
        words = unpack_words(requests)
        slots = (
            pc.index_in(words.flatten(), unpack_words(shard).flatten())
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero(slots >= 0)
        offsets = sizes_to_offsets(words.value_lengths().to_numpy())
        match_offsets = np.searchsorted(matches, offsets)
        positions = matches + np.repeat(
            requests["first"].to_numpy() - offsets[:-1], np.diff(match_offsets)
        )
        packed = {
            "places": pack(positions.astype(np.int32), match_offsets),
            "slots": pack(slots[matches], match_offsets),
        }
        return pa.table(
            {"block": requests["block"], "shard": requests["shard"], **packed}
        ).filter(np.diff(match_offsets) > 0)

    cogrouped = requests_df.groupBy("shard").cogroup(
        shards_df.select("shard", "words").groupBy("shard")
    )
    return cogrouped.applyInArrow(
        lookup_slots, "block long, shard long, places binary, slots binary"
    )


def fetch_vectors(matches_df: DataFrame, shards_df: DataFrame, dim: int) -> DataFrame:
    """Add the matched words' float32 ``vectors`` to the output of :func:`find_words`."""

    def append_vectors(matches: pa.Table, shard: pa.Table) -> pa.Table:
        slots, offsets = unpack(matches["slots"], np.int32)
        return matches.append_column(
            "vectors", pack(unpack_vectors(shard, dim)[slots].ravel(), offsets * dim)
        )

    cogrouped = matches_df.groupBy("shard").cogroup(
        shards_df.select("shard", "vectors").groupBy("shard")
    )
    return cogrouped.applyInArrow(
        append_vectors,
        "block long, shard long, places binary, slots binary, vectors binary",
    )


def unpack_vectors(table: pa.Table, dim: int, dtype: type = np.float32) -> np.ndarray:
    return unpack(table["vectors"], dtype)[0].reshape(-1, dim)


def pack_vectors_by_shard(
    shard_ids: np.ndarray, slots: np.ndarray, vectors: np.ndarray
) -> pa.Table:
    """Pack vectors keyed by shard and slot into one row per shard."""
    order = np.argsort(shard_ids, kind="stable")
    offsets = find_run_offsets(shard_ids[order])
    packed = pack(slots[order].astype(np.int32), offsets), pack(
        vectors[order].ravel(), offsets * vectors.shape[1]
    )
    return pa.table(
        [shard_ids[order[offsets[:-1]]], *packed], names=["shard", "slots", "vectors"]
    )


def sum_by_slot(
    partials: pa.Table, n_slots: int, dim: int, dtype: type = np.float64
) -> np.ndarray:
    slots = unpack(partials["slots"], np.int32)[0].astype(np.intp)
    columns = unpack_vectors(partials, dim, dtype).T
    return np.stack(
        [np.bincount(slots, column, n_slots) for column in columns],
        axis=1,
        dtype=np.float64,
    )


def sum_parts(partials_df: DataFrame, dim: int) -> DataFrame:
    """Aggregate float32 partial sums into one float64 row per shard, including a ``total`` over all slots."""

    def sum_shard(partials: pa.Table) -> pa.Table:
        slots = np.flatnonzero(np.bincount(unpack(partials["slots"], np.int32)[0]))
        sums = sum_by_slot(partials, 0, dim, np.float32)[slots]
        packed = pack_vectors_by_shard(
            np.full(len(slots), partials["shard"][0].as_py()), slots, sums
        )
        return packed.append_column("total", pa.array([sums.sum(axis=0)]))

    return partials_df.groupBy("shard").applyInArrow(
        sum_shard, f"{PARTS_SCHEMA}, total array<double>"
    )


def with_vectors(
    shards_df: DataFrame,
    sums_df: DataFrame,
    dim: int,
    vector_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Set ``vectors`` by applying ``vector_fn`` to each word's sum from :func:`sum_parts` and its count ``n``."""

    def compute_vectors(shard: pa.Table, partials: pa.Table) -> pa.Table:
        counts = shard["n"].combine_chunks().flatten().to_numpy()
        vectors = (
            vector_fn(sum_by_slot(partials, len(counts), dim), counts[:, None])
            .astype(np.float32)
            .ravel()
        )
        return shard.append_column(
            "vectors", pack(vectors, sizes_to_offsets([len(vectors)]))
        )

    cogrouped = (
        shards_df.select("shard", "words", "n")
        .groupBy("shard")
        .cogroup(sums_df.groupBy("shard"))
    )
    return cogrouped.applyInArrow(
        compute_vectors, "shard long, words string, n array<long>, vectors binary"
    )


def _shard_ids(words: pa.Array, n_shards: int) -> np.ndarray:
    return Words(words).hashes().view(np.int64) % n_shards
