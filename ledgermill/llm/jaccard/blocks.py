"""Pack shingle sets into size-bounded blocks and generate candidate block pairs.

Block assignment never changes the join result. A good assignment only reduces the number of candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from ledgermill.llm.jaccard.partitions import ShingleSets, Similarity
from ledgermill.llm.jaccard.shared_keys import Entries, shared_keys
from ledgermill.llm.support.hashing import HashIndex
from ledgermill.llm.support.ragged import (
    distinct_by_row,
    chunk_by_size,
    row_ids_to_offsets,
)
from ledgermill.llm.support.tasks import SLICE_BYTES, Batches, map_batches
from ledgermill.operators.skew import prepare_for_skew_join
from ledgermill.sources.scratch import materialize

BLOCK_BYTES = 1 << 20
# An anchor group is large if it spans more blocks than this. Smaller groups are cheaper to compare pairwise.
LARGE_GROUP_BLOCKS = 12
_SIGNATURES_PER_SHINGLE = 2


def select_anchors(sets: DataFrame) -> DataFrame:
    """Select each set's anchor (blocking key): a shingle that its near-duplicates are likely to select too.

    The anchor is the smallest hash in the sketch whose frequency is near the median of the sketch's shared
    shingles. This skips both random edits, which would split a group, and boilerplate, which would mix groups.
    """
    sketches = sets.select("set_id", explode("sketch").alias("shingle"))
    frequencies = prepare_for_skew_join(
        sketches.groupBy("shingle").agg(count(lit(1)).alias("n")), "shingle"
    )
    shared_shingles = array_sort(
        collect_list(when(col("n") > 1, struct("n", "shingle")))
    )
    ranked_df = (
        sketches.join(frequencies, "shingle")
        .groupBy("set_id")
        .agg(shared_shingles.alias("shared"))
    )
    median_frequency = get("shared", shiftright(size("shared") - 1, 1))["n"]
    candidates = F.filter(
        "shared",
        lambda entry: entry["n"].between(median_frequency / 3, median_frequency * 3),
    )
    return ranked_df.select(
        "set_id",
        coalesce(array_min(candidates["shingle"]), xxhash64("set_id")).alias("anchor"),
    )


def assign_blocks(anchored_sets: DataFrame, block_bytes: int) -> DataFrame:
    """Add a ``block`` column, hashing each ``anchor``'s sets into as many blocks as their total ``weight`` needs."""
    sets_with_counts = anchored_sets.join(
        prepare_for_skew_join(_block_counts(anchored_sets, block_bytes), "anchor"),
        "anchor",
    )
    return sets_with_counts.withColumn(
        "block", _block_id(pmod(xxhash64("set_id"), "n_blocks"))
    )


def pack_blocks(members: DataFrame) -> DataFrame:
    """Aggregate to one row per ``block``, with its total ``weight`` and its ``members``."""
    member = struct("set_id", "block", "copies", "weight", "text")
    blocks = members.groupBy("block").agg(collect_set(member).alias("members"))
    weight = aggregate("members.weight", lit(0).cast("long"), lambda acc, x: acc + x)
    return blocks.select("block", weight.alias("weight"), "members")


def build_block_trees(anchored_sets: DataFrame, block_bytes: int) -> DataFrame:
    """Build a binary tree over each large group's blocks, as rows of ``anchor``, ``block`` and ``parent``."""
    large_groups = _block_counts(anchored_sets, block_bytes).where(
        col("n_blocks") > LARGE_GROUP_BLOCKS
    )
    block_index = col("lot")
    indexed_blocks = large_groups.selectExpr(
        "anchor", "explode(sequence(0L, n_blocks - 1)) AS lot"
    )
    parent = when(block_index > 0, _block_id(shiftright(block_index - 1, 1)))
    return indexed_blocks.select(
        "anchor", _block_id(block_index).alias("block"), parent.alias("parent")
    )


def find_candidate_block_pairs(
    blocks: DataFrame,
    n_shingles: int,
    similarity: Similarity,
    block_components: DataFrame | None = None,
) -> DataFrame:
    """Return the block pairs (``one``, ``other``) where either block probes a signature that both contain.

    ``block_components`` optionally maps a ``block`` to its connected component (``family``). Pairs within
    a component are excluded without ever being generated as rows.
    """
    probes, index = _lookups(blocks, n_shingles, similarity)
    if block_components is None:
        matches = probes.join(index, "signature")
    else:
        index = index.join(block_components, "block", "left").withColumn(
            "family", nvl("family", "block")
        )
        signature_components = index.select("signature", "family").distinct()
        labelled_probes = probes.join(
            block_components.selectExpr("block AS seeker", "family AS own"),
            "seeker",
            "left",
        )
        cross_component_probes = labelled_probes.join(
            signature_components, "signature"
        ).where("family != nvl(own, seeker)")
        matches = cross_component_probes.join(index, ["signature", "family"])
    pair_cols = least("seeker", "block").alias("one"), greatest(
        "seeker", "block"
    ).alias("other")
    return matches.where("seeker != block").select(*pair_cols).distinct()


def tiles(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one tile per block and one per block pair, each with its combined ``weight`` and ``members``."""
    paired_blocks = pairs.withColumn("block", explode(array("one", "other"))).join(
        blocks, "block"
    )
    agg_exprs = F.sum("weight").alias("weight"), flatten(collect_list("members")).alias(
        "members"
    )
    return blocks.drop("block").unionByName(
        paired_blocks.groupBy("one", "other").agg(*agg_exprs).drop("one", "other")
    )


def split_by_weight(batch: pa.RecordBatch) -> Batches:
    return (
        batch[chunk] for chunk in chunk_by_size(batch["weight"].to_numpy(), SLICE_BYTES)
    )


def _block_id(block_index: Column) -> Column:
    return xxhash64("anchor", block_index)


def _block_counts(anchored_sets: DataFrame, block_bytes: int) -> DataFrame:
    return anchored_sets.groupBy("anchor").agg(
        ceil(F.sum("weight") / block_bytes).alias("n_blocks")
    )


def _lookups(
    blocks: DataFrame, n_shingles: int, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and the inverted index for signatures that occur in multiple blocks.

    Probe rows are (``seeker``, ``signature``), where ``seeker`` is the probing block. Index rows are
    (``block``, ``signature``).
    """

    def unpack_sets(chunk: pa.RecordBatch) -> tuple[ShingleSets, np.ndarray]:
        row_ids = np.repeat(
            np.arange(len(chunk)), chunk["members"].value_lengths().to_numpy()
        )
        return (
            ShingleSets(chunk["members"].flatten().field("text"), similarity),
            row_ids,
        )

    def deduplicate_by_block(
        chunk: pa.RecordBatch, row_ids: np.ndarray, signatures: np.ndarray
    ) -> Entries:
        distinct_signatures, _, offsets = distinct_by_row(
            signatures[np.argsort(row_ids, kind="stable")],
            row_ids_to_offsets(row_ids, len(chunk)),
        )
        return (
            np.repeat(chunk["block"].to_numpy(), np.diff(offsets)),
            distinct_signatures,
        )

    def generate_index_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
        for chunk in split_by_weight(batch):
            sets, row_ids = unpack_sets(chunk)
            set_indices, signatures = sets.index_entries()
            yield deduplicate_by_block(chunk, row_ids[set_indices], signatures)

    def build_probes(chunk: pa.RecordBatch) -> pa.RecordBatch:
        (sets, row_ids), counts = unpack_sets(chunk), chunk["lists"].flatten()
        distinct_signatures, first_indices = np.unique(
            counts.field("signature").to_numpy(), return_index=True
        )
        index = HashIndex.of(distinct_signatures.view(np.uint64))
        n_other_blocks = np.append(counts.field("n").to_numpy()[first_indices] - 1, 0)
        set_indices, probe_signatures = sets.probes(
            lambda _, signatures: n_other_blocks[index.find(signatures)]
        )
        is_shared = index.find(probe_signatures) >= 0
        block_ids, signatures = deduplicate_by_block(
            chunk, row_ids[set_indices[is_shared]], probe_signatures[is_shared]
        )
        return pa.record_batch(
            {"seeker": block_ids, "signature": signatures.view(np.int64)}
        )

    def generate_probe_batches(batches: Batches) -> Batches:
        return (
            build_probes(chunk) for batch in batches for chunk in split_by_weight(batch)
        )

    shared_signatures = shared_keys(
        blocks, generate_index_entries, _SIGNATURES_PER_SHINGLE * n_shingles
    )
    index = materialize(
        shared_signatures.selectExpr("owner AS block", "explode(keys) AS signature"),
        "signatures",
    )
    signature_counts = prepare_for_skew_join(
        index.groupBy("signature").agg(count(lit(1)).alias("n")), "signature"
    )
    counts_expr = collect_list(struct("signature", "n")).alias("lists")
    blocks_with_counts = blocks.join(
        index.join(signature_counts, "signature").groupBy("block").agg(counts_expr),
        "block",
    )
    return (
        map_batches(
            blocks_with_counts, generate_probe_batches, "seeker long, signature long"
        ),
        index,
    )
