"""Spark plan for the similarity join. No step samples or caps, so every link (similar pair) is found.

1. Deduplicate documents with identical shingle sets into one set with a copy count.
2. Prune sets with too many unique shingles to reach the threshold, since a shingle in no other set
   counts against every comparison. A fixed fraction of the hash space proves this for most sets.
3. Pack the remaining sets into size-bounded blocks, co-locating likely matches.
4. Index blocks by their sets' signatures (see :mod:`.partitions`). Each set selects its probes by
   the actual posting list lengths, and the probes produce the candidate block pairs.
5. Treat each block and each candidate block pair as a tile, which a single task verifies exactly.

A large group of near-duplicates spans many blocks, so its work is spread across many tiles. A tile
returns one row per set, not per pair. Counting the links in such a group takes a number of
comparisons quadratic in its distinct texts, as is the number of links itself.

Deduplication needs only the connected components, so it first compares a large group's blocks along
the edges of a tree, each with at most three others. Each resulting component (``family``) is repacked
into its own blocks. Step 4 skips pairs of those blocks, as links between them cannot change a component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    size,
    struct,
    xxhash64,
)

from ledgermill.llm.jaccard.blocks import (
    BLOCK_BYTES,
    select_anchors,
    split_by_weight,
    build_block_trees,
    assign_blocks,
    find_candidate_block_pairs,
    pack_blocks,
    tiles,
)
from ledgermill.llm.jaccard.partitions import ShingleSets, Similarity
from ledgermill.llm.jaccard.shared_keys import Entries, shared_keys
from ledgermill.llm.jaccard.tiles import Tiles
from ledgermill.llm.support.bloom import BlockedBloomFilter
from ledgermill.llm.support.hashing import HashIndex, mix64
from ledgermill.llm.support.ragged import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    struct_array,
)
from ledgermill.llm.support.tasks import (
    Batches,
    map_batches,
    slice_by_bytes,
    make_text_udf,
    unique_column_name,
)
from ledgermill.operators.graph import connected_components
from ledgermill.operators.skew import prepare_for_skew_join
from ledgermill.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

# Per-set overhead added to the text size, which also bounds the number of sets in a block.
_SET_BYTES = 1 << 10
# Fraction of the hash space read in step 2, as a multiple of the minimum needed to prune a set.
_SCREEN_MARGIN = 1.6
_SKETCH_SHINGLES = 9
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


class JaccardJoin:
    """Self-joins ``documents`` (``doc_id``, ``text``), linking all pairs that meet the ``similarity`` threshold.

    Text is tokenized on whitespace, with A-Z lowercased. A text that is null or has no words has an
    empty set and matches nothing. Duplicate rows count as copies of each other, null ids are passed
    through, and texts are never truncated.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: Similarity = Similarity(),
        block_bytes: int = BLOCK_BYTES,
    ):
        self._documents = documents
        self._similarity = similarity
        self._block_bytes = block_bytes
        texts = documents.select(_row_identity().alias("identity"), "text")
        self._members = materialize(
            _compute_sketches(texts, similarity), "shingle-sets"
        )
        self._sets, n_screened = materialize_and_measure(
            _distinct_sets(self._members), "sets", F.sum("n_screened")
        )

        candidate_sets = _prune_unmatchable_sets(
            self._sets, texts, n_screened or 0, similarity
        )
        totals = struct(count("set_id"), nvl(F.sum("n_shingles"), lit(0)))
        candidate_sets, (n_sets, self._n_shingles) = materialize_and_measure(
            candidate_sets, "open-sets", totals
        )
        anchored_sets = candidate_sets.select(
            "set_id", "identity", "copies", "weight"
        ).join(select_anchors(candidate_sets), "set_id")
        self._anchored = materialize(anchored_sets, "anchors")
        maybe_candidate = BlockedBloomFilter(
            candidate_sets.select("identity"), n_sets
        ).might_hold(col("identity"))
        members = texts.where(maybe_candidate).join(
            assign_blocks(self._anchored, block_bytes), "identity"
        )
        self._blocks = materialize(pack_blocks(members), "blocks")

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` to other rows.

        ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own.
        """
        return self._grouped(self._all_links).select(
            "identity.doc_id", "n_shingles", "component_id", "n_links"
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``jaccard`` per link between distinct sets, using each set's lowest id."""
        links = self._verified(
            self._all_tiles, Tiles.pairs, "one long, other long, jaccard double"
        )
        doc_ids = self._sets.select("set_id", "identity.doc_id")
        doc_pairs = links.join(doc_ids.toDF("one", "a"), "one").join(
            doc_ids.toDF("other", "b"), "other"
        )
        return doc_pairs.select(
            least("a", "b").alias("doc_id"),
            greatest("a", "b").alias("other_id"),
            "jaccard",
        )

    def deduplicated(self) -> DataFrame:
        """Return the document with the smallest id in each connected component, with all its columns.

        A Bloom filter lets documents without links bypass the shuffle. Duplicates of a retained row
        are combined map-side before they are shuffled.
        """
        join_key, keep_col = (
            unique_column_name(self._documents, name) for name in ("identity", "stays")
        )
        linked_df = self._grouped(self._spanning_links).where("n_links > 0")
        keep_flags = linked_df.select(
            "identity", col("identity") == col("leader")
        ).distinct()
        keep_flags, n_flags = materialize_and_count(
            keep_flags.toDF(join_key, keep_col), "group-leaders"
        )
        in_bloom_filter = BlockedBloomFilter(
            keep_flags.select(f"{join_key}.doc_id"), n_flags
        ).might_hold(col("doc_id"))
        maybe_linked = in_bloom_filter & nvl("text", lit("")).rlike(_WORD_CHARACTER)

        flagged_df = (
            self._documents.where(maybe_linked)
            .withColumn(join_key, _row_identity())
            .join(keep_flags, join_key, "left")
        )
        deduplicated_df = flagged_df.where(nvl(keep_col, lit(True))).dropDuplicates(
            [join_key]
        )
        return self._documents.where(~maybe_linked).union(
            deduplicated_df.drop(join_key, keep_col)
        )

    @cached_property
    def _all_tiles(self) -> DataFrame:
        return self._tiles_of(self._blocks)

    @cached_property
    def _all_links(self) -> DataFrame:
        return self._links_in(self._all_tiles)

    @cached_property
    def _spanning_links(self) -> DataFrame:
        """A subset of links with the same connected components. Counts only indicate whether a set has any links."""
        trees, n_tree_blocks = materialize_and_count(
            build_block_trees(self._anchored, self._block_bytes), "crowds"
        )
        if not n_tree_blocks:
            return self._all_links
        tree_blocks = self._blocks.join(trees.drop("parent"), "block")
        tree_edges = trees.where("parent IS NOT NULL").selectExpr(
            "block AS one", "parent AS other"
        )
        tree_links = self._links_in(tiles(tree_blocks.drop("anchor"), tree_edges))

        sets = tree_blocks.selectExpr("anchor", "inline(members)").drop("block")
        assignments = materialize(
            _assign_blocks_by_component(
                sets, _find_connected_sets(tree_links), self._block_bytes
            ),
            "families",
        )
        repacked_blocks = materialize(
            pack_blocks(sets.join(assignments, "set_id")), "blocks"
        )
        other_blocks = self._blocks.join(trees, "block", "left_anti")
        block_components = (
            assignments.where("family IS NOT NULL").select("block", "family").distinct()
        )
        return tree_links.union(
            self._links_in(
                self._tiles_of(other_blocks.union(repacked_blocks), block_components)
            )
        )

    def _tiles_of(
        self, blocks: DataFrame, block_components: DataFrame | None = None
    ) -> DataFrame:
        return tiles(
            blocks,
            materialize(
                find_candidate_block_pairs(
                    blocks, self._n_shingles, self._similarity, block_components
                ),
                "meetings",
            ),
        )

    def _links_in(self, tiles_df: DataFrame) -> DataFrame:
        tile_summaries = self._verified(
            tiles_df, Tiles.summary, "set_id long, root long, n_links long"
        )
        return materialize(tile_summaries, "tile-links")

    def _grouped(self, tile_summaries: DataFrame) -> DataFrame:
        """Return each row with its ``component_id``, ``n_links`` and, if linked, its representative (``leader``)."""
        n_links = nvl("n_links", lit(0)) + col("copies") - 1
        sets = self._sets.join(
            _find_connected_sets(tile_summaries), "set_id", "left"
        ).select(
            "digest",
            "check",
            "identity",
            nvl("node", "set_id").alias("node"),
            n_links.alias("n_links"),
        )
        linked_sets = materialize(sets.where("n_links > 0"), "linked-sets")
        representatives = linked_sets.groupBy("node").agg(
            F.min("identity").alias("leader")
        )
        labelled_sets = linked_sets.join(
            prepare_for_skew_join(representatives, "node"), "node"
        ).select("digest", "check", "leader", "n_links")
        labelled_members = self._members.join(
            labelled_sets, ["digest", "check"], "left"
        ).fillna(0, ["n_links"])
        return labelled_members.withColumn(
            "component_id", coalesce("leader", "identity")["doc_id"]
        )

    def _verified(
        self,
        tiles_df: DataFrame,
        result_fn: Callable[[Tiles], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        similarity = self._similarity

        def verify(batches: Batches) -> Batches:
            return (
                result_fn(Tiles(chunk["members"], similarity))
                for batch in batches
                for chunk in split_by_weight(batch)
            )

        return map_batches(tiles_df, verify, schema)


def _find_connected_sets(tile_summaries: DataFrame) -> DataFrame:
    """Merge tile summaries into one row per ``set_id``, with its ``n_links`` and component root (``node``)."""
    set_summaries = tile_summaries.groupBy("set_id").agg(
        F.min("root").alias("node"), F.sum("n_links").alias("n_links")
    )
    root_edges = (
        tile_summaries.join(set_summaries, "set_id")
        .where("root != node")
        .select("root", "node")
        .distinct()
    )
    root_edges, n_edges = materialize_and_count(
        root_edges.toDF("src", "dst"), "bridges"
    )
    if not n_edges:
        return set_summaries
    merged_df = set_summaries.join(connected_components(root_edges), "node", "left")
    return merged_df.select(
        "set_id", coalesce("component", "node").alias("node"), "n_links"
    )


def _assign_blocks_by_component(
    sets: DataFrame, components: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each ``set_id`` a new ``block``, plus a ``family`` id if its component spans multiple blocks."""
    labelled_sets = sets.select("set_id", "anchor", "weight").join(
        components, "set_id", "left"
    )
    labelled_sets = materialize(
        labelled_sets.withColumn("node", nvl("node", "set_id")), "crowded-sets"
    )
    large_components = (
        labelled_sets.groupBy("node")
        .agg(F.sum("weight").alias("total"))
        .where(col("total") > block_bytes)
    )
    component_ids = prepare_for_skew_join(
        large_components.select(
            "node", xxhash64(lit("family"), "node").alias("family")
        ),
        "node",
    )
    # All of a large group's blocks are replaced, so sets with a null family can safely reuse its anchor.
    anchored_sets = labelled_sets.join(component_ids, "node", "left").withColumn(
        "anchor", nvl("family", "anchor")
    )
    return assign_blocks(anchored_sets, block_bytes).select("set_id", "block", "family")


def _row_identity() -> Column:
    """Build a composite key that distinguishes rows with duplicate ids and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("content")
    )


def _is_screened(hashes: np.ndarray, similarity: Similarity) -> np.ndarray:
    return hashes & 0xFFFF < round(
        _SCREEN_MARGIN * (100 - similarity.percent) / 100 * 0x10000
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's shingle set size, 128-bit digest and bottom-k sketch (a uniform sample of the set)."""

    def sketch_batch(batch: pa.Array) -> pa.StructArray:
        sets = ShingleSets(batch, similarity)
        sketch_sizes = np.minimum(sets.sizes, _SKETCH_SHINGLES)
        return struct_array(
            digest=sets.digests(),
            check=row_sums(mix64(sets.hashes), sets.offsets).view(np.int64),
            n_shingles=sets.sizes,
            n_screened=row_sums(_is_screened(sets.hashes, similarity), sets.offsets),
            sketch=list_array(
                sizes_to_offsets(sketch_sizes),
                sets.hashes[concat_ranges(sets.offsets[:-1], sketch_sizes)].view(
                    np.int64
                ),
            ),
        )

    result_type = "struct<digest: long, check: long, n_shingles: long, n_screened: long, sketch: array<long>>"
    set_summary = make_text_udf(texts.sparkSession, sketch_batch, result_type)(
        "text"
    ).alias("set")
    weight = (octet_length("text") + _SET_BYTES).cast("long").alias("weight")
    return texts.select("identity", weight, set_summary).select(
        "identity", "weight", "set.*"
    )


def _distinct_sets(members: DataFrame) -> DataFrame:
    representative = F.min(
        struct("identity", "weight", "n_shingles", "n_screened", "sketch")
    ).alias("first")
    sets = (
        members.where("n_shingles > 0")
        .groupBy("digest", "check")
        .agg(representative, count(lit(1)).alias("copies"))
    )
    return sets.select(
        monotonically_increasing_id().alias("set_id"),
        "digest",
        "check",
        "copies",
        "first.*",
    )


def _prune_unmatchable_sets(
    sets: DataFrame, texts: DataFrame, n_screened: int, similarity: Similarity
) -> DataFrame:
    """Drop sets that provably have too many unshared shingles to reach the similarity threshold."""

    def extract_screened_shingles(batch: pa.RecordBatch) -> Iterator[Entries]:
        seen = HashIndex(len(batch))
        for chunk in slice_by_bytes(batch["text"]):
            shingles = ShingleSets(batch["text"][chunk], similarity)
            digests = shingles.digests()
            first_indices = np.unique(digests, return_index=True)[1]
            is_new = np.zeros(len(digests), bool)
            is_new[first_indices] = (
                seen.find(digests[first_indices].view(np.uint64)) < 0
            )
            seen.add(digests[is_new].view(np.uint64))
            keep_mask = _is_screened(shingles.hashes, similarity) & np.repeat(
                is_new, shingles.sizes
            )
            yield np.repeat(
                digests, row_sums(keep_mask, shingles.offsets)
            ), shingles.hashes.compress(keep_mask)

    shared_shingles = shared_keys(
        texts.select("text"), extract_screened_shingles, n_screened
    )
    shared_counts = shared_shingles.groupBy(col("owner").alias("digest")).agg(
        F.sum(size("keys")).alias("n_shared")
    )
    max_overlap = col("n_shingles") - col("n_screened") + nvl("n_shared", lit(0))
    return sets.join(shared_counts, "digest", "left").where(
        100 * max_overlap >= similarity.percent * col("n_shingles")
    )
