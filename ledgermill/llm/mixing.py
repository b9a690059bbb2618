"""Mix sources by target weight, interleaved so that every contiguous range stays close to those weights.

Each source's documents are shuffled, concatenated, reshuffled for each additional epoch and split
into blocks with a fixed word count. The mix is a sequence of slots. Slot ``i`` takes the ``i``-th van
der Corput point, which is ``i`` with its bits reversed, and is assigned to the source whose cumulative
weight range contains that point. A source's ``r``-th slot then holds its ``r``-th block.

Weights are measured in blocks, so each source gets exactly its number of slots, and its last block
is truncated at its target. Planning a mix shuffles only ids and sizes, and a large source is
distributed across many tasks at every step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    concat_ws,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ledgermill.llm.support.prefix_sums import with_exclusive_prefix_sum
from ledgermill.llm.support.tasks import unique_column_name
from ledgermill.sources.scratch import materialize, materialize_and_measure

BLOCK_WORDS = 1024
MAX_EPOCHS = 3
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bin size that turns the range join between points and sources into an equi-join.
_CELL_POINTS = 256


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources.

    ``sources`` has one row per ``source`` with its ``source_rank``, ``source_size``, ``weight`` and ``target``.
    ``schedule``, ordered by ``slot`` and then ``place``, defines the mix: each row takes ``n_words`` words of
    ``doc_id`` starting at ``first_word``, in its source's ``epoch``. Slot numbers are not contiguous.
    """

    sources: DataFrame
    schedule: DataFrame
    _sized: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        words_taken = self.schedule.groupBy("row_no").agg(
            F.sum("n_words").alias("taken")
        )
        joined = _join_sources(self._sized, self.sources).join(
            words_taken, "row_no", "left"
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            nvl("taken", lit(0)).alias("taken"),
            "source",
        )

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return the scheduled ``documents``, each once per epoch that uses at least half of it.

        Only a source's last document can be partially used. Rows with the same id, source and text are
        interchangeable. Texts are shuffled once, after map-side deduplication of such rows.
        """
        key_col = unique_column_name(documents, "identity")
        repeats_col = unique_column_name(documents, "repeats")
        epoch_usage = self.schedule.groupBy("row_no", "epoch", "identity", "size").agg(
            F.sum("n_words").alias("taken")
        )
        included_epochs = epoch_usage.where(2 * col("taken") >= col("size"))
        repeat_counts = (
            included_epochs.groupBy(_to_join_key(col("identity")))
            .count()
            .toDF(key_col, repeats_col)
        )
        selected = (
            documents.withColumn(key_col, _to_join_key(_row_identity()))
            .dropDuplicates([key_col])
            .join(repeat_counts, key_col)
        )
        return selected.withColumn(
            repeats_col, explode(sequence(lit(1), repeats_col))
        ).drop(key_col, repeats_col)


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    return array(*map(lit, weights))[(col("source_rank") % len(weights)).cast("int")]


def mix_sources(
    documents: DataFrame,
    weight: Column,
    total_words: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a deterministic mix of ``total_words`` words, defaulting to the word count of ``documents``.

    ``weight`` is an expression over ``source``, ``source_rank`` (zero-based) and ``source_size``. Targets
    are proportional to the weights but capped at ``max_epochs`` times the source's size; the excess is
    redistributed. Sources with a null or non-positive weight are excluded.

    A null source is treated like any other source. Null and empty texts have size 0 and are never
    selected, a long text spans multiple blocks, and duplicate rows count as separate documents. Only
    ``doc_id``, ``source`` and ``text`` are read.
    """
    size = regexp_count(nvl("text", lit("")), lit(WORD_PATTERN)).cast("long")
    columns = [
        monotonically_increasing_id().alias("row_no"),
        _row_identity().alias("identity"),
        size.alias("size"),
    ]
    doc_sizes, n_words = materialize_and_measure(
        documents.select("doc_id", "source", *columns), "sizes", F.sum("size")
    )

    sources = _with_targets(
        doc_sizes,
        weight,
        (n_words or 0) if total_words is None else total_words,
        max_epochs,
    )
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn(
        "n_slots", _div(col("quota") + (block_words - 1), block_words)
    )
    sources = with_exclusive_prefix_sum(
        sources, "first_point", col("n_slots"), ["source_rank"]
    )
    sources, n_slots = materialize_and_measure(sources, "sources", F.sum("n_slots"))

    slots = _assign_slots(sources, n_slots or 0)
    schedule = _blocks(doc_sizes, sources, block_words, seed).join(
        slots, ["source_rank", "block"]
    )
    return MixPlan(
        sources.select("source", "source_rank", "source_size", "weight", "target"),
        schedule,
        doc_sizes,
    )


def _with_targets(
    doc_sizes: DataFrame, weight: Column, total_words: int, max_epochs: int
) -> DataFrame:
    """Return one row per source, with a target of its weight times a common scale factor, up to its cap."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_exclusive_prefix_sum(
        source_sizes, "source_rank", lit(1), [asc_nulls_last("source")]
    )
    sources = materialize(
        ranked.withColumn("weight", greatest(weight.cast("double"), lit(0.0))),
        "weights",
    )

    cap = (max_epochs * col("source_size")).cast("double")
    scale = 0.0
    while True:
        is_capped = cap <= scale * col("weight")
        totals = F.sum(when(is_capped, cap).otherwise(0)), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_words, uncapped_weight = sources.where("weight > 0").agg(*totals).first()
        next_scale = (
            (total_words - capped_words) / uncapped_weight if uncapped_weight else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(cap, scale * col("weight")))
        scale = next_scale


def _assign_slots(sources: DataFrame, n_slots: int) -> DataFrame:
    """Assign each ``slot`` a ``source_rank`` and a ``block``, its zero-based index among that source's slots."""
    n_bits = max(n_slots - 1, 1).bit_length()
    reversed_bits = (
        shiftleft(shiftright("slot", bit).bitwiseAND(1), n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    points = (
        sources.sparkSession.range(1 << n_bits)
        .toDF("slot")
        .withColumn("point", sum(reversed_bits))
    )

    first_point = col("first_point")
    last_point = col("first_point") + col("n_slots") - 1
    bins = explode(
        sequence(_div(first_point, _CELL_POINTS), _div(last_point, _CELL_POINTS))
    )
    source_ranges = sources.where("n_slots > 0").select(
        "source_rank", "first_point", "n_slots", bins.alias("cell")
    )
    candidates = points.withColumn("cell", _div(col("point"), _CELL_POINTS)).join(
        source_ranges, "cell"
    )
    slots = candidates.where(col("point").between(first_point, last_point)).select(
        "slot", "source_rank"
    )
    return with_exclusive_prefix_sum(slots, "block", lit(1), ["slot"], ["source_rank"])


def _blocks(
    doc_sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document segments that make up each ``block`` of each source, up to the source's quota."""
    size = col("size")
    start = col("start")
    quota = col("quota")
    eligible_docs = _join_sources(doc_sizes.where(size > 0), sources.where(quota > 0))
    epochs = explode(sequence(lit(0), _div(quota - 1, col("source_size"))))
    doc_columns = ["source", "source_rank", "row_no", "identity", "doc_id", "size"]
    sort_keys = [
        "epoch",
        xxhash64(lit(seed), "epoch", "identity"),
        "identity",
        "row_no",
    ]
    doc_epochs = eligible_docs.select(*doc_columns, quota, epochs.alias("epoch"))
    doc_offsets = with_exclusive_prefix_sum(
        doc_epochs, "start", size, sort_keys, ["source_rank"]
    )

    end = least(start + size, quota)
    blocks = explode(sequence(_div(start, block_words), _div(end - 1, block_words)))
    block_start = col("block") * block_words
    segment_start = greatest(start, block_start)
    segment_end = least(end, block_start + block_words)
    segments = doc_offsets.where(start < quota).withColumn("block", blocks)
    return segments.select(
        *doc_columns,
        "epoch",
        "block",
        (segment_start - block_start).alias("place"),
        (segment_start - start).alias("first_word"),
        (segment_end - segment_start).alias("n_words"),
    )


def _join_sources(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    renamed_sources = sources.withColumnRenamed("source", "name")
    return doc_sizes.join(renamed_sources, col("source").eqNullSafe(col("name"))).drop(
        "name"
    )


def _row_identity() -> Column:
    return struct(
        "doc_id", xxhash64(isnull("source"), "source", "text").alias("content")
    )


def _to_join_key(identity: Column) -> Column:
    """Convert an identity to a string key. Unlike a struct key, it lets a join reuse a groupBy's partitioning."""
    return concat_ws(":", identity["doc_id"], identity["content"])


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
