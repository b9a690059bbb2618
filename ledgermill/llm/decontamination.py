"""Detect and remove benchmark contamination in training documents.

Text is tokenized into runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each
benchmark item is split into sliding windows of 13 words (n-grams); a shorter item is a single window.
The window hashes are broadcast, each task looks up its documents' windows, and every hash match is
verified word by word. A document word is a *hit* if a matching window covers it. The documents are
not shuffled.

A benchmark larger than ``max_broadcast_bytes`` is split into chunks of that size. The corpus is then
scanned once per chunk and the matches are merged, which gives the same result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    octet_length,
    sha2,
    size,
    struct,
    substring,
    when,
    zip_with,
)

from ledgermill.functions.evaluation import computed_once
from ledgermill.llm.support.hashing import HashIndex, WindowHashes
from ledgermill.llm.support.prefix_sums import with_exclusive_prefix_sum
from ledgermill.llm.support.ragged import (
    distinct,
    list_array,
    row_ids_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_ids,
    find_run_offsets,
    struct_array,
)
from ledgermill.llm.support.tasks import make_text_udf, unique_column_name
from ledgermill.llm.support.words import ALPHANUMERIC, SPANS_TYPE, Words
from ledgermill.operators.skew import prepare_for_skew_join
from ledgermill.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# A benchmark's index is about twelve times the size of its text.
MAX_BROADCAST_BYTES = 16 << 20
_FINDINGS_TYPE = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {SPANS_TYPE}>"


class Decontaminator:
    """Checks documents for overlap with ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    A document is contaminated if it has a hit and at least ``percent`` percent of its words are hits.
    Null and empty texts have no words: such documents are clean, and such items match nothing.
    Duplicate documents get the same result, and rows with the same ``item_id`` count as one item. An
    item with a null id still produces hits but is omitted from ``item_ids``. If the benchmark is
    empty, every document is clean.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        percent: int = CONTAMINATED_PERCENT,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self._window_words = window_words
        self._percent = percent
        self._parts = _parts(
            benchmark.select(col("item_id").cast("string"), "text"), max_broadcast_bytes
        )

    def report(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids``, matched ``spans`` and ``contaminated``."""
        scanned_df, findings_col = self._with_findings(
            documents.select("doc_id", "text")
        )
        return scanned_df.select(
            "doc_id",
            f"{findings_col}.*",
            self._is_contaminated(col(findings_col)).alias("contaminated"),
        )

    def remove_documents(self, documents: DataFrame) -> DataFrame:
        """Filter out contaminated documents and return the rest unchanged."""
        scanned_df, findings_col = self._with_findings(documents)
        return scanned_df.where(~self._is_contaminated(col(findings_col))).drop(
            findings_col
        )

    def remove_spans(self, documents: DataFrame) -> DataFrame:
        """Return all documents with matched spans removed from ``text``. Other columns are unchanged."""
        scanned_df, findings_col = self._with_findings(documents)
        text = col("text")
        spans = col(findings_col)["spans"]
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(text))
        clean_segments = zip_with(
            starts, ends, lambda start, end: substring(text, start + 1, end - start)
        )
        return scanned_df.withColumn(
            "text",
            when(size(spans) > 0, array_join(clean_segments, "")).otherwise(text),
        ).drop(findings_col)

    def _is_contaminated(self, findings: Column) -> Column:
        return (findings["n_hit"] > 0) & (
            100 * findings["n_hit"] >= self._percent * findings["n_words"]
        )

    def _with_findings(self, documents: DataFrame) -> tuple[DataFrame, str]:
        """Add a findings column to ``documents`` and return the DataFrame and the column name."""
        findings_col = unique_column_name(documents, "findings")
        join_key = unique_column_name(documents, "text_digest")
        spans = array().cast(SPANS_TYPE)
        item_ids = array().cast("array<string>")
        *prior_chunks, last_chunk = self._parts
        if prior_chunks:
            prior_findings = prepare_for_skew_join(
                self._findings_by_text(documents, prior_chunks).toDF(
                    join_key, findings_col
                ),
                join_key,
            )
            documents = documents.join(
                prior_findings, sha2("text", 256) == col(join_key), "left"
            ).drop(join_key)
            spans = coalesce(col(findings_col)["spans"], spans)
            item_ids = coalesce(col(findings_col)["item_ids"], item_ids)
        findings = self._scan(last_chunk, spans)
        merged_item_ids = array_sort(
            array_compact(array_union(findings["item_ids"], item_ids))
        )
        return (
            documents.withColumn(
                findings_col,
                computed_once(findings.withField("item_ids", merged_item_ids)),
            ),
            findings_col,
        )

    def _findings_by_text(
        self, documents: DataFrame, chunks: list[DataFrame]
    ) -> DataFrame:
        """Return the spans and item ids matched by ``chunks`` per text digest, scanning one chunk at a time."""
        hit_dfs = []
        for chunk in chunks:
            findings = computed_once(self._scan(chunk, array().cast(SPANS_TYPE)))
            scanned_df = documents.select(
                sha2("text", 256).alias("digest"), findings.alias("found")
            )
            hit_dfs.append(
                materialize(
                    scanned_df.where("found.n_hit > 0").distinct(), "benchmark-hits"
                )
            )
        merged_fields = (
            flatten(collect_list(f"found.{field}")).alias(field)
            for field in ("spans", "item_ids")
        )
        return (
            reduce(DataFrame.union, hit_dfs)
            .groupBy("digest")
            .agg(struct(*merged_fields))
        )

    def _scan(self, items: DataFrame, known_spans: Column) -> Column:
        spark = items.sparkSession
        index = spark.sparkContext.broadcast(
            WindowIndex(items.toArrow(), self._window_words)
        )
        return make_text_udf(
            spark, lambda *columns: index.value.scan(*columns), _FINDINGS_TYPE
        )("text", known_spans)


def _parts(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split ``items`` into chunks that exceed ``max_bytes`` by at most one item."""
    items = items.where(octet_length("text") > 0)
    item_bytes = octet_length("text").cast("long")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items]
    items_with_offsets = materialize(
        with_exclusive_prefix_sum(
            items, "bytes_before", item_bytes, ["item_id", "text"]
        ),
        "benchmark",
    )
    chunk_id = floor(col("bytes_before") / max_bytes)
    return [
        items_with_offsets.where(chunk_id == i).drop("bytes_before")
        for i in range(-(-total_bytes // max_bytes))
    ]


class WindowIndex:
    """Hash index mapping each distinct benchmark window to the items that contain it."""

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].combine_chunks()
        self._words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
        starts, lengths, offsets = self._words.windows(window_words)
        window_ids = self._words.number_windows(starts, lengths)
        first_indices = np.unique(window_ids, return_index=True)[1]
        self._starts = starts[first_indices]
        self._lengths = lengths[first_indices]
        self._distinct_lengths = np.unique(self._lengths).tolist()
        window_ids, self._items = _distinct_pairs(
            window_ids, offsets_to_row_ids(offsets)
        )
        self._item_offsets = row_ids_to_offsets(window_ids, len(first_indices))

        hashes = WindowHashes(self._words.hashes()).at(self._starts, self._lengths)
        self._by_hash = np.argsort(hashes)
        self._hash_offsets = find_run_offsets(hashes[self._by_hash])
        self._hashes = HashIndex.of(hashes[self._by_hash[self._hash_offsets[:-1]]])

    def scan(self, texts: pa.Array, known_spans: pa.ListArray) -> pa.StructArray:
        """Return the benchmark matches for each text. Words in ``known_spans`` also count as hits."""
        words = Words(texts, ALPHANUMERIC)
        word_row_ids = offsets_to_row_ids(words.offsets)
        hashes = WindowHashes(words.hashes())
        words_remaining = words.offsets[1:][word_row_ids] - np.arange(len(words))

        is_hit = np.zeros(len(words), bool)
        flat_spans = known_spans.flatten()
        base_offsets = np.repeat(
            words.offsets[:-1], known_spans.value_lengths().to_numpy()
        )
        is_hit[
            concat_ranges(
                base_offsets + flat_spans.field("first_word").to_numpy(),
                flat_spans.field("n_words").to_numpy(),
            )
        ] = True
        occurrences = [np.empty((2, 0), np.int64)]
        for length in self._distinct_lengths:
            starts = np.flatnonzero(words_remaining >= length)
            starts, window_ids = self._matches(
                words, starts, length, hashes.at(starts, length)
            )
            for offset in range(length):
                is_hit[starts + offset] = True
            occurrences.append(np.stack([word_row_ids[starts], window_ids]))

        row_ids, window_ids = _distinct_pairs(*np.hstack(occurrences))
        row_ids, entry_indices = _explode_lists(row_ids, window_ids, self._item_offsets)
        row_ids, item_indices = _distinct_pairs(row_ids, self._items[entry_indices])
        return struct_array(
            n_words=words.counts,
            n_hit=row_sums(is_hit, words.offsets),
            item_ids=list_array(
                row_ids_to_offsets(row_ids, len(texts)),
                self._item_ids.take(item_indices),
            ),
            spans=words.spans(is_hit),
        )

    def _matches(
        self, words: Words, starts: np.ndarray, length: int, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and window ids of matches of ``length`` words, excluding hash collisions."""
        hash_indices = self._hashes.find(hashes)
        starts, entry_indices = _explode_lists(
            starts[hash_indices >= 0],
            hash_indices[hash_indices >= 0],
            self._hash_offsets,
        )
        window_ids = self._by_hash[entry_indices]
        matches = np.flatnonzero(self._lengths[window_ids] == length)
        for offset in range(length):
            benchmark_words = self._words.strings(
                self._starts[window_ids[matches]] + offset
            )
            document_words = words.strings(starts[matches] + offset)
            matches = matches[
                pc.equal(benchmark_words, document_words).to_numpy(zero_copy_only=False)
            ]
        return starts[matches], window_ids[matches]


def _explode_lists(
    values: np.ndarray, list_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each of ``values`` with the flat index of every element in its list."""
    sizes = offsets[list_ids + 1] - offsets[list_ids]
    return np.repeat(values, sizes), concat_ranges(offsets[list_ids], sizes)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(first.astype(np.int64) << 32 | second)[0], 1 << 32)
