"""Store a corpus as a single sequence of token ids, sharded into wavelet matrices.

Documents are ordered by ascending ``doc_id``, each followed by an end-of-sequence (EOS) token. The sequence
is split into shards at document boundaries. Each shard is a single-row, Zstandard-compressed Parquet
file under ``shards/``, so it can be written to any storage that Spark supports. Its columns are:

- ``shard``: a monotonically increasing, non-consecutive shard id,
- ``n_tokens``: the number of tokens in the shard,
- ``doc_ids`` and ``doc_starts``: its document ids and their start offsets within the shard,
- ``planes``: the bit-planes of its wavelet matrix with their rank directories, most significant bit first.

``manifest/`` is written last and records each shard's global start position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, spark_partition_id, xxhash64

from ledgermill.llm.support.prefix_sums import with_exclusive_prefix_sum
from ledgermill.llm.support.ragged import (
    list_array,
    chunk_by_size,
    sizes_to_offsets,
    pack,
)
from ledgermill.llm.support.tasks import Batches, map_batches, slice_by_bytes
from ledgermill.llm.tokens.encoder import TextEncoder
from ledgermill.llm.tokens.wavelet import BitPlane, WaveletMatrix

SHARD_TOKENS = 1 << 22
_SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, doc_starts array<long>, planes array<binary>"
_MANIFEST_SCHEMA = "shard long, n_tokens long, shard_start long"


@dataclass(frozen=True)
class Shard:
    doc_ids: pa.Array
    doc_starts: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> Shard:
        length = batch["n_tokens"][row].as_py()
        planes = [
            BitPlane.from_bytes(length, plane.as_buffer())
            for plane in batch["planes"][row].values
        ]
        return cls(
            batch["doc_ids"][row].values,
            batch["doc_starts"][row].values.to_numpy(),
            WaveletMatrix(planes),
        )

    def to_row(self, shard_id: int) -> pa.RecordBatch:
        planes = pa.array([plane.to_bytes() for plane in self.tokens.planes])
        arrays = {
            "doc_ids": self.doc_ids,
            "doc_starts": self.doc_starts,
            "planes": planes,
        }
        columns = {
            name: list_array(np.array([0, len(values)]), values)
            for name, values in arrays.items()
        }
        return pa.record_batch(
            {"shard": [shard_id], "n_tokens": [len(self.tokens)], **columns}
        )

    def describe(self, positions: np.ndarray, token_ids: np.ndarray) -> dict:
        doc_indices = np.searchsorted(self.doc_starts, positions, "right") - 1
        doc_ids = self.doc_ids.take(doc_indices)
        offsets = positions - self.doc_starts[doc_indices]
        return {
            "position": positions,
            "token_id": token_ids,
            "doc_id": doc_ids,
            "offset": offsets,
        }


class TokenShards:
    """Reader for the token shards in ``folder``. All methods read shards in parallel, one at a time per task."""

    _TOKEN_SCHEMA = "position long, token_id long, doc_id long, offset long"

    def __init__(self, spark: SparkSession, folder: str):
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder}/manifest"
        )

    def documents(self, *derived_cols: Column) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

        If given, ``derived_cols`` are computed from ``ids`` before any join and replace it in the output.
        """

        def decode_shard(shard: Shard) -> Iterator[dict]:
            offsets = np.append(shard.doc_starts, len(shard.tokens))
            ids = pack(shard.tokens.decode().astype("<u4"), offsets)
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.doc_starts,
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }

        decoded_df = _map_shards(
            self._shards,
            decode_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )
        return self._from_corpus_start(
            (
                decoded_df.select("*", *derived_cols).drop("ids")
                if derived_cols
                else decoded_df
            ),
            "start",
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the occurrence count ``n`` of each ``token_id``, using two rank queries per plane and shard."""
        query_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard) -> Iterator[dict]:
            yield {"token_id": query_ids, "n": shard.tokens.count(query_ids)}

        shard_counts_df = _map_shards(
            self._shards, count_tokens, "token_id long, n long"
        )
        return shard_counts_df.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the ``position``, ``token_id``, ``doc_id`` and document-relative ``offset`` of every occurrence."""
        query_ids = sorted(set(token_ids))

        def find_occurrences(shard: Shard) -> Iterator[dict]:
            for token_id in query_ids:
                positions = shard.tokens.positions_of(token_id)
                yield shard.describe(positions, np.full(len(positions), token_id))

        return self._from_corpus_start(
            _map_shards(self._shards, find_occurrences, self._TOKEN_SCHEMA), "position"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the tokens at ``positions`` in the :meth:`occurrences` schema, deserializing only matching shards."""
        targets = np.unique(np.array(positions, np.int64))
        start_col = col("shard_start")
        targets_col = lit(targets.tolist()).cast("array<long>")
        matches_df = self.manifest.where(
            exists(
                targets_col,
                lambda pos: pos.between(start_col, start_col + col("n_tokens") - 1),
            )
        )
        shard_ids = [row["shard"] for row in matches_df.collect()]

        def read_tokens(shard: Shard, shard_start: int) -> Iterator[dict]:
            local_positions = (
                targets[
                    (targets >= shard_start)
                    & (targets < shard_start + len(shard.tokens))
                ]
                - shard_start
            )
            yield shard.describe(local_positions, shard.tokens.access(local_positions))

        shards_df = self._shards.join(self.manifest.drop("n_tokens"), "shard").where(
            col("shard").isin(shard_ids)
        )
        return self._from_corpus_start(
            _map_shards(shards_df, read_tokens, self._TOKEN_SCHEMA, "shard_start"),
            "position",
        )

    def _from_corpus_start(self, df: DataFrame, column: str) -> DataFrame:
        joined_df = df.join(self.manifest.drop("n_tokens"), "shard")
        return joined_df.withColumn(column, col(column) + col("shard_start")).drop(
            "shard", "shard_start"
        )


def write_token_shards(
    documents_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    max_shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each ``text`` in full and write the shards to ``folder``, which must not already contain any.

    Texts are range-partitioned by id in a single shuffle. A shard holds at most ``max_shard_tokens`` tokens,
    unless a single document is longer. A null or empty text yields only ``eos_token_id``. Null ids sort first.
    Rows with duplicate ids are all written, ordered by text hash, and a skewed id can span several tasks.
    Other columns are ignored, and empty input produces no shards.
    """
    spark = documents_df.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def encode_batches(
        batches: Batches,
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                token_ids, offsets = broadcast_encoder.value.encode(
                    batch["text"][row_slice]
                )
                yield batch["doc_id"][row_slice], np.diff(offsets) + 1, np.insert(
                    token_ids, offsets[1:], eos_token_id
                )

    def build_shard_rows(batches: Batches) -> Batches:
        for shard_index, shard in enumerate(
            _split_into_shards(encode_batches(batches), max_shard_tokens)
        ):
            yield shard.to_row(TaskContext.get().partitionId() << 32 | shard_index)

    shards_df = map_batches(
        _range_partition_documents(documents_df), build_shard_rows, _SHARD_SCHEMA
    )
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": 1,
        "parquet.enable.dictionary": False,
    }
    shards_df.write.options(**options).parquet(f"{folder}/shards")

    lengths_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .select("shard", "n_tokens")
    )
    with_exclusive_prefix_sum(
        lengths_df, "shard_start", col("n_tokens"), ["shard"]
    ).write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)


def _range_partition_documents(documents_df: DataFrame) -> DataFrame:
    """Range-partition and sort ``doc_id`` and ``text``. Salting by source partition lets identical rows be split up."""
    tiebreakers = xxhash64("text").alias("content"), spark_partition_id().alias(
        "origin"
    )
    keyed_df = documents_df.select(col("doc_id").cast("long"), "text", *tiebreakers)
    partitioned_df = keyed_df.repartitionByRange("doc_id", "content", "origin")
    return partitioned_df.sortWithinPartitions("doc_id", "content").select(
        "doc_id", "text"
    )


def _split_into_shards(
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], max_shard_tokens: int
) -> Iterator[Shard]:
    """Regroup ``batches`` of (document ids, document lengths, token ids) into shards filled up to the token limit."""

    def split_buffer(buffer: list) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        doc_ids, lengths, token_ids = zip(*buffer)
        doc_ids = pa.concat_arrays(doc_ids)
        lengths = np.concatenate(lengths)
        token_ids = np.concatenate(token_ids)
        offsets = sizes_to_offsets(lengths)
        for doc_slice in chunk_by_size(lengths, max_shard_tokens):
            yield doc_ids[doc_slice], lengths[doc_slice], token_ids[
                offsets[doc_slice.start] : offsets[doc_slice.stop]
            ]

    def build_shard(
        doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> Shard:
        return Shard(
            doc_ids, sizes_to_offsets(lengths)[:-1], WaveletMatrix.of(token_ids)
        )

    buffer: list = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(token_ids) for _, _, token_ids in buffer) > max_shard_tokens:
            *full_chunks, remainder = split_buffer(buffer)
            buffer = [remainder]
            yield from (build_shard(*chunk) for chunk in full_chunks)
    if buffer:
        yield from (build_shard(*chunk) for chunk in split_buffer(buffer))


def _map_shards(
    shards_df: DataFrame,
    shard_fn: Callable[..., Iterable[dict]],
    schema: str,
    *arg_cols: str,
) -> DataFrame:
    """Apply ``shard_fn`` to each shard and its ``arg_cols`` values, appending the shard id to the output rows."""

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                for columns in shard_fn(
                    Shard.from_row(batch, row),
                    *(batch[name][row].as_py() for name in arg_cols),
                ):
                    output_batch = pa.record_batch(columns)
                    yield output_batch.append_column(
                        "shard", pa.repeat(batch["shard"][row], len(output_batch))
                    )

    return map_batches(shards_df, process_batches, f"{schema}, shard long")
