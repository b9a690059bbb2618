"""Vectorized word tokenization for a batch of texts, without allocating a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermill.llm.support.hashing import hash_bytes, factorize_rows
from ledgermill.llm.support.ragged import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_ids,
    find_run_offsets,
    struct_array,
    unpack,
)

# Lookup tables defining which bytes count as part of a word. Both include all non-ASCII bytes.
NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)


class Words:
    """The words in ``texts``, indexed across the batch. ASCII letters are lowercased unless ``keep_case`` is set.

    Text ``i`` covers word indices ``offsets[i]:offsets[i + 1]``. A null text has no words. A trailing
    character listed in ``detached`` is split into a separate word if it follows an ASCII letter.
    ``word_byte_table`` must exclude the line feed, which is used as the separator between texts.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_byte_table: bytes = NON_WHITESPACE,
        keep_case: bool = False,
        detached: bytes = b"",
    ):
        delimited = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), "\n"
        )
        data, self._text_offsets = unpack(
            delimited if keep_case else pc.ascii_lower(delimited), np.uint8
        )
        self._data = data.tobytes() + b"\n" * 8
        in_word = np.frombuffer(self._data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        if detached:
            self._edges = _split_trailing_characters(data, self._edges, detached)
        self._starts = np.ascontiguousarray(self._edges[::2])
        self.byte_lengths = self._edges[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, self._text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self._data, self._starts, self.byte_lengths)

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        return hash_bytes(
            self._data, self._starts, np.minimum(self.byte_lengths, n_bytes)
        )

    def suffix_hashes(self, n_bytes: int) -> np.ndarray:
        lengths = np.minimum(self.byte_lengths, n_bytes)
        return hash_bytes(self._data, self._edges[1::2] - lengths, lengths)

    def strings(self, indices: np.ndarray | None = None) -> pa.StringArray:
        """Return the words at ``indices``, or all words by default."""
        if not len(self):
            return pa.array([], pa.string())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(self._edges) - 1, buffers
        )
        return words_and_separators.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        ).cast(pa.string())

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start indices, lengths and per-text offsets of sliding windows of ``window_size`` words.

        A text with fewer words yields one shorter window, or none if it has no words.
        """
        lengths = np.minimum(self.counts, window_size)
        n_windows = np.where(lengths > 0, self.counts - lengths + 1, 0)
        return (
            concat_ranges(self.offsets[:-1], n_windows),
            np.repeat(lengths, n_windows),
            sizes_to_offsets(n_windows),
        )

    def number_windows(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Assign ids to windows. Two windows share an id if and only if they have the same word sequence."""
        word_ids = self.strings().dictionary_encode().indices.to_numpy()
        ngrams = np.empty((len(starts), lengths.max(initial=1)), np.int32)
        for position in range(ngrams.shape[1]):
            ngrams[:, position] = np.where(
                position < lengths, word_ids.take(starts + position, mode="clip"), -1
            )
        return factorize_rows(ngrams)

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of words selected by ``mask``, with zero-based, end-exclusive code point offsets."""
        indices = np.flatnonzero(mask)
        row_ids = offsets_to_row_ids(np.searchsorted(indices, self.offsets))
        run_offsets = find_run_offsets(indices - np.arange(len(indices)), row_ids)
        first = indices[run_offsets[:-1]]
        last = indices[run_offsets[1:] - 1]
        row_ids = row_ids[run_offsets[:-1]]
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self._data, np.uint8) >> 6 == 0b10
        )

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        text_starts = to_code_point_offsets(self._text_offsets[row_ids] + 1)
        spans = struct_array(
            start=to_code_point_offsets(self._starts[first]) - text_starts,
            end=to_code_point_offsets(self._starts[last] + self.byte_lengths[last])
            - text_starts,
            first_word=first - self.offsets[row_ids],
            n_words=last - first + 1,
        )
        return list_array(np.searchsorted(first, self.offsets), spans)


def _split_trailing_characters(
    data: np.ndarray, boundaries: np.ndarray, characters: bytes
) -> np.ndarray:
    last_positions = boundaries[1::2] - 1
    word_indices = np.flatnonzero(np.isin(data[last_positions], list(characters)))
    word_indices = word_indices[
        (data[last_positions[word_indices] - 1] | 0x20) - ord("a") < 26
    ]
    return np.insert(
        boundaries,
        np.repeat(2 * word_indices + 1, 2),
        np.repeat(last_positions[word_indices], 2),
    )
