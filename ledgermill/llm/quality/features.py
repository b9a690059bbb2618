"""Surface text features that distinguish prose from navigation menus, all-caps text, symbol noise and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from ledgermill.llm.support.hashing import WindowHashes
from ledgermill.llm.support.ragged import distinct_by_row, reduce_rows, row_sums, unpack
from ledgermill.llm.support.words import Words

_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PUNCTUATION.encode(),
    "symbol_share": "".join(
        char for char in string.punctuation if char not in _PUNCTUATION
    ).encode(),
    "blank_share": string.whitespace.encode(),
}
_BYTE_TABLES = {
    name: bytes(byte in members for byte in range(256))
    for name, members in _BYTE_CLASSES.items()
}
_NON_NEWLINE_TABLE = bytes(byte != ord("\n") for byte in range(256))
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20
_PHRASE_WORDS = 4

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "words_per_line",
    "doubled_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`FEATURE_NAMES` per text, without truncation. Null or empty text yields all zeros."""
    data, byte_offsets = unpack(texts.fill_null(""), np.uint8)
    raw = data.tobytes()
    words = Words(texts)
    lines = Words(texts, _NON_NEWLINE_TABLE)
    hashes = words.hashes()
    lengths = words.byte_lengths
    ngram_starts, ngram_lengths, ngram_offsets = words.windows(_PHRASE_WORDS)
    ngram_hashes = WindowHashes(hashes).at(ngram_starts, ngram_lengths)
    _, word_counts, distinct_offsets = distinct_by_row(hashes, words.offsets)
    repeats_previous = np.append(hashes == np.roll(hashes, 1), False)
    repeats_previous[words.offsets] = False
    n_words = np.maximum(words.counts, 1)

    features = {
        name: _mean(np.frombuffer(raw.translate(table), bool), byte_offsets)
        for name, table in _BYTE_TABLES.items()
    }
    features |= {
        "n_words": words.counts,
        "mean_word_length": _mean(lengths, words.offsets),
        "short_word_share": _mean(lengths <= _SHORT_WORD_BYTES, words.offsets),
        "long_word_share": _mean(lengths >= _LONG_WORD_BYTES, words.offsets),
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "doubled_word_share": _mean(repeats_previous[:-1], words.offsets),
        "top_word_share": reduce_rows(np.maximum, word_counts - 1, distinct_offsets)
        / n_words,
        "repeated_word_share": (words.counts - np.diff(distinct_offsets)) / n_words,
        "repeated_phrase_share": _repeated_share(ngram_hashes, ngram_offsets),
        "repeated_line_share": _repeated_share(lines.hashes(), lines.offsets),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float32
    )


def _mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return row_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def _repeated_share(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    return (sizes - np.diff(distinct_by_row(hashes, offsets)[2])) / np.maximum(sizes, 1)
