"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgermill.llm.support.hashing import HashIndex
from ledgermill.llm.support.ragged import sizes_to_offsets, concat_ranges
from ledgermill.llm.support.words import Words

MAX_CACHED_WORDS = 1 << 21
MAX_CACHED_IDS = 1 << 24
_PUNCTUATION = b".,;:!?"
_WORDS_PER_CALL = 256
# Synthetic text used to check whether a tokenizer encodes each word independently.
_PROBE_TEXT = "It's 12.5 km,  isn't it?\n\tYes: naïve café-goers said «no»!! (Twice.) ÉTÉ; 東京 x. y"


class TextEncoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer with an end-of-word suffix drops whitespace and encodes each word independently. Since most
    words in a corpus repeat, each is then tokenized once and its ids are stored in a bounded cache.
    Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = MAX_CACHED_WORDS):
        self._definition = tokenizer_json
        self._cached_words = cached_words
        self._cache = _WordCache(0, 0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and per-text offsets. A null text has no tokens."""
        return (
            self._by_words(texts)
            if self._separates_words
            else self._whole(texts.fill_null("").to_pylist())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask of the token ids that have the end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    @cached_property
    def _separates_words(self) -> bool:
        return self._ends_word.any() and np.array_equal(
            self._by_words(pa.array([_PROBE_TEXT]))[0], self._whole([_PROBE_TEXT])[0]
        )

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        offsets = sizes_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return (
            np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]),
            offsets,
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, keep_case=True, detached=_PUNCTUATION)
        hashes = words.hashes()
        if not self._cache.has_room_for(len(words)):
            self._cache = _WordCache(
                max(self._cached_words, len(words)), MAX_CACHED_IDS
            )
        cache_indices = self._cache.words.find(hashes)
        cache_misses = np.flatnonzero(cache_indices < 0)
        unique_misses = cache_misses[
            np.unique(hashes[cache_misses], return_index=True)[1]
        ]
        new_words = words.strings(unique_misses)
        is_alpha = pc.utf8_is_alpha(new_words).to_numpy(zero_copy_only=False)
        self._cache.add(
            hashes[unique_misses[is_alpha]],
            *self._plain_words(new_words.filter(is_alpha).to_pylist()),
        )
        self._cache.add(
            hashes[unique_misses[~is_alpha]],
            *self._whole(new_words.filter(~is_alpha).to_pylist()),
        )
        cache_indices[cache_misses] = self._cache.words.find(hashes[cache_misses])
        ids, word_offsets = self._cache.ids_of(cache_indices)
        return ids, word_offsets[words.offsets]

    def _plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in batches, then split the ids on end-of-word tokens.

        Each word yields at least one such token. If any yields more, encode the words separately.
        """
        starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._whole(
            [" ".join(words[start : start + _WORDS_PER_CALL]) for start in starts]
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._whole(words)
        )


class _WordCache:
    """Cache of token ids keyed by word hash. The encoder replaces the entire cache when it is full."""

    def __init__(self, max_words: int, max_ids: int):
        self.words = HashIndex(max_words)
        self._offsets = np.zeros(max_words + 1, np.int64)
        self._ids = np.empty(max_ids, np.uint32)

    def has_room_for(self, n_words: int) -> bool:
        return self.words.size + n_words <= self.words.capacity and self._offsets[
            self.words.size
        ] < len(self._ids)

    def add(self, hashes: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        n_words = self.words.size
        n_ids = self._offsets[self.words.size]
        if n_ids + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, n_ids + len(ids))
        self._ids[n_ids : n_ids + len(ids)] = ids
        self._offsets[n_words : n_words + len(offsets)] = n_ids + offsets
        self.words.add(hashes)

    def ids_of(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._offsets[indices]
        sizes = self._offsets[indices + 1] - starts
        return self._ids[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
