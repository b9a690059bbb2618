"""Language identification using rank-order n-gram profiles.

A text is normalized to lowercase words padded with spaces. Its *profile* lists its most frequent
n-grams of one to three characters, ordered by descending count and then by code point. A language's
profile is built from all of its training texts combined. The out-of-place distance between a text and
a language sums the rank differences of the text's n-grams across the two profiles, with the maximum
penalty for an n-gram missing from the language's profile. The nearest language is predicted. See
Cavnar and Trenkle, "N-gram-based text categorization" (1994).
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from ledgermill.llm.support.hashing import HashIndex
from ledgermill.llm.support.ragged import (
    distinct,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_ids,
    struct_array,
)
from ledgermill.llm.support.tasks import (
    ROW_BYTES,
    Batches,
    map_batches,
    slice_by_bytes,
    make_text_udf,
)

UNDETERMINED = "und"
TEXT_PROFILE_SIZE = 300
LANGUAGE_PROFILE_SIZE = 1000
# Limits the number of profiles collected to the driver and broadcast.
MAX_LANGUAGES = 500

# A letter's code point fits in 18 bits, so a packed trigram leaves 10 bits for the text's row index.
_CHAR_BITS, _GRAM_BITS = 18, 54
_SLICE_BYTES = ROW_BYTES << 64 - _GRAM_BITS
_SPACE = ord(" ")
_OTHER, _MARK, _LETTER = range(3)


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained n-gram profiles for a set of languages.

    ``ranks[language, n-gram]`` is zero-based. Its last column and any missing n-gram hold a sentinel
    rank that always incurs the maximum penalty.
    """

    languages: list[str]
    grams: HashIndex
    ranks: np.ndarray
    penalty: int

    def identify(
        self, documents: DataFrame, profile_size: int = TEXT_PROFILE_SIZE
    ) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``distance`` for every row, without a shuffle.

        ``score`` is 1 minus the ratio of the distance to its maximum possible value. Ties go to the first
        language in code point order. The result is ``und`` with score 0 if the text is null or has no letters,
        or if no language was learned. Duplicate rows are preserved, and other columns are ignored.
        """
        spark = documents.sparkSession
        profiles_bc = spark.sparkContext.broadcast(self)
        result_type = "struct<lang_pred: string, score: double, distance: bigint>"
        predict_udf = make_text_udf(
            spark,
            lambda texts: profiles_bc.value.nearest(texts, profile_size),
            result_type,
            _SLICE_BYTES,
        )
        return documents.select("doc_id", predict_udf("text").alias("nearest")).select(
            "doc_id", "nearest.*"
        )

    def nearest(self, texts: pa.Array, profile_size: int) -> pa.StructArray:
        grams, offsets, has_letter = _text_profiles(texts, profile_size)
        sizes = np.diff(offsets)
        columns = self.grams.find(grams)
        text_ranks = concat_ranges(0, sizes)
        max_distance = sizes * self.penalty
        out_of_place = (
            np.minimum(abs(ranks[columns] - text_ranks), self.penalty)
            for ranks in self.ranks
        )
        distances = [row_sums(rank_diffs, offsets) for rank_diffs in out_of_place]
        distances = np.array([*distances, max_distance])
        best = np.where(has_letter, distances.argmin(axis=0), len(self.languages))
        distance = distances[best, np.arange(len(texts))]
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return struct_array(
            lang_pred=labels,
            score=(max_distance - distance) / np.maximum(max_distance, 1),
            distance=distance,
        )


def train_language_profiles(
    documents: DataFrame, profile_size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Build language profiles from the full ``text`` of every row with a non-null ``lang``.

    Counts are pre-aggregated within each task and again before the shuffle, so a dominant language does
    not cause skew. A language whose texts have no letters is not learned.
    """
    labelled = documents.select(col("lang").cast("string"), "text").dropna()
    counts = (
        map_batches(labelled, _count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .sum("n")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("sum(n)"), "gram"))
    top_grams = counts.select("lang", "gram", rank.alias("rank")).where(
        col("rank") <= profile_size
    )
    table = top_grams.orderBy("rank").limit(MAX_LANGUAGES * profile_size + 1).toArrow()

    languages = sorted(table["lang"].unique().to_pylist())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    grams, columns = np.unique(
        table["gram"].to_numpy().view(np.uint64), return_inverse=True
    )
    ranks = np.full((len(languages), len(grams) + 1), np.iinfo(np.int32).max, np.int32)
    rows = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    ranks[rows, columns] = table["rank"].to_numpy() - 1
    return LanguageProfiles(languages, HashIndex.of(grams), ranks, profile_size)


def _count_grams(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_bytes(texts):
                grams, counts = _gram_counts(
                    _trigrams(_normalize_code_points(texts[chunk])[0])
                )
                columns = [
                    pa.repeat(language, len(grams)),
                    grams.view(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, names=["lang", "gram", "n"])


def _text_profiles(
    texts: pa.Array, profile_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated profiles of ``texts``, their offsets, and whether each text contains a letter."""
    code_points, offsets = _normalize_code_points(texts)
    keys, counts = _gram_counts(
        offsets_to_row_ids(offsets).view(np.uint64) << _GRAM_BITS
        | _trigrams(code_points)
    )
    row_ids = (keys >> _GRAM_BITS).view(np.int64)
    n_grams = np.bincount(row_ids, minlength=len(texts))
    rank_order = np.argsort((row_ids << 32) - counts, kind="stable")
    sizes = np.minimum(n_grams, profile_size)
    profiles = (
        keys[rank_order[concat_ranges(sizes_to_offsets(n_grams)[:-1], sizes)]]
        & (1 << _GRAM_BITS) - 1
    )
    return (
        profiles,
        sizes_to_offsets(sizes),
        row_sums(_character_kinds()[code_points] == _LETTER, offsets) > 0,
    )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and per-text offsets, replacing all but letters and marks with spaces."""
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace').lower()}  " for text in raw_texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    normalized = np.where(
        _character_kinds()[code_points] == _OTHER, _SPACE, code_points
    ).astype(np.uint64)
    return normalized, sizes_to_offsets(
        np.fromiter(map(len, padded), np.int64, len(padded))
    )


def _trigrams(code_points: np.ndarray) -> np.ndarray:
    """Pack the trigram starting at each position into a single integer."""
    padded = np.append(code_points, np.full(2, _SPACE, np.uint64))
    return padded[:-2] << 2 * _CHAR_BITS | padded[1:-1] << _CHAR_BITS | padded[2:]


def _gram_counts(trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the within-word n-grams in ascending order, with their counts.

    Unigram and bigram counts are aggregated from the trigrams. Bits above the trigram are preserved,
    so multiple texts can be counted separately in one call.
    """
    keys, counts = distinct(trigrams)
    first_is_space, second_is_space = (
        (keys >> n * _CHAR_BITS & (1 << _CHAR_BITS) - 1) == _SPACE for n in (2, 1)
    )
    is_in_word = [
        ~first_is_space,
        ~(first_is_space & second_is_space),
        ~second_is_space,
    ]

    # Row i also counts the unigram and bigram prefixes of trigram i, if it is the first with that prefix.
    grams = np.empty((len(keys), 3), np.uint64)
    totals = np.zeros((len(keys), 3), np.int64)
    for column, dropped_bits in enumerate((2 * _CHAR_BITS, _CHAR_BITS, 0)):
        grams[:, column] = prefixes = keys >> dropped_bits << dropped_bits
        run_starts = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
        totals[run_starts, column] = (
            np.add.reduceat(counts, run_starts) * is_in_word[column][run_starts]
        )
    nonzero = np.flatnonzero(totals)
    return grams.take(nonzero), totals.take(nonzero)


@cache
def _character_kinds() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    kind_by_category = {"M": _MARK, "L": _LETTER}
    categories = map(unicodedata.category, map(chr, range(1 << _CHAR_BITS)))
    kinds[: 1 << _CHAR_BITS] = [
        kind_by_category.get(category[0], _OTHER) for category in categories
    ]
    return kinds
