import unicodedata
from collections import Counter
from random import Random

import pytest

from ledgermill.llm.language_id import train_language_profiles
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    row_counts,
    make_df,
    random_text,
    vocabulary,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. Two of them differ only in letter order.
LANGUAGES = {
    "ab": vocabulary(200, 1, ["ta", "ne", "ri", "os", "ul"]),
    "ba": vocabulary(200, 2, ["at", "en", "ir", "so", "lu", "tt"]),
    "cy": vocabulary(200, 3, ["ко", "ми", "ра", "ЩЕ", "ёл"]),
    "ha": vocabulary(200, 4, ["東", "京", "大", "学", "𠮷"]),
}
RANDOM = Random(5)
TRAINING = [
    *(
        (n, random_text(RANDOM, 100, words), lang)
        for lang, words in LANGUAGES.items()
        for n in range(15)
    ),
    (1, "zzz qqq", None),
    (2, None, "ab"),
    (3, "123", "digits"),
]
HELD_OUT = [
    (n, random_text(RANDOM, 25, words), lang)
    for lang, words in LANGUAGES.items()
    for n in range(20)
]


def ngram_profile(text, size):
    normalized = "".join(
        c if unicodedata.category(c)[0] in "LM" else " " for c in (text or "").lower()
    )
    ngram_counts = Counter()
    for word, count in Counter(normalized.split()).items():
        for n in (1, 2, 3):
            for start in range(len(word) + 3 - n):
                ngram_counts[f" {word} "[start : start + n]] += count
    return sorted(
        ngram_counts.keys() - {" "}, key=lambda ngram: (-ngram_counts[ngram], ngram)
    )[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(
        with_clashing_columns(make_df(spark, TRAINING, SCHEMA)), profile_size=90
    )


def test_distances_match_brute_force(spark, profiles):
    lang_profiles = {
        lang: ngram_profile(
            " ".join(t or "" for _, t, label in TRAINING if label == lang), 90
        )
        for lang in LANGUAGES
    }
    rows = [*(row[:2] for row in HELD_OUT), *EDGE_CASE_ROWS, (7, "\u0301\u0301")]
    expected = Counter()
    for doc_id, text in rows:
        profile = ngram_profile(text, 40)
        distance, lang = min(
            (
                sum(
                    abs(ngrams.index(ngram) - rank) if ngram in ngrams else 90
                    for rank, ngram in enumerate(profile)
                ),
                lang,
            )
            for lang, ngrams in lang_profiles.items()
        )
        expected[
            doc_id, lang if any(map(str.isalpha, text or "")) else "und", distance
        ] += 1
    predictions_df = profiles.identify(
        with_clashing_columns(make_df(spark, rows)), profile_size=40
    )
    assert row_counts(predictions_df, "doc_id", "lang_pred", "distance") == expected
    assert predictions_df.where(
        "score < 0 OR score > 1 OR lang_pred = 'und' AND score != 0"
    ).isEmpty()


def test_held_out_accuracy(spark, profiles):
    predictions = profiles.identify(
        make_df(spark, [(n, text) for n, (_, text, _) in enumerate(HELD_OUT)])
    ).collect()
    assert profiles.languages == list(LANGUAGES)
    assert all(row.lang_pred == HELD_OUT[row.doc_id][2] for row in predictions)


def test_empty_tables(spark, profiles):
    assert profiles.identify(make_df(spark, [])).count() == 0
    untrained = train_language_profiles(make_df(spark, [], SCHEMA))
    assert row_counts(
        untrained.identify(make_df(spark, [(1, "words")])), "lang_pred", "score"
    ) == {("und", 0.0): 1}
