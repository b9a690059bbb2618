"""Tests for the quality classifier, using synthetic low-quality text."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm.quality import train_quality_classifier
from ledgermill.llm.quality.additive_model import BoostingConfig, fit_additive_model
from ledgermill.llm.quality.features import FEATURE_NAMES, text_features
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    row_counts,
    make_df,
    random_text,
    with_clashing_columns,
)

LABELS = "doc_id long, label int"
JUNK_TRANSFORMS = [
    lambda text: text.upper().replace(" ", "!!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:4] * 30),
]


def corpus(seed, doc_ids):
    """Generate ``(doc_id, text)`` rows, with low-quality text for every ID divisible by three."""
    rng = Random(seed)
    texts = {n: random_text(rng, rng.randrange(20, 300)) for n in doc_ids}
    return [
        (n, text if n % 3 else rng.choice(JUNK_TRANSFORMS)(text))
        for n, text in texts.items()
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [
        *((n, int(n % 3 > 0)) for n in range(300)),
        (9001, 0),
        (9008, 1),
        (9009, None),
    ]
    documents_df = with_clashing_columns(
        make_df(spark, [*corpus(1, range(300)), *EDGE_CASE_ROWS])
    )
    return train_quality_classifier(documents_df, make_df(spark, labels, LABELS))


def test_drops_held_out_junk_and_preserves_good_documents(spark, classifier):
    documents_df = with_clashing_columns(make_df(spark, corpus(2, range(1000, 1200))))
    assert row_counts(classifier.keep_good(documents_df)) == row_counts(
        documents_df.where("doc_id % 3 > 0")
    )


def test_scores_all_edge_case_rows(spark, classifier):
    scored = classifier.score(
        with_clashing_columns(make_df(spark, EDGE_CASE_ROWS))
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (9001, 9002)}) == 1


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURE_NAMES,
            text_features(pa.array(["go", "Go go 42 $$\nGo go 42 $$", None]))[1],
        )
    )
    assert features == pytest.approx(
        dict.fromkeys(FEATURE_NAMES, 0)
        | {
            "upper_case_share": 2 / 23,
            "digit_share": 4 / 23,
            "symbol_share": 4 / 23,
            "blank_share": 7 / 23,
        }
        | {
            "n_words": 8,
            "mean_word_length": 2,
            "short_word_share": 1,
            "words_per_line": 4,
        }
        | {
            "doubled_word_share": 2 / 8,
            "top_word_share": 3 / 8,
            "repeated_word_share": 5 / 8,
        }
        | {"repeated_phrase_share": 1 / 5, "repeated_line_share": 1 / 2}
    )


def test_learns_xor_feature_interaction():
    features = np.random.default_rng(0).random((4000, 5))
    labels = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)

    def fit_and_evaluate(n_pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingConfig(n_pairs=n_pairs)
        )
        return model, np.mean(
            (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )

    model, accuracy = fit_and_evaluate(1)
    assert model.terms[-1].features == (1, 3)
    assert fit_and_evaluate(0)[1] < 0.6 and accuracy > 0.95


def test_empty_tables(spark, classifier):
    assert classifier.score(make_df(spark, [])).count() == 0
    untrained = train_quality_classifier(make_df(spark, []), make_df(spark, [], LABELS))
    documents_df = make_df(spark, [(1, "a")])
    assert row_counts(untrained.score(documents_df)) == {(1, 0.5, 0): 1}
    assert untrained.keep_good(documents_df).count() == 1
