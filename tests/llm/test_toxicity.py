"""Tests for toxicity classification and span tagging. All insults are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm.support.words import ALPHANUMERIC, Words
from ledgermill.llm.toxicity import train_toxicity_classifier
from ledgermill.llm.toxicity.crf import fit_span_tagger, word_features
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_df,
    random_text,
    with_clashing_columns,
)

INSULTS = ["zorgwit", "Blatherfex", "quömp", "vexxard"]
LABELS = "doc_id long, label int"


def make_document(rng, is_toxic):
    words = random_text(rng, rng.randrange(30, 200)).split()
    for _ in range(3 * is_toxic):
        words.insert(
            rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "!", ","])
        )
    return " ".join(words)


def corpus(seed, doc_ids):
    rng = Random(seed)
    return [(doc_id, make_document(rng, doc_id % 5 == 0)) for doc_id in doc_ids]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (9001, 0),
        (9002, 0),
        (9008, 0),
        (9009, None),
    ]
    documents = with_clashing_columns(
        make_df(spark, [*corpus(1, range(400)), *EDGE_CASE_ROWS])
    )
    return train_toxicity_classifier(documents, make_df(spark, labels, LABELS))


def test_classifies_held_out_documents_and_tags_toxic_spans(spark, classifier):
    texts = dict(corpus(2, range(1000, 1200)))
    for row in classifier.score(make_df(spark, list(texts.items()))).collect():
        assert row.predicted == (row.doc_id % 5 == 0)
        tagged_words = " ".join(
            texts[row.doc_id][span.start : span.end] for span in row.spans
        ).split()
        assert len(tagged_words) == 3 * row.predicted
        assert {word.strip("!,") for word in tagged_words} <= set(INSULTS)


def test_flags_insults_at_end_of_long_text_but_not_edge_case_rows(spark, classifier):
    rows = [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} zorgwit and VEXXARD, such a quömp")]
    scored_rows = classifier.score(
        with_clashing_columns(make_df(spark, rows))
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.doc_id for row in scored_rows if row.predicted] == [1]
    assert len({row.score for row in scored_rows if row.doc_id in (9001, 9002)}) == 1


def test_crf_marginals_match_brute_force():
    train_words = Words(
        pa.array(["you vile zorgwit there", "a vile day", "there you go"] * 5),
        ALPHANUMERIC,
    )
    tagger = fit_span_tagger(
        train_words, np.tile(np.array([0, 1, 1, 0, 0, 0, 0, 0, 0, 0], bool), 5)
    )
    words = Words(pa.array(["a vile zorgwit you new day"]), ALPHANUMERIC)
    feature_ids = tagger.features.find(word_features(words).ravel()).reshape(
        -1, len(words)
    )
    scores = (
        np.where(feature_ids >= 0, tagger.weights[feature_ids], 0).sum(axis=0)
        + tagger.weights[-5]
    )
    paths = np.array(list(product((0, 1), repeat=len(words))))
    path_weights = np.exp(
        paths @ scores
        + tagger.weights[-4:][2 * paths[:, :-1] + paths[:, 1:]].sum(axis=1)
    )
    assert tagger.marginals(words) == pytest.approx(
        path_weights @ paths / path_weights.sum()
    )


def test_tagger_learns_context_from_word_annotations(spark):
    annotated_rows = [
        ("you dirty rat", [1, 2]),
        ("a dirty plate", []),
        ("the lab rat", None),
        (None, [5]),
    ] * 40
    documents = make_df(
        spark, [(n, text) for n, (text, _) in enumerate(annotated_rows[:3])]
    )
    labels = make_df(spark, [(0, 1), (1, 0), (2, 0)], LABELS)
    annotations = make_df(spark, annotated_rows, "text string, toxic_words array<int>")
    scored_df = train_toxicity_classifier(documents, labels, annotations).score(
        documents
    )
    spans = {
        row.doc_id: [(span.start, span.end) for span in row.spans]
        for row in scored_df.collect()
    }
    assert spans == {0: [(4, 13)], 1: [], 2: []}


def test_empty_tables(spark, classifier):
    assert classifier.score(make_df(spark, [])).count() == 0
    untrained = train_toxicity_classifier(
        make_df(spark, []), make_df(spark, [], LABELS)
    )
    assert [
        row.predicted
        for row in untrained.score(
            make_df(spark, [(1, "zorgwit"), (2, None)])
        ).collect()
    ] == [0, 0]
