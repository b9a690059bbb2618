import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import language_model
from ledgermill.llm.language_model import train_language_model
from ledgermill.llm.support.words import Words
from tests.helpers import traffic
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    WORDS,
    whitespace_words,
    make_df,
    random_text,
    with_clashing_columns,
)

RANDOM = Random(2)
TOPICS = [WORDS[:150], WORDS[150:300], WORDS[300:450]]
TRAINING = [
    *((n, random_text(RANDOM, 150, TOPICS[n % 3])) for n in range(240)),
    *EDGE_CASE_ROWS[:-1],
]
HELD_OUT = [(1000 + n, random_text(RANDOM, 150, TOPICS[n % 3])) for n in range(12)]
SHUFFLED_DOCUMENT = (
    2000,
    " ".join(RANDOM.choice(RANDOM.choice(HELD_OUT)[1].split()) for _ in range(150)),
)
DOCUMENTS_TO_SCORE = [*HELD_OUT, SHUFFLED_DOCUMENT, *EDGE_CASE_ROWS]
TOKEN_COUNTS = Counter(
    token for _, text in TRAINING for token in [*whitespace_words(text), None]
)


@pytest.fixture(scope="module")
def model(spark):
    # Most words fall outside the broadcast vocabulary, so their counts are looked up with a join.
    documents_df = with_clashing_columns(make_df(spark, TRAINING))
    return train_language_model(
        documents_df, n_states=4, own_symbol_words=100, broadcast_words=150
    )


@pytest.fixture(scope="module")
def scores(spark, model):
    rows = model.score(
        with_clashing_columns(make_df(spark, DOCUMENTS_TO_SCORE))
    ).collect()
    assert len(rows) == len(DOCUMENTS_TO_SCORE)
    return {(row.doc_id, row.n_tokens): row for row in rows}


def collect_model_tables(model):
    """Return the masses and emission probabilities of all symbols (broadcast or joined) and a text encoder."""
    joined_rows = model.word_lifts.collect()
    vocabulary = model.vocabulary
    symbol_ids = {
        row.word: len(vocabulary.masses) + i for i, row in enumerate(joined_rows)
    }
    masses = np.append(vocabulary.masses, [row.n + 1 for row in joined_rows])
    lifts = np.column_stack([model.parameters.lifts, *(row[2:] for row in joined_rows)])

    def encode(text):
        symbols = vocabulary.encode(Words(pa.array([text], pa.string())))[0].tolist()
        return [
            symbol_ids.get(token, symbol)
            for token, symbol in zip(
                [*whitespace_words(text), None], symbols, strict=True
            )
        ]

    return masses, lifts * masses / masses.sum(), encode


def test_counts_and_base_scores_are_exact(model, scores):
    assert (model.n_tokens, model.n_distinct_tokens) == (
        TOKEN_COUNTS.total(),
        len(TOKEN_COUNTS),
    )
    for doc_id, text in DOCUMENTS_TO_SCORE:
        counts = [TOKEN_COUNTS[token] for token in [*whitespace_words(text), None]]
        row = scores[doc_id, len(counts)]
        assert row.n_known == sum(count > 0 for count in counts)
        total = TOKEN_COUNTS.total() + len(TOKEN_COUNTS) + 1
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / total) for count in counts)
        )


def test_scores_match_reference_forward_algorithm(model, scores):
    parameters, (masses, emissions, encode) = model.parameters, collect_model_tables(
        model
    )
    for doc_id, text in DOCUMENTS_TO_SCORE:
        tokens = [*whitespace_words(text), None]
        symbols = encode(text)
        expected, state_probs = 0.0, parameters.initial
        for token, symbol in zip(tokens, symbols, strict=True):
            joint = (
                state_probs
                * emissions[:, symbol]
                * (TOKEN_COUNTS[token] + 1)
                / masses[symbol]
            )
            expected = expected + math.log10(joint.sum())
            state_probs = joint / joint.sum() @ parameters.transitions
        assert scores[doc_id, len(tokens)].score == pytest.approx(expected, rel=1e-10)


def test_model_probabilities_sum_to_one(model):
    parameters, (masses, emissions, encode) = model.parameters, collect_model_tables(
        model
    )
    for probabilities in (parameters.initial, parameters.transitions, emissions):
        assert probabilities.sum(axis=-1) == pytest.approx(1)
    words = [word for word in TOKEN_COUNTS if word is not None]
    symbols = encode(" ".join(words))
    unknown_mass = masses - np.bincount(
        symbols, [TOKEN_COUNTS[token] + 1 for token in [*words, None]]
    )
    assert set(unknown_mass) == {0, 1}


def test_hidden_states_learn_topics(scores):
    held_out = [scores[doc_id, 151] for doc_id, _ in HELD_OUT]
    assert (
        sum(row.score - row.base_score for row in held_out) / (151 * len(held_out))
        > 0.2
    )
    assert scores[SHUFFLED_DOCUMENT[0], 151].score < min(row.score for row in held_out)


def test_words_seen_at_least_five_times_have_dedicated_symbols(model):
    words = [
        word for word, count in TOKEN_COUNTS.items() if word is not None and count >= 5
    ]
    masses, _, encode = collect_model_tables(model)
    assert len(words) > 400
    assert masses[encode(" ".join(words))[:-1]].tolist() == [
        TOKEN_COUNTS[word] + 1 for word in words
    ]


def test_non_broadcast_words_with_same_suffix_are_distinguished_by_topic(spark, model):
    pairs = [
        (left, right)
        for left in TOPICS[0][80:]
        for right in TOPICS[1][80:]
        if left[-3:] == right[-3:]
    ]
    texts = [
        " ".join(f"{HELD_OUT[0][1]} {word}" for word in words) for words in zip(*pairs)
    ]
    on_topic, off_topic = sorted(
        model.score(make_df(spark, list(enumerate(texts)))).collect()
    )
    assert (
        (on_topic.score - on_topic.base_score)
        - (off_topic.score - off_topic.base_score)
    ) / len(pairs) > 0.5


def test_scores_are_independent_of_shard_and_group_size(spark, scores, monkeypatch):
    for name, value in {"_SHARD_TOKENS": 3000, "_GROUP_TOKENS": 10_000}.items():
        monkeypatch.setattr(language_model, name, value)
    documents_df = make_df(spark, TRAINING).repartition(4)
    sharded_model = train_language_model(
        documents_df, n_states=4, own_symbol_words=100, broadcast_words=150
    )
    assert sharded_model.shards.count() > 3
    rows = sharded_model.score(
        make_df(spark, DOCUMENTS_TO_SCORE).repartition(4)
    ).collect()
    assert len(rows) == len(DOCUMENTS_TO_SCORE)
    for row in rows:
        assert row[1:] == pytest.approx(scores[row.doc_id, row.n_tokens][1:], rel=1e-5)


def test_training_iteration_does_not_shuffle_one_row_per_word(spark):
    n_words = 3000
    documents_df = make_df(
        spark, [(1, " ".join(f"w{n % n_words}" for n in range(5 * n_words)))]
    )
    with traffic(spark) as metrics:
        train_language_model(
            documents_df,
            n_states=2,
            iterations=2,
            own_symbol_words=10,
            broadcast_words=10,
        )
    assert metrics.shuffled_rows < 2 * n_words


def test_empty_tables(spark, model):
    assert model.score(make_df(spark, [])).count() == 0
    untrained = train_language_model(make_df(spark, []), iterations=1)
    (row,) = untrained.score(make_df(spark, [(1, "never seen")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert -math.inf < row.score < 0
