from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgermill.llm.support.bloom import BlockedBloomFilter
from ledgermill.llm.support.chains import MarkovChains
from ledgermill.llm.support.hashing import HashIndex
from ledgermill.llm.support.labels import sample_labelled_documents
from ledgermill.llm.support.prefix_sums import with_exclusive_prefix_sum
from ledgermill.llm.support.words import ALPHANUMERIC, Words
from tests.llm.texts import alphanumeric_words, whitespace_words, row_counts, make_df

TEXTS = st.lists(
    st.none() | st.text(st.sampled_from("aB9 \n.\x00é東😀\u00a0"), max_size=40),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_words_match_regex_reference_and_hash_consistently(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [whitespace_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert strings == sum(expected, [])
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@given(TEXTS)
@settings(deadline=None)
def test_spans_use_code_point_offsets(texts):
    words = Words(pa.array(texts, pa.string()), ALPHANUMERIC)
    for text, spans in zip(texts, words.spans(np.ones(len(words), bool)).to_pylist()):
        matches = alphanumeric_words(text)
        assert [(span["start"], span["end"]) for span in spans] == [
            (m.start(), matches[-1].end()) for m in matches[:1]
        ]


@given(st.lists(st.integers(0, 2**64 - 1), unique=True, max_size=200))
@settings(deadline=None)
def test_hash_index_finds_only_indexed_keys(keys):
    keys, n_indexed = np.array(keys, np.uint64), len(keys) // 2
    assert HashIndex.of(keys[:n_indexed]).find(keys).tolist() == [
        *range(n_indexed),
        *[-1] * (len(keys) - n_indexed),
    ]


@pytest.mark.parametrize("piece_steps", [1, 2, 3, 100])
def test_forward_backward_matches_brute_force(piece_steps):
    rng = np.random.default_rng(1)
    offsets = np.array([0, 0, 1, 8, 11, 11, 17])
    initial = rng.random(3)
    transitions = rng.random((3, 3))
    weights = rng.random((3, 17))
    log_totals = []
    marginals = np.zeros((3, 17))
    transition_counts = np.zeros((3, 3))
    for start, end in zip(offsets, offsets[1:]):
        positions, paths = np.arange(start, end), [
            np.array(path, int) for path in product(range(3), repeat=end - start)
        ]
        path_weights = [
            initial[p[:1]].prod()
            * transitions[p[:-1], p[1:]].prod()
            * weights[p, positions].prod()
            for p in paths
        ]
        log_totals.append(np.log(sum(path_weights)))
        for path, probability in zip(paths, np.array(path_weights) / sum(path_weights)):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    chains = MarkovChains(offsets, piece_steps)
    posterior = chains.posterior(initial, transitions, weights[:, chains.positions])
    assert posterior.log_weight == pytest.approx(log_totals)
    assert chains.log_weight(
        initial, transitions, weights[:, chains.positions]
    ) == pytest.approx(log_totals)
    assert posterior.marginals == pytest.approx(marginals[:, chains.positions])
    assert posterior.transitions == pytest.approx(transition_counts)
    assert posterior.initial == pytest.approx(marginals[:, [0, 1, 8, 11]].sum(axis=1))


def test_exclusive_prefix_sum_handles_groups_spanning_partitions(spark):
    rows = [(0 if n % 3 else n % 7, f"{n * 37 % 1000:03d}", n) for n in range(1000)]
    expected = []
    for group in range(7):
        group_rows = sorted(row for row in rows if row[0] == group)
        expected += [
            (*row, prefix_sum)
            for row, prefix_sum in zip(
                group_rows, accumulate((row[2] for row in group_rows), initial=0)
            )
        ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        result_df = with_exclusive_prefix_sum(
            make_df(spark, rows, "g int, k string, v long"),
            "before",
            col("v"),
            ["k"],
            ["g"],
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(row_counts(result_df)) == expected


@pytest.mark.parametrize(
    "max_bytes, least, most", [(1 << 20, 0, 100), (640, 10_000, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_under_size_limit(
    spark, max_bytes, least, most
):
    bloom = BlockedBloomFilter(spark.range(5000), 5000, max_bytes)
    candidate_ids = [
        row.id
        for row in spark.range(25_000).where(bloom.might_hold(col("id"))).collect()
    ]
    assert bloom.n_bytes <= max_bytes
    assert set(candidate_ids) >= set(range(5000))
    assert least <= len(candidate_ids) - 5000 <= most


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    documents = make_df(spark, [(n, f"text {n}") for n in range(6)])
    rows = [(0, 0), (1, 0), (1, 1), (2, None), (3, 7), (4, 1), (77, 1), (None, 1)]
    labels = make_df(spark, rows, "doc_id long, label int")
    assert sorted(
        row_counts(sample_labelled_documents(documents, labels, 10), "doc_id", "label")
    ) == [(0, 0), (1, 1), (4, 1)]
    assert sample_labelled_documents(documents, labels, 2).count() == 2
