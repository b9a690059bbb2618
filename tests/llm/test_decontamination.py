from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm.decontamination import Decontaminator, WindowIndex
from ledgermill.llm.support.hashing import WindowHashes
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    alphanumeric_words,
    row_counts,
    make_df,
    random_text,
    with_clashing_columns,
)

RANDOM = Random(1)
QUESTION = random_text(RANDOM, 30)
ANSWER = random_text(RANDOM, 13)
ITEMS = [
    (2, QUESTION),
    (10, f"{random_text(RANDOM, 5)} {QUESTION[-120:]}"),
    (3, ANSWER),
    (3, ANSWER),
    (4, "Été à 東京"),
    (5, LONG_TEXT[-200:]),
    (6, None),
    (7, "?!"),
    (None, "comes twice"),
]
DOCUMENTS = [
    (1, f"Été! {QUESTION.upper().replace(' ', ', ')} 😀 tail"),
    (2, f"{random_text(RANDOM, 247)} {ANSWER}"),
    (3, f"{random_text(RANDOM, 248)} {ANSWER}"),
    (4, " ".join(QUESTION.split()[:12])),
    (5, " ".join(QUESTION.split()[12:24])),
    (6, f"{ANSWER} between {ANSWER}; Été à 東京, été à 東京"),
    *((100 + n, random_text(RANDOM, 80)) for n in range(20)),
    *EDGE_CASE_ROWS,
]


def expected_contamination(text):
    words = [match[0] for match in alphanumeric_words(text)]
    matched = set()
    item_ids = set()
    for item_id, item in ITEMS:
        item = [match[0] for match in alphanumeric_words(item)]
        width = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(words) if item else 0):
            if tuple(words[start : start + width]) in ngrams:
                matched.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched),
        tuple(sorted(map(str, item_ids - {None}))),
        bool(matched) and 20 * len(matched) >= len(words),
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(spark, ITEMS, "item_id long, text string")


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 300], ids=["one broadcast", "in parts"]
)
def test_report_matches_brute_force(spark, benchmark, max_broadcast_bytes):
    decontaminator = Decontaminator(benchmark, max_broadcast_bytes=max_broadcast_bytes)
    report = decontaminator.report(
        with_clashing_columns(make_df(spark, DOCUMENTS))
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in report
    )
    assert actual == Counter(
        (doc_id, *expected_contamination(text)) for doc_id, text in DOCUMENTS
    )
    assert {row.doc_id for row in report if row.contaminated} == {1, 2, 6, 9008}


def test_remove_documents_preserves_uncontaminated_rows(spark, benchmark):
    documents_df = with_clashing_columns(make_df(spark, DOCUMENTS))
    clean_df = Decontaminator(benchmark).remove_documents(documents_df)
    assert clean_df.columns == documents_df.columns
    assert row_counts(clean_df) == row_counts(
        documents_df.where("doc_id IS NULL OR doc_id NOT IN (1, 2, 6, 9008)")
    )


def test_remove_spans_removes_only_matched_words(spark, benchmark):
    texts = dict(
        row_counts(
            Decontaminator(benchmark).remove_spans(make_df(spark, DOCUMENTS))
        ).keys()
    )
    assert texts[1] == "Été!  😀 tail"
    assert texts[6] == " between , été à 東京"
    assert [texts[doc_id] for doc_id in (4, 9001, 9002)] == [DOCUMENTS[3][1], None, ""]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        WindowHashes,
        "at",
        lambda self, starts, lengths: np.zeros(len(starts), np.uint64),
    )
    index = WindowIndex(pa.table({"item_id": ["1", "2"], "text": ["a b c", "b d"]}), 13)
    empty_spans = pa.array(
        [[], []], pa.list_(pa.struct({"first_word": pa.int64(), "n_words": pa.int64()}))
    )
    results = index.scan(pa.array(["a b d e", "c b a"]), empty_spans).to_pylist()
    assert [(row["n_hit"], row["item_ids"]) for row in results] == [(2, ["2"]), (0, [])]


def test_empty_tables(spark, benchmark):
    assert Decontaminator(benchmark).report(make_df(spark, [])).count() == 0
    assert Decontaminator(benchmark.limit(0)).remove_documents(
        make_df(spark, DOCUMENTS)
    ).count() == len(DOCUMENTS)
