from collections import Counter
from random import Random

import pytest
import regex
import xxhash
from pyspark.sql.functions import col

from ledgermill.llm.winnowing import (
    format_fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    winnow,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    WORDS,
    make_df,
    random_text,
    with_clashing_columns,
)

MASK = 2**64 - 1


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) & MASK


def reference_winnow(text, gram, window):
    """Compute rolling n-gram hashes and select the rightmost minimum in each sliding window."""
    words = regex.findall(
        r"(?V1)[[\p{L}\p{M}\p{N}]--[\u3040-\u9fff]]+|[\u3040-\u9fff]",
        (text or "").lower(),
    )
    tokens = [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in words]
    tokens += [0] * (gram - len(tokens)) * bool(tokens)
    rolling_hash, hashes = 0, []
    for pos, token in enumerate(tokens):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token
            ^ (rotate_left(tokens[pos - gram], gram) if pos >= gram else 0)
        )
        hashes += [rolling_hash - (rolling_hash >> 63 << 64)] * (pos >= gram - 1)
    starts = range(max(len(hashes) - window + 1, bool(hashes)))
    min_positions = {
        min(
            range(start, min(start + window, len(hashes))),
            key=lambda p: (hashes[p], -p),
        )
        for start in starts
    }
    return tuple((pos, hashes[pos]) for pos in sorted(min_positions))


@pytest.mark.parametrize("gram, window", [(5, 8), (2, 3), (1, 1)])
def test_fingerprints_match_reference_implementation(spark, gram, window):
    rng = Random(10)
    tied_hash_rows = [(n, random_text(rng, n, WORDS[:2])) for n in range(40)]
    rows = [
        *tied_hash_rows,
        *((100 + n, random_text(rng, 7 * n)) for n in range(20)),
        (200, "la " * 50),
        *EDGE_CASE_ROWS,
    ]
    actual = fingerprint_documents(
        with_clashing_columns(make_df(spark, rows)), gram, window
    ).collect()
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.fingerprint))) for row in actual
    ) == Counter(
        (doc_id, reference_winnow(text, gram, window)) for doc_id, text in rows
    )


def test_detects_shared_twelve_token_passages_at_correct_offsets(spark):
    rng, rows = Random(11), []
    for _ in range(200):
        passage, offsets = random_text(rng, 12), (rng.randrange(30), rng.randrange(30))
        left, right = (
            f"{random_text(rng, offset)} {passage} {random_text(rng, 20)}"
            for offset in offsets
        )
        rows.append((*offsets, left, right.upper().replace(" ", ", ")))
    pairs = make_df(spark, rows, "here int, there int, one string, other string")
    fingerprints = pairs.select(
        "here", "there", winnow(col("one")), winnow(col("other"))
    )
    for left_start, right_start, left, right in fingerprints.collect():
        passage_hashes = {
            (entry.position - left_start, entry.hash)
            for entry in left
            if left_start <= entry.position <= left_start + 7
        }
        assert passage_hashes & {
            (entry.position - right_start, entry.hash) for entry in right
        }


def test_fingerprint_similarity_and_formatting(spark):
    rows = [
        (1, "a b c d", "A, b; c: d!"),
        (2, "a b c", "b c d c"),
        (3, "a", "b"),
        (4, None, "?"),
        (5, "a", ""),
    ]
    left, right = (winnow(col(name), gram=1, window=1) for name in ("one", "other"))
    pairs = make_df(spark, rows, "n int, one string, other string").orderBy("n")
    actual = pairs.select(
        fingerprint_similarity(left, right),
        format_fingerprint(left) == format_fingerprint(right),
    ).collect()
    assert list(map(tuple, actual)) == [
        (1.0, True),
        (0.5, False),
        (0.0, False),
        (1.0, True),
        (0.0, False),
    ]


def test_plan_has_no_python_udfs_or_shuffles(spark, capsys):
    fingerprints = fingerprint_documents(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    fingerprints.explain()
    assert not regex.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    assert fingerprints.count() == 0
