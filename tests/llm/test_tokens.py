import os
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from ledgermill.llm.tokens import TokenShards, write_token_shards
from ledgermill.llm.tokens.encoder import TextEncoder
from ledgermill.llm.tokens.wavelet import BitPlane, WaveletMatrix
from tests import helpers
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    row_counts,
    make_df,
    random_text,
    with_clashing_columns,
)

END_ID = 1
RANDOM = Random(7)
DOCUMENTS = [
    *(
        (RANDOM.randrange(10**12), random_text(RANDOM, RANDOM.randrange(300)) + '."')
        for _ in range(150)
    ),
    *EDGE_CASE_ROWS,
]
TEXT_FRAGMENTS = [
    *"aZ1 \n.,!?;:'-éİΣ東😀\u0301\u030c\u0958\u00a0\u2028\x00\x1c",
    "'s",
    "'ll",
    "the",
    "J",
    "<|endoftext|>",
]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    return TextEncoder(
        Path(path).read_text(encoding="utf-8"), cached_words=64
    ), Tokenizer.from_file(path)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=5,
    )
)
@settings(max_examples=400, deadline=None)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("length", [0, 1, 63, 64, 511, 512, 513, 5000])
@pytest.mark.parametrize("n_values", [1, 2, 300, 200_000])
def test_wavelet_matrix_queries_match_source_array(length, n_values):
    values = np.random.default_rng(length).zipf(1.2, length) % n_values
    serialized_planes = [plane.to_bytes() for plane in WaveletMatrix.of(values).planes]
    matrix = WaveletMatrix(
        [BitPlane.from_bytes(length, data) for data in serialized_planes]
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    query_values = [-1, 0, 1, 2, 10**7, *values[:20].tolist()]
    assert matrix.count(np.array(query_values)).tolist() == [
        np.count_nonzero(values == value) for value in query_values
    ]
    for value in query_values:
        assert (
            matrix.positions_of(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )


def text_hash(text):
    return int.from_bytes(
        xxh64_digest((text or "").encode(), seed=42), "big", signed=True
    )


@pytest.fixture(scope="module")
def expected():
    """Return (doc_id, token_ids) for every document, in shard order."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    sorted_rows = sorted(
        DOCUMENTS, key=lambda row: (row[0] is not None, row[0], text_hash(row[1]))
    )
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID])
        for doc_id, text in sorted_rows
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    write_token_shards(
        with_clashing_columns(make_df(spark, DOCUMENTS)),
        str(output_dir),
        tokenizer_file(),
        END_ID,
        5000,
    )
    return output_dir


def test_shards_round_trip_all_documents_in_order(spark, folder, expected):
    shards = TokenShards(spark, str(folder))
    rows = shards.documents().orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(ids) for _, ids in expected)
    )
    shard_sizes = sorted(row.n_tokens for row in shards.manifest.collect())
    assert 10 < len(shard_sizes) == len(list(folder.glob("shards/*.zstd.parquet")))
    assert shard_sizes[-2] <= 5000


def test_shards_support_token_counts_search_and_random_access(spark, folder, expected):
    shards = TokenShards(spark, str(folder))
    doc_tokens = [
        (token, doc_id, offset)
        for doc_id, ids in expected
        for offset, token in enumerate(ids)
    ]
    tokens = [(position, *token) for position, token in enumerate(doc_tokens)]
    query_ids = [END_ID, tokens[500][1], 60_000]
    counts = Counter(token[1] for token in tokens)
    assert dict(row_counts(shards.count(query_ids)).keys()) == {
        token_id: counts[token_id] for token_id in query_ids
    }
    assert row_counts(shards.occurrences(query_ids)) == Counter(
        token for token in tokens if token[1] in query_ids
    )
    positions = [0, 4999, 77_777, len(tokens) - 1]
    assert row_counts(shards.tokens_at([*positions, -1, len(tokens)])) == Counter(
        tokens[position] for position in positions
    )


def test_heavily_duplicated_row_is_split_across_write_tasks(spark, tmp_path):
    documents = spark.range(0, 3000, numPartitions=6).selectExpr(
        "if(id % 10 = 0, id, 1005) AS doc_id", "'cat' AS text"
    )
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shards = write_token_shards(documents, str(tmp_path), tokenizer_file(), END_ID)
    doc_ids = sorted(row.doc_id for row in documents.collect())
    assert row_counts(shards.documents(), "start", "doc_id") == Counter(
        zip(range(0, 6000, 2), doc_ids)
    )
    assert max(row.n_tokens for row in shards.manifest.collect()) < 3000


def test_empty_table(spark, tmp_path):
    assert (
        write_token_shards(make_df(spark, []), str(tmp_path), tokenizer_file(), END_ID)
        .documents()
        .count()
        == 0
    )
