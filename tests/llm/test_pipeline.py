"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from random import Random

import pytest

import corpus_pipeline
from ledgermill.llm.tokens import TokenShards
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    row_counts,
    apply_random_edits,
    make_df,
    random_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"
JUNK = range(200, 260)
COPIES = range(300, 320)
CONTAMINATED = range(400, 405)


def write_corpus(spark, folder, documents, labels, benchmark_items):
    with_clashing_columns(make_df(spark, documents, SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = Random(12)
    benchmark_text, texts = random_text(rng, 20), {
        n: random_text(rng, rng.randrange(80, 200)) for n in range(200)
    }
    texts |= {n: random_text(rng, 100).upper().replace(" ", " $$$ ") for n in JUNK}
    texts |= {n: apply_random_edits(rng, texts[n % 10], n % 2) for n in COPIES}
    texts |= {n: f"{random_text(rng, 100)} {benchmark_text}" for n in CONTAMINATED}
    documents = [
        (n, text, ["a", "b", None][(n or 0) % 3])
        for n, text in [*texts.items(), *EDGE_CASE_ROWS]
    ]
    labels = [(n, int(n not in JUNK)) for n, _, _ in documents]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents,
        labels,
        [(1, benchmark_text)],
    )


def test_each_stage_is_applied_and_preserves_clean_documents(spark, corpus, tmp_path):
    result_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    input_df = spark.read.parquet(f"{corpus}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for stage_df in stage_dfs:
        assert stage_df.columns == input_df.columns
        assert set(row_counts(stage_df)) <= set(row_counts(input_df))
    ids = [
        {row.doc_id for row in df.where("doc_id BETWEEN 0 AND 999").collect()}
        for df in [input_df, *stage_dfs]
    ]
    assert [before - after for before, after in zip(ids, ids[1:4])] == [
        set(JUNK),
        set(COPIES),
        set(CONTAMINATED),
    ]

    mixed_counts = row_counts(stage_dfs[-1], "doc_id")
    assert max(mixed_counts.values()) > 1
    assert row_counts(result_df, "doc_id") == mixed_counts
    assert (
        row_counts(TokenShards(spark, f"{tmp_path}/token_files").documents(), "doc_id")
        == mixed_counts
    )


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result_df.count() == 0
