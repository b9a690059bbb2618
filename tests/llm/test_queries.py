"""Query tests on the sample corpus, checked against reference SQL where possible and held-out labels otherwise."""

import zlib

import pytest
from pyspark.sql import functions as F

from ledgermill.llm import queries, queries_sql
from ledgermill.llm.corpus import read_table
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.contamination_report, queries_sql.CONTAMINATION_REPORT),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["contamination", "near duplicates"],
)
def test_exact_queries_match_reference_sql(spark, sample_books, query, sql):
    assert assert_matches_sql(query(spark, sample_books), sql, sample_books) > 0


@pytest.mark.parametrize(
    "query, predicted, table, truth, least_accuracy",
    [
        (queries.quality_scores, "predicted", "labels", "quality", 0.97),
        (queries.toxicity_scores, "predicted", "labels", "toxic", 0.93),
        (queries.predicted_languages, "lang_pred", "documents", "lang", 0.98),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_accuracy(
    spark, sample_books, query, predicted, table, truth, least_accuracy
):
    rows = (
        query(spark, sample_books)
        .join(read_table(spark, sample_books, table), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row[predicted] == row[truth] for row in rows if row.held_out]
    assert sum(is_correct) >= least_accuracy * len(is_correct) > 0


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_books
):
    scores_df = queries.language_model_scores(spark, sample_books)
    totals_df = scores_df.groupBy("held_out", "train_tokens").agg(
        *map(F.sum, ["n_tokens", "base_score", "score"])
    )
    (_, train_tokens, n_tokens, *_), (*_, base_score, score) = sorted(
        totals_df.collect()
    )
    assert train_tokens == n_tokens
    assert base_score < score < 0
