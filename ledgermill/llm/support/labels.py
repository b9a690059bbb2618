"""Holdout splitting and sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

HELD_OUT_FOLD = 2
CLASSIFIER_FOLDS = 4


def is_held_out(n_folds: int = CLASSIFIER_FOLDS) -> Column:
    """Return whether a row is in the evaluation fold, one of ``n_folds``. A null ``doc_id`` is never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col`` (aliased to ``label``), excluding held-out documents."""
    return labels.where(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a deterministic sample of at most ``max_documents`` ids.

    Labels other than 0 and 1 are ignored. If an id has multiple labels, the maximum is used.
    The sampled labels are small enough to broadcast, so no text is shuffled.
    """
    valid = labels.select("doc_id", col("label").cast("int").alias("label")).where(
        col("label").isin(0, 1)
    )
    deduplicated = valid.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched = deduplicated.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    return documents.select("doc_id", "text").join(broadcast(sampled), "doc_id")
