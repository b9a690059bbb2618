"""Train the quality classifier on labelled documents and apply it to a corpus without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from ledgermill.llm.quality.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from ledgermill.llm.quality.features import FEATURE_NAMES, text_features
from ledgermill.llm.support.labels import sample_labelled_documents
from ledgermill.llm.support.ragged import pack, unpack
from ledgermill.llm.support.tasks import make_text_udf

THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 50_000


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents on text alone. Null text is treated as empty, and duplicate rows get the same score."""

    model: AdditiveModel
    n_examples: int

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of label 1) and ``predicted`` for every row."""
        scored = documents.select(
            "doc_id", self._probability(documents.sparkSession).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to documents scoring at least ``threshold``, keeping all columns. No-op if trained on no examples."""
        return (
            documents.where(self._probability(documents.sparkSession) >= threshold)
            if self.n_examples
            else documents
        )

    def _probability(self, spark: SparkSession) -> Column:
        model = self.model
        return make_text_udf(
            spark,
            lambda texts: pa.array(model.probabilities(text_features(texts))),
            "double",
        )("text")


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    config: BoostingConfig = BoostingConfig(),
) -> QualityClassifier:
    """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    At most ``max_documents`` are used, and their features rather than their text are collected to the
    driver. With no training examples, every text scores 0.5.
    """

    def extract_packed_features(texts: pa.Array) -> pa.Array:
        return pack(
            text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURE_NAMES)
        )

    features = make_text_udf(documents.sparkSession, extract_packed_features, "binary")(
        "text"
    ).alias("features")
    sample = sample_labelled_documents(documents, labels, max_documents).select(
        "doc_id", features, "label"
    )
    examples = (
        sample.orderBy(xxhash64("doc_id"), "features").limit(max_documents).toArrow()
    )
    X = unpack(examples["features"], np.float32)[0].reshape(-1, len(FEATURE_NAMES))
    return QualityClassifier(
        fit_additive_model(X, examples["label"].to_numpy(), config), len(X)
    )
