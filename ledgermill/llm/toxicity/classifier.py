"""Train the span tagger and convert its marginals into document scores and toxic span offsets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, xxhash64

from ledgermill.llm.support.fitting import minimize, sigmoid
from ledgermill.llm.support.labels import sample_labelled_documents
from ledgermill.llm.support.ragged import (
    pack,
    reduce_rows,
    row_sums,
    struct_array,
    unpack,
)
from ledgermill.llm.support.tasks import make_text_udf
from ledgermill.llm.support.words import ALPHANUMERIC, SPANS_TYPE, Words
from ledgermill.llm.toxicity.crf import SpanTagger, fit_span_tagger
from ledgermill.llm.toxicity.weak_labels import label_words
from ledgermill.sources.scratch import materialize_and_measure

THRESHOLD = 0.3
SPAN_THRESHOLD = 0.5
MAX_TRAINING_DOCUMENTS = 40_000
MAX_TAGGED_TEXTS = 30_000
# Marginals at or below this noise floor are ignored so they do not accumulate over a long clean text.
_BACKGROUND = 0.1
_CALIBRATION_PENALTY = 0.03


@dataclass(frozen=True)
class ToxicityClassifier:
    """A span tagger and a logistic regression that maps its word-level marginals to a document score."""

    tagger: SpanTagger
    calibration: np.ndarray

    def score(self, documents_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of label 1), ``predicted`` and toxic ``spans`` for each row.

        Spans are runs of words that are more likely toxic than not. Each score depends only on the row's full
        text, so no shuffle is needed. A null or empty text scores the same as a text with no toxic words.
        Duplicate rows and null ids are preserved, and other columns are ignored.
        """
        spark = documents_df.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        result_type = f"struct<score: double, spans: {SPANS_TYPE}>"
        score_udf = make_text_udf(
            spark, lambda texts: broadcast_model.value.judge(texts), result_type
        )
        predicted = (col("judged.score") >= threshold).cast("int").alias("predicted")
        scored_df = documents_df.select("doc_id", score_udf("text").alias("judged"))
        return scored_df.select("doc_id", "judged.score", predicted, "judged.spans")

    def judge(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts, ALPHANUMERIC)
        marginals = self.tagger.marginals(words)
        scores = sigmoid(_document_features(words, marginals) @ self.calibration)
        return struct_array(score=scores, spans=words.spans(marginals > SPAN_THRESHOLD))


def train_toxicity_classifier(
    documents_df: DataFrame,
    labels_df: DataFrame,
    tagged_texts_df: DataFrame | None = None,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_tagged_texts: int = MAX_TAGGED_TEXTS,
) -> ToxicityClassifier:
    """Train on up to ``max_documents`` documents with a ``label`` of 0 or 1 in ``labels_df``, joined on ``doc_id``.

    The tagger is trained on up to ``max_tagged_texts`` rows of ``tagged_texts_df``, each holding a sentence's
    ``text`` and the zero-based indices of its ``toxic_words``. If these annotations are omitted, weak labels
    are derived from the document labels. Documents are deduplicated by text. A model trained on no toxic
    words finds no spans and scores every text at the toxic base rate, or near 0 if there are no labels.
    """
    labelled_df = (
        sample_labelled_documents(documents_df, labels_df, max_documents)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    class_counts = struct(count_if(col("label") == 1), count_if(col("label") == 0))
    sample_df, (n_toxic, n_clean) = materialize_and_measure(
        labelled_df, "toxicity-sample", class_counts
    )
    tagged_df = (
        label_words(sample_df, n_toxic, n_clean)
        if tagged_texts_df is None
        else tagged_texts_df["text", "toxic_words"]
    )
    tagger = _fit_tagger(
        tagged_df.orderBy(xxhash64("text", "toxic_words"))
        .limit(max_tagged_texts)
        .toArrow()
    )
    return ToxicityClassifier(tagger, _calibrate(tagger, sample_df))


def _fit_tagger(tagged: pa.Table) -> SpanTagger:
    words = Words(tagged["text"].combine_chunks(), ALPHANUMERIC)
    toxic_words = tagged["toxic_words"].combine_chunks()
    row_ids = toxic_words.value_parent_indices().to_numpy()
    word_indices = toxic_words.flatten().fill_null(-1).to_numpy()
    tags = np.zeros(len(words), bool)
    tags[
        (words.offsets[row_ids] + word_indices)[
            (word_indices >= 0) & (word_indices < words.counts[row_ids])
        ]
    ] = True
    return fit_span_tagger(words, tags)


def _document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, maximum marginal, and log-scaled expected count and rate of toxic words."""
    thresholded = np.where(marginals > _BACKGROUND, marginals, 0.0)
    expected_counts = row_sums(thresholded, words.offsets)
    per_hundred_words = 100 * expected_counts / np.maximum(words.counts, 100)
    max_probs = reduce_rows(np.maximum, thresholded, words.offsets)
    return np.column_stack(
        [
            np.ones(len(max_probs)),
            max_probs,
            np.log1p(expected_counts),
            np.log1p(per_hundred_words),
        ]
    )


def _calibrate(tagger: SpanTagger, sample_df: DataFrame) -> np.ndarray:
    broadcast_tagger = sample_df.sparkSession.sparkContext.broadcast(tagger)

    def extract_packed_features(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        features = _document_features(words, broadcast_tagger.value.marginals(words))
        return pack(features.ravel(), np.arange(len(features) + 1) * features.shape[1])

    table = sample_df.select(
        make_text_udf(sample_df.sparkSession, extract_packed_features, "binary")(
            "text"
        ).alias("row"),
        "label",
    )
    table = table.toArrow().sort_by([("row", "ascending"), ("label", "ascending")])
    features = unpack(table["row"], np.float64)[0].reshape(-1, 4)
    labels = table["label"].to_numpy()
    # Initialize the model to predict non-toxic for every text. The intercept is not regularized.
    initial_weights = np.array([-10.0, 0, 0, 0])
    penalties = _CALIBRATION_PENALTY * np.array([0, 1, 1, 1])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        loss = (
            np.logaddexp(0, log_odds).sum()
            - labels @ log_odds
            + penalties @ weights**2 / 2
        )
        return loss, (sigmoid(log_odds) - labels) @ features + penalties * weights

    return minimize(loss_and_gradient, initial_weights, iterations=200, tolerance=1e-9)
