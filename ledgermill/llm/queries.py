"""Queries that run each operator with its production settings on the full tables of a corpus folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, lit, sha2, size

from ledgermill.llm.corpus import read_table
from ledgermill.llm.decontamination import Decontaminator
from ledgermill.llm.jaccard import JaccardJoin
from ledgermill.llm.language_id import train_language_profiles
from ledgermill.llm.language_model import train_language_model
from ledgermill.llm.mixing import MixPlan, mix_sources, round_robin_weights
from ledgermill.llm.quality import QualityClassifier, train_quality_classifier
from ledgermill.llm.support.labels import CLASSIFIER_FOLDS, is_held_out, training_labels
from ledgermill.llm.tokens import write_token_shards
from ledgermill.llm.toxicity import train_toxicity_classifier
from ledgermill.sources.scratch import scratch_path

LANGUAGE_MODEL_FOLDS = 7
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matching item ids."""
    report = Decontaminator(read_table(spark, folder, "benchmark")).report(
        read_table(spark, folder, "documents")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model fitted on the training split."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.where(~is_held_out(LANGUAGE_MODEL_FOLDS)))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = model.score(documents).select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
    return _with_held_out_flag(scores, LANGUAGE_MODEL_FOLDS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    return plan_mix(read_table(spark, folder, "documents")).usage()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans, using a model fitted on the training split."""
    documents = read_table(spark, folder, "documents")
    classifier = train_toxicity_classifier(
        documents, training_labels(read_table(spark, folder, "labels"), "toxic")
    )
    return _with_held_out_flag(classifier.score(documents))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles built from the training split."""
    documents = read_table(spark, folder, "documents")
    return _with_held_out_flag(
        train_language_profiles(documents.where(~is_held_out())).identify(documents)
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in the token shards and a checksum of its token ids."""
    return write_and_check_tokens(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates and its number of links."""
    return JaccardJoin(read_table(spark, folder, "documents")).groups()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, using a model fitted on the training split."""
    documents = read_table(spark, folder, "documents")
    return _with_held_out_flag(train_quality_model(documents, folder).score(documents))


def train_quality_model(documents: DataFrame, folder: str) -> QualityClassifier:
    labels = training_labels(
        read_table(documents.sparkSession, folder, "labels"), "quality"
    )
    return train_quality_classifier(documents, labels)


def plan_mix(documents: DataFrame) -> MixPlan:
    return mix_sources(documents, round_robin_weights(*SOURCE_WEIGHTS))


def write_and_check_tokens(
    documents: DataFrame,
    destination: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write token shards and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each document.

    ``destination`` defaults to the shared scratch folder, where files are kept for the lifetime of the
    application. The vocabulary is loaded from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    destination = destination or scratch_path(documents.sparkSession, "tokens")
    shards = write_token_shards(documents, destination, tokenizer_file, END_ID)
    return shards.documents(crc32("ids").alias("ids_crc32"))


def _with_held_out_flag(
    scores: DataFrame, n_folds: int = CLASSIFIER_FOLDS
) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out(n_folds).alias("held_out"), *scores.columns[1:]
    )
