"""Weak word-level labels derived from document-level labels.

A *cue* is a word or word prefix that is far more frequent in toxic documents than in clean ones.
Cues are selected greedily, strongest first, and a document's weight decays with each selected cue
it contains. This avoids selecting rare words that merely co-occur with known insults. In a toxic
document, words that match a cue are labelled toxic; all other words are labelled clean.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgermill.llm.support.hashing import HashIndex, mix64
from ledgermill.llm.support.ragged import (
    distinct,
    distinct_by_row,
    list_array,
    row_ids_to_offsets,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_ids,
)
from ledgermill.llm.support.tasks import (
    Batches,
    map_batches,
    slice_by_bytes,
    make_text_udf,
)
from ledgermill.llm.support.words import ALPHANUMERIC, Words
from ledgermill.llm.toxicity.crf import lexical_features

MAX_CUES = 20_000
# Minimum odds ratio (toxic vs. clean) and minimum log-likelihood ratio required of a cue.
MIN_ODDS_RATIO, MIN_EVIDENCE = 6, 6.0
SEGMENT_WORDS = 16
# One in this many segments without a cue is sampled as a negative example.
_NO_CUE_SEGMENTS = 16
_STRONGEST_CUES_PER_DOCUMENT = 24
_CREDIT_DECAY = 0.6


def label_words(sample: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Return short ``text`` segments of ``sample`` (``text``, ``label``) with the indices of their ``toxic_words``."""
    cues = HashIndex.of(find_cues(sample, n_toxic, n_clean))

    def generate_segments(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                yield _sample_segments(
                    Words(batch["text"][chunk], ALPHANUMERIC),
                    batch["label"][chunk].to_numpy() == 1,
                    cues,
                )

    return map_batches(
        sample, generate_segments, "text string, toxic_words array<long>"
    )


def find_cues(sample: DataFrame, n_toxic: int, n_clean: int) -> np.ndarray:
    """Return the cue hashes for ``sample``, which has ``n_toxic`` toxic and ``n_clean`` clean documents."""
    toxic, clean = col("toxic"), col("clean")
    counts = map_batches(sample, _count_documents, "cue long, toxic long, clean long")
    counts = counts.groupBy("cue").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    candidates = counts.where(
        (toxic > 1) & (toxic * n_clean >= MIN_ODDS_RATIO * clean * n_toxic)
    )
    hashes, toxic_freq, clean_freq = (
        c.to_numpy()
        for c in candidates.orderBy(toxic.desc(), "cue").limit(MAX_CUES).toArrow()
    )

    toxic_prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    evidence = _log_likelihood_ratio(toxic_freq, clean_freq, toxic_prior)
    ranked = np.argsort(-evidence, kind="stable")[
        : np.count_nonzero(evidence >= MIN_EVIDENCE)
    ]
    doc_ids, offsets = _documents_by_cue(
        sample.where("label = 1"), HashIndex.of(hashes[ranked].view(np.uint64))
    )
    doc_weights, selected = np.ones(n_toxic), []
    for rank, cue in enumerate(ranked):
        matching_docs = doc_ids[offsets[rank] : offsets[rank + 1]]
        residual_weight = doc_weights[matching_docs].sum() / toxic_freq[cue]
        if residual_weight * evidence[cue] >= MIN_EVIDENCE:
            selected.append(cue)
            doc_weights[matching_docs] *= _CREDIT_DECAY
    return hashes[selected].view(np.uint64)


def _log_likelihood_ratio(
    toxic_freq: np.ndarray, clean_freq: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each cue's counts under its observed toxic rate versus the prior."""
    rate = toxic_freq / (toxic_freq + clean_freq)
    return toxic_freq * np.log(rate / toxic_prior) + clean_freq * np.log(
        np.maximum(1 - rate, 1e-12) / (1 - toxic_prior)
    )


def _extract_candidate_cues(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all candidate cues and its per-text offsets."""
    words = Words(texts, ALPHANUMERIC)
    features = lexical_features(words)
    return features.T.ravel(), words.offsets * len(features)


def _count_documents(batches: Batches) -> Batches:
    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for chunk in slice_by_bytes(texts, 8 << 20):
                doc_cues = [
                    distinct_by_row(*_extract_candidate_cues(texts[chunk][part]))[0]
                    for part in slice_by_bytes(texts[chunk])
                ]
                cues, counts = distinct(np.concatenate(doc_cues))
                columns = {
                    "cue": cues.view(np.int64),
                    "toxic": counts * label,
                    "clean": counts * (1 - label),
                }
                yield pa.record_batch(columns)


def _documents_by_cue(
    toxic_docs: DataFrame, cues: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Build an inverted index over each document's strongest cues, as document indices and per-cue offsets."""

    def get_top_cues(texts: pa.Array) -> pa.ListArray:
        candidates, offsets = _extract_candidate_cues(texts)
        ranks = cues.find(candidates)
        ranks, _, offsets = distinct_by_row(
            ranks[ranks >= 0], sizes_to_offsets(row_sums(ranks >= 0, offsets))
        )
        sizes = np.minimum(np.diff(offsets), _STRONGEST_CUES_PER_DOCUMENT)
        return list_array(
            sizes_to_offsets(sizes), ranks[concat_ranges(offsets[:-1], sizes)]
        )

    top_cues_udf = make_text_udf(toxic_docs.sparkSession, get_top_cues, "array<long>")
    rank_lists = toxic_docs.select(top_cues_udf("text")).toArrow()[0].combine_chunks()
    ranks = rank_lists.flatten().to_numpy()
    return rank_lists.value_parent_indices().to_numpy()[
        np.argsort(ranks)
    ], row_ids_to_offsets(ranks, cues.size)


def _sample_segments(
    words: Words, is_toxic: np.ndarray, cues: HashIndex
) -> pa.RecordBatch:
    """Return every segment that contains a cue, from both toxic and clean documents, plus a sample of the rest."""
    features = lexical_features(words)
    has_cue = (cues.find(features.ravel()) >= 0).reshape(features.shape).any(axis=0)
    bounds = np.append(
        np.flatnonzero(concat_ranges(0, words.counts) % SEGMENT_WORDS == 0), len(words)
    )
    is_sampled = mix64(row_sums(features[0], bounds)) % _NO_CUE_SEGMENTS == 0
    selected = np.flatnonzero((row_sums(has_cue, bounds) > 0) | is_sampled)

    sizes = np.diff(bounds)[selected]
    word_indices = concat_ranges(bounds[selected], sizes)
    offsets = sizes_to_offsets(sizes)
    tags = (has_cue & is_toxic[offsets_to_row_ids(words.offsets)])[word_indices]
    texts = pc.binary_join(list_array(offsets, words.strings(word_indices)), " ")
    toxic_words = list_array(
        sizes_to_offsets(row_sums(tags, offsets)), concat_ranges(0, sizes)[tags]
    )
    return pa.record_batch({"text": texts, "toxic_words": toxic_words})
