"""Detect toxic spans with a conditional random field and use them to score documents."""

from ledgermill.llm.toxicity.classifier import (
    ToxicityClassifier,
    train_toxicity_classifier,
)

__all__ = ["ToxicityClassifier", "train_toxicity_classifier"]
