"""Score document quality with an additive model in which each term can be inspected as a table."""

from ledgermill.llm.quality.classifier import (
    QualityClassifier,
    train_quality_classifier,
)

__all__ = ["QualityClassifier", "train_quality_classifier"]
