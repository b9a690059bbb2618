"""An exact self-join of documents by the Jaccard similarity of their word shingles."""

from ledgermill.llm.jaccard.join import JaccardJoin

__all__ = ["JaccardJoin"]
