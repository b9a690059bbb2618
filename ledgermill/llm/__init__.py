"""Corpus preparation for language model training: filtering, scoring, mixing and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Scoring operators return one row per input row, including duplicates, with ``doc_id`` and their own
  output columns. Other input columns are ignored, so column names cannot collide.
- Filtering operators return the input columns unchanged, regardless of their names.
- Null text is treated as empty, a null ``doc_id`` is passed through, and text is never
  truncated.
- Empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library depends on this package.
"""
