"""Exceptions raised when a job rejects a write. The target table is left unchanged."""

from __future__ import annotations


class CheckFailed(ValueError):
    """The data failed one of the job's validation checks."""


class ConstraintViolated(CheckFailed):
    """A write would store a duplicate key or a null in a required column."""

    def __init__(self, table: str, null_rows: int, repeated_keys: int = 0):
        super().__init__(
            f"{table} would hold {null_rows} rows with missing values and {repeated_keys} repeated keys"
        )
        self.null_rows = null_rows
        self.repeated_keys = repeated_keys


class WriteConflict(CheckFailed):
    """A concurrent job modified the rows this job read. It is safe to retry."""
