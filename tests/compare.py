"""Helpers for comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}
# Floating-point division results may differ in the last bit. All other columns must match exactly.
_APPROXIMATE = {"share"}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per ``<name>.parquet`` in ``folder``."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> int:
    """Assert that column names, types and rows (as a multiset) match the query result. Return the row count."""
    with connect(folder) as connection:
        connection.execute(f"CREATE TEMP TABLE expected_rows AS {sql}")
        schema = connection.execute("DESCRIBE expected_rows").fetchall()
        assert actual_df.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in schema
        ]

        connection.register("actual_rows", actual_df.toArrow())
        columns = ", ".join(
            f'round("{name}", 9)' if name in _APPROXIMATE else f'"{name}"'
            for name in actual_df.columns
        )

        def sample_diff(left: str, right: str) -> list[tuple]:
            diff_sql = (
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            return connection.execute(
                f"FROM ({diff_sql}) ORDER BY ALL LIMIT 3"
            ).fetchall()

        missing = sample_diff("expected_rows", "actual_rows")
        unexpected = sample_diff("actual_rows", "expected_rows")
        assert (
            not missing and not unexpected
        ), f"missing: {missing}\nunexpected: {unexpected}"
        return connection.execute("SELECT count(*) FROM expected_rows").fetchone()[0]
