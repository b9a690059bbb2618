"""Helpers for running vectorised code in Spark tasks on size-bounded slices of Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import ledgermill
from ledgermill.llm.support.ragged import chunk_by_size

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, which also caps the number of rows in a slice.
ROW_BYTES = 256

Batches = Iterable[pa.RecordBatch]


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of at most ``max_bytes``. An oversized text gets its own slice."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, max_bytes
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. It must map Arrow arrays to one array of the same length."""
    _add_package_to_worker_path(spark)
    return arrow_udf(lambda *columns: func(*columns), return_type)


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Like :func:`make_arrow_udf`, but split each batch with :func:`slice_by_bytes` on its first (text) column."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return make_arrow_udf(spark, apply_in_slices, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    _add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` across all cores so it is not materialized as a single file read by a single task."""
    return df.hint("rebalance")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Make this package importable by local Python workers when it runs from a checkout without being installed."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    repo_root = str(Path(ledgermill.__file__).resolve().parent.parent)
    if spark.sparkContext.master.startswith("local") and repo_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])
