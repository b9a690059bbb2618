"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermill.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_application_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_path and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return shared_path or tempfile.gettempdir()


def _application_folder(spark: SparkSession) -> str:
    shared_path = _shared_folder(spark)
    if shared_path not in _application_folders:
        _application_folders[shared_path] = Folder(spark, shared_path).create_temporary(
            "ledgermill"
        )
    return _application_folders[shared_path]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    return f"{_block_folder.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context when it exits, rather than when the application ends."""
    with Folder(spark, _application_folder(spark)).temporary("block") as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as each query ends, rather than at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, to truncate lineage and give Spark size statistics."""
    return materialize_at(rows, scratch_path(rows.sparkSession, label))


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` at a :func:`scratch_path`. Paths obtained before :func:`short_lived_scratch` outlive it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, label: str, measure: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute the aggregate ``measure`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, measure.alias("measure")), label
    )
    return materialized_df, observation.get["measure"]


def materialize_and_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    return materialize_and_measure(rows, label, count(lit(1)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors until the context exits. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, to avoid starting a Python worker."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty relation, which lets the optimizer eliminate the joins and unions that use it."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS value" for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false").toDF(*schema.names)
