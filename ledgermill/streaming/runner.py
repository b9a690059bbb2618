"""Helpers for streaming into the warehouse with exactly-once semantics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgermill.schemas import Feed, TableSpec
from ledgermill.sources.etl_log import RunLog
from ledgermill.sources.scratch import short_lived_scratch
from ledgermill.sources.warehouse import Change, Warehouse


def read_stream(
    spark: SparkSession,
    folder: str,
    table: TableSpec | Feed,
    max_bytes_per_batch: str | None = None,
) -> DataFrame:
    """Read the Parquet files under ``folder`` as a stream, using the schema of ``table``."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    stage_batch: Callable[[DataFrame, RunLog], Sequence[Change]],
    every: str | None = None,
    log: RunLog | None = None,
) -> StreamingQuery:
    """Start a query that publishes each batch's changes from ``stage_batch`` atomically with its batch id.

    Spark replays the last batch if it stopped before committing it to the checkpoint. The published batch id
    shows whether it has already been applied. The query triggers at the interval ``every``, such as
    ``"1 minute"``, or by default processes all available data and stops.

    Each batch is logged with the row count of its first change, either as its own run or as part of ``log``.
    """
    marker_key = f"stream:{name}"
    if warehouse.mark(marker_key) is None:
        # Batch ids are only meaningful within one checkpoint, so initialize both together.
        warehouse.publish(
            marks={
                marker_key: {
                    "checkpoint": f"_streams/{name}-{uuid.uuid4().hex}",
                    "batch": -1,
                }
            }
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        progress = warehouse.mark(marker_key)
        if batch_id > progress["batch"]:
            log_context = (
                nullcontext(log) if log else RunLog(warehouse, name, batch=batch_id)
            )
            with log_context as batch_log, short_lived_scratch(warehouse.spark):
                changes = stage_batch(batch, batch_log)
                warehouse.publish(
                    *changes, marks={marker_key: {**progress, "batch": batch_id}}
                )
                if changes:
                    batch_log.info(
                        "write", rows=changes[0].metrics["rows"], batch=batch_id
                    )

    writer = stream.writeStream.foreachBatch(apply_batch)
    writer = writer.option(
        "checkpointLocation",
        f"{warehouse.root}/{warehouse.mark(marker_key)['checkpoint']}",
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
