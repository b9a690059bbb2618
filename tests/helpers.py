"""Helpers for building small test inputs and reading results."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermill import Warehouse
from ledgermill.schemas import ETL_LOG
from ledgermill.sources.scratch import literal_rows


def jan(day: int) -> date:
    """Return the given day of January 2018. Out-of-range days roll over: 0 is December 31 and 32 is February 1."""
    return date(2018, 1, 1) + timedelta(days=day - 1)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a DDL string, a table spec or a feed."""
    return literal_rows(
        spark,
        rows,
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.schema,
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_table(path: Path, table, rows) -> None:
    records = [
        row if isinstance(row, dict) else dict(zip(table.schema.names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_extract(folder: Path, tables: dict) -> str:
    for table, rows in tables.items():
        write_table(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_log_messages(warehouse: Warehouse, severity: str | None = None) -> str:
    """Return the ETL log messages in write order, one per line, optionally filtered by severity."""
    entries = collect_sorted_rows(warehouse.read(ETL_LOG), "id", "severity", "message")
    return "\n".join(
        message for _, level, message in entries if severity in (None, level)
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def traffic(spark):
    """Measure shuffle rows, shuffle bytes and output rows for jobs run in the block. Metrics are set on exit."""
    sc = spark.sparkContext

    def probe_next_stage_id() -> int:
        job_group = uuid.uuid4().hex
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(0, 1, numPartitions=1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    metrics = SimpleNamespace()
    first_id = probe_next_stage_id()
    yield metrics
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(i)
        for i in range(first_id, probe_next_stage_id())
    ]
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.written_rows = sum(stage.outputRecords() for stage in stages)


class SimulatedCrash(RuntimeError):
    pass


class CrashingWarehouse(Warehouse):
    """A warehouse on the same root that simulates a crash just before or after the ``nth`` publish to ``table``."""

    def __init__(self, warehouse: Warehouse, table, nth: int = 1, after: bool = False):
        super().__init__(warehouse.spark, warehouse.root)
        self._table = table
        self._remaining = nth
        self._after = after

    def publish(self, *changes, marks=None):
        affects_table = any(change.spec == self._table for change in changes)
        self._remaining -= affects_table
        should_crash = affects_table and self._remaining == 0
        if self._after or not should_crash:
            super().publish(*changes, marks=marks)
        if should_crash:
            raise SimulatedCrash("power cut")
