"""Queryable ETL log that records the steps of every job.

Each step is persisted before the next one begins, so a killed run still shows its progress. To avoid
a Spark job or a warehouse commit per step, the log has one *open* folder that is published once, and
each step appends a small, sequentially numbered Parquet file to it.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from types import TracebackType

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    struct,
    trim,
    upper,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ledgermill.operators.validation import apply_defaults
from ledgermill.schemas import ETL_LOG
from ledgermill.sources.filesystem import Folder
from ledgermill.sources.warehouse import UNPARTITIONED, Change, Warehouse

INFO, WARNING, ERROR = "INFO", "WARNING", "ERROR"

_OPEN_FOLDER = "open_log_folder"
_log_id_lock = threading.RLock()


def is_error(severity: Column) -> Column:
    """Match the ERROR severity, allowing for the mixed case and space padding used by legacy writers."""
    return upper(trim(severity)) == ERROR


def append_etl_log(warehouse: Warehouse, events: DataFrame) -> None:
    """Append rows of ``severity`` and ``message``, assigning ids above the current maximum.

    ``log_time`` defaults to the current time. Events with a ``position`` (0, 1, 2, ...) get consecutive
    ids in that order. Otherwise ids are assigned per partition, which leaves gaps but avoids a shuffle.
    """
    position = (
        col("position")
        if "position" in events.columns
        else monotonically_increasing_id()
    )
    with _log_id_lock:
        numbered_df = events.withColumn(
            "id", position + (_get_log_state(warehouse)[2] + 1)
        )
        warehouse.publish(
            warehouse.stage(
                ETL_LOG, apply_defaults(numbered_df, ETL_LOG), rebalance=False
            )
        )


def append_messages(warehouse: Warehouse, messages: Sequence[tuple[str, str]]) -> None:
    """Append a small batch of (severity, message) pairs with consecutive ids. They are visible immediately."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    with _log_id_lock:
        while messages:
            folder, n_files, last_id = _get_log_state(warehouse)
            rows = [
                dict(zip(ETL_LOG.columns, (n, now, *pair)))
                for n, pair in enumerate(messages, last_id + 1)
            ]
            buffer = pa.BufferOutputStream()
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(ETL_LOG.schema)), buffer
            )
            try:
                return folder.create(
                    _file_name(n_files + 1), buffer.getvalue().to_pybytes()
                )
            except FileExistsError:
                if not folder.has(_file_name(n_files + 1)):
                    raise


def close_log_folder(warehouse: Warehouse) -> None:
    """Close the open log folder so that its files can be compacted. The next message opens a new one."""
    with _log_id_lock:
        change = Change(ETL_LOG, (), metrics={"last_id": _get_log_state(warehouse)[2]})
        warehouse.publish(change, marks={_OPEN_FOLDER: None})


def _get_log_state(warehouse: Warehouse) -> tuple[Folder, int, int]:
    """Return the open folder (creating it if needed), its file count and the highest log id."""
    name = warehouse.mark(_OPEN_FOLDER)
    location = warehouse.location(ETL_LOG)
    if f"{location}/{name}" not in warehouse.folders(ETL_LOG):
        name = f"write={uuid.uuid4()}"
        Folder(warehouse.spark, f"{location}/{name}").make()
        change = Change(
            ETL_LOG, (), {UNPARTITIONED: name}, {"last_id": warehouse.last_id(ETL_LOG)}
        )
        warehouse.publish(change, marks={_OPEN_FOLDER: name})
    folder = Folder(warehouse.spark, f"{location}/{name}")
    ids = [warehouse.last_id(ETL_LOG, linked_too=False)]
    n_files = folder.last_number(_file_name)
    if n_files:
        ids += (
            pq.ParquetFile(pa.BufferReader(folder.read(_file_name(n_files))))
            .read(["id"])[0]
            .to_pylist()
        )
    return folder, n_files, max(ids)


def _file_name(number: int) -> str:
    return f"{number:010d}.parquet"


class RunLog:
    """Logs one job run over a set of tables, in the form ``run=17 table=ft_posting_f step=read rows=840``.

    As a context manager, it logs the start on entry and the completion or failure on exit.
    Every step is persisted immediately. Steps that don't specify a table default to the first one.
    """

    def __init__(self, warehouse: Warehouse, *tables: str, **facts: object):
        self.run_id = time.time_ns() // 1000
        self._warehouse = warehouse
        self._tables = tables
        self._facts = facts

    def __enter__(self) -> RunLog:
        self.add(
            INFO, "start", ({"table": table, **self._facts} for table in self._tables)
        )
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is None:
            self.add(INFO, "done", ({"table": table} for table in self._tables))
        else:
            self.add(
                ERROR,
                "failed",
                (
                    {"table": name, "error": f"{kind.__name__}: {error}"}
                    for name in self._tables
                ),
            )

    def info(self, step: str, table: str | None = None, **facts: object) -> None:
        self.add(INFO, step, [{"table": table or self._tables[0], **facts}])

    def warning(self, step: str, table: str | None = None, **facts: object) -> None:
        self.add(WARNING, step, [{"table": table or self._tables[0], **facts}])

    def add(
        self, severity: str, step: str, events: Iterable[Mapping[str, object]]
    ) -> None:
        """Log one message of key-value pairs per mapping in ``events``. The ``table`` key is optional."""
        messages = []
        for event in events:
            pairs = {"run": self.run_id, "table": None, "step": step, **event}.items()
            messages.append(
                (
                    severity,
                    " ".join(
                        f"{name}={value}" for name, value in pairs if value is not None
                    ),
                )
            )
        append_messages(self._warehouse, messages)

    def warn_of(self, **counts: int) -> None:
        """Log a warning for each nonzero value in ``counts``."""
        for name, count in counts.items():
            if count:
                self.warning("check", **{name: count})

    def event(
        self, severity: str, step: str, table: Column | None = None, **facts: Column
    ) -> Column:
        """Build a (severity, message) struct from a row's columns, for :meth:`log_each`. ``table`` is optional."""
        pairs = {"run": lit(self.run_id), "table": table, "step": lit(step), **facts}
        fields = {name: value for name, value in pairs.items() if value is not None}
        message = format_string(
            " ".join(f"{name}=%s" for name in fields), *fields.values()
        )
        return struct(lit(severity).alias("severity"), message.alias("message"))

    def log_each(self, events: DataFrame) -> None:
        """Append a DataFrame of ``severity`` and ``message`` to the log, such as one message per file."""
        append_etl_log(self._warehouse, events)
