"""Streaming ingestion of CSV files from a watched folder."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql.streaming import StreamingQuery

from ledgermill.plans.csv_load import QUARANTINE_ROWS, load_csv_folder
from ledgermill.schemas import DETAIL_TABLES, TableSpec
from ledgermill.sources.csv_files import file_name_glob, match_table_name
from ledgermill.sources.filesystem import Folder, ListedFile
from ledgermill.sources.warehouse import Change, Warehouse
from ledgermill.streaming.runner import start_stream

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_csv_folder(
    warehouse: Warehouse,
    folder: str,
    tables: Sequence[TableSpec] = DETAIL_TABLES,
    every: str | None = None,
    max_file_age: timedelta = timedelta(days=30),
) -> StreamingQuery:
    """Load files for ``tables`` as they land in ``folder``, quarantining invalid rows. Files must arrive complete.

    The stream only detects new files. Each batch then runs the batch loader on the folder, which
    opens just the new and modified files, and publishes their rows together with their load records.

    Spark tracks only files whose modification times are within ``max_file_age`` of the newest. An older
    file does not trigger a batch, and neither does one in a subfolder whose name starts with ``_`` or a dot.
    Such files are still loaded, either with the next batch or when the stream starts.
    """
    spark = warehouse.spark
    max_age_ms = f"{max_file_age // timedelta(milliseconds=1)}ms"
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": file_name_glob(tables),
        "maxFileAge": max_age_ms,
    }
    listing = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .options(**options)
        .load(folder)
    )

    def load_new_files(*_: object) -> list[Change]:
        load_csv_folder(
            warehouse, folder, tables, on_error=QUARANTINE_ROWS, warn_of_others=False
        )
        return []

    if _may_skip_files(
        (
            file
            for file in Folder(spark, folder).files()
            if match_table_name(file, tables)
        ),
        max_file_age,
    ):
        load_new_files()
    name = "-".join(["csv_folder", *(spec.name for spec in tables)])
    return start_stream(warehouse, name, listing.select("path"), load_new_files, every)


def _may_skip_files(files: Iterable[ListedFile], max_file_age: timedelta) -> bool:
    """Return whether Spark may skip any of ``files`` because it is hidden, too old or empty."""
    oldest = newest = datetime.now(timezone.utc)
    for file in files:
        oldest = min(oldest, file.modified_at)
        newest = max(newest, file.modified_at)
        if (
            newest - oldest >= max_file_age
            or not file.n_bytes
            or re.search("(^|/)[_.]", file.file_path)
        ):
            return True
    return False
