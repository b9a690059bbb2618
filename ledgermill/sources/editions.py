"""Publish a DataFrame to a stable location as plain Parquet, readable without a catalog."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

from ledgermill.sources.filesystem import Folder


def replace_folder_contents(df: DataFrame, location: str) -> None:
    """Replace the contents of the folder ``location`` with ``df``.

    The data is written to a sibling staging folder, then swapped in with two renames. On failure, the
    previous version is left in place or restored. Previous versions are archived as ``<name>-until-<time>``.
    """
    parent, _, name = location.rstrip("/").rpartition("/")
    folder = Folder(df.sparkSession, parent)
    now = time.time_ns()
    staging_name = f"_{name}-draft-{now}"
    archive_name = f"{name}-until-{now}"
    df.write.parquet(f"{folder.path}/{staging_name}")
    if folder.has(name):
        folder.rename(name, archive_name)
    try:
        folder.rename(staging_name, name)
    finally:
        if not folder.has(name) and folder.has(archive_name):
            folder.rename(archive_name, name)
