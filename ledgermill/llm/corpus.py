"""Reader for corpus tables, each stored as ``<name>.parquet`` in one folder.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``. ``labels`` has 0/1 ``quality`` and
``toxic`` labels for a subset of ``doc_id`` values. ``benchmark`` has the ``item_id`` and ``text`` of
test items, and ``pages`` has the ``page_id`` and ``url`` of crawled pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
