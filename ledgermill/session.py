"""SparkSession factory with default settings tuned for ledgermill jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Splitting a join partition skewed by a high-volume account is always worth the extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Java's case mappings are sufficient for file and column names, and ICU's take seconds to load per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A load or micro-batch generates more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With artifact isolation, every class referenced by generated code is first looked up over the network.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column slows down query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# In local mode, listing a few years of daily partitions on the driver is faster than running one task per partition.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. ``master`` defaults to the value passed to spark-submit."""
    defaults = (
        SETTINGS | LOCAL_SETTINGS if master and master.startswith("local") else SETTINGS
    )
    builder = SparkSession.builder.appName("ledgermill").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
