"""Initialize a warehouse and inspect its tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from ledgermill.errors import CheckFailed
from ledgermill.plans.writes import run_concurrently, stage_reload
from ledgermill.schemas import ALL_TABLES, CORE_TABLES, TableSpec
from ledgermill.sources.books import DataSource
from ledgermill.sources.etl_log import ERROR, append_messages
from ledgermill.sources.warehouse import Warehouse, stage_empty_table


def init_tables(
    warehouse: Warehouse, tables: Sequence[TableSpec] = ALL_TABLES, reset: bool = False
) -> None:
    """Create any missing tables as empty tables. Existing rows are preserved unless ``reset`` is set.

    A reset truncates every table in the warehouse and clears job and stream checkpoints.
    """
    if reset:
        warehouse.reset()
    warehouse.publish(
        *(stage_empty_table(spec) for spec in tables if not warehouse.has(spec))
    )


def adopt_tables(
    warehouse: Warehouse, source: DataSource, tables: Sequence[TableSpec] = CORE_TABLES
) -> None:
    """Atomically copy the ``tables`` that exist in ``source`` into the warehouse, unchanged.

    If any table violates its constraints, nothing is imported and the error is logged.
    """
    copy_jobs = (
        partial(stage_reload, warehouse, spec, source.read(spec), True)
        for spec in tables
        if source.has(spec)
    )
    try:
        warehouse.publish(*run_concurrently(warehouse, *copy_jobs))
    except CheckFailed as error:
        # Only failures are logged, since the log is itself one of the imported tables.
        append_messages(warehouse, [(ERROR, f"step=adopt error={error}")])
        raise


def describe_tables(
    source: DataSource, tables: Sequence[TableSpec] = CORE_TABLES
) -> DataFrame:
    """Return one row per table with its layer, column count, key columns and row count."""

    def describe_table(spec: TableSpec) -> DataFrame:
        df = source.read(spec)
        return df.agg(
            lit(spec.layer).alias("layer"),
            lit(spec.name).alias("table_name"),
            lit(len(df.columns)).alias("n_columns"),
            lit(",".join(spec.key)).alias("key_columns"),
            count(lit(1)).alias("n_rows"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, tables))


def register_views(
    source: DataSource, tables: Sequence[TableSpec] = ALL_TABLES
) -> None:
    """Register the current snapshot of each table as a temp view of the same name, for use in ``spark.sql``."""
    for spec in tables:
        if source.has(spec):
            source.read(spec).createOrReplaceTempView(f"`{spec.name}`")
