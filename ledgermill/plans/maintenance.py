"""Warehouse maintenance: compact small files and list unreferenced data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, count_distinct, pmod, xxhash64

from ledgermill.schemas import ALL_TABLES, ETL_LOG, TableSpec
from ledgermill.sources.etl_log import RunLog, close_log_folder
from ledgermill.sources.filesystem import Folder
from ledgermill.sources.scratch import literal_rows
from ledgermill.sources.warehouse import ALL_ROWS, FILE, Warehouse

ROWS_PER_FILE = 4_000_000


def file_counts(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return ``n_files`` and ``n_rows`` for a table, per day if it is partitioned."""
    by_partition = warehouse.read(spec, with_file=True).groupBy(
        *filter(None, [spec.day_column])
    )
    return by_partition.agg(
        count_distinct(FILE).alias("n_files"), count(FILE).alias("n_rows")
    )


def compact_table(
    warehouse: Warehouse, spec: TableSpec, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the small files left by appends and streams into files of about ``rows_per_file`` rows.

    The table's logical contents are unchanged, though streaming increments are permanently aggregated.
    Only partitions with more files than needed are rewritten, so a second run is a no-op. The old
    files stay in use until the new ones are complete.
    """
    with RunLog(warehouse, spec.name, job="compact") as log:
        if spec == ETL_LOG:
            close_log_folder(warehouse)
        read_version = warehouse.version()
        spark = warehouse.spark
        counts_df = file_counts(warehouse, spec).withColumn(
            "n_needed", ceil(col("n_rows") / rows_per_file)
        )
        partition_stats = counts_df.collect()
        to_compact = [
            partition
            for partition in partition_stats
            if partition.n_files > partition.n_needed
        ]
        n_files_before = sum(partition.n_files for partition in partition_stats)
        if not to_compact:
            log.info("write", files_before=n_files_before, files_after=n_files_before)
            return

        n_target_files = sum(partition.n_needed for partition in to_compact)
        if spec.day_column:
            overwrite_scope = [partition[spec.day_column] for partition in to_compact]
            df = warehouse.read(spec, overwrite_scope).join(
                literal_rows(spark, to_compact, counts_df.schema), spec.day_column
            )
            n_partitions = min(
                n_target_files,
                max(
                    spark.sparkContext.defaultParallelism,
                    n_target_files - len(to_compact),
                ),
            )
            df = df.repartition(
                n_partitions, spec.day_column, pmod(xxhash64(*spec.key), "n_needed")
            )
        else:
            overwrite_scope, df = ALL_ROWS, warehouse.read(spec).repartition(
                n_target_files
            )
        staged_table = warehouse.stage(
            spec, df, overwrite_scope, read_at=read_version, rebalance=False
        )
        warehouse.publish(replace(staged_table, changed_days=()))
        n_files_after = (
            n_files_before
            - sum(partition.n_files for partition in to_compact)
            + len(warehouse.read_staged(staged_table).inputFiles())
        )
        log.info("write", files_before=n_files_before, files_after=n_files_after)


def unused_folders(
    warehouse: Warehouse, tables: Sequence[TableSpec] = ALL_TABLES
) -> list[str]:
    """List the folders and individual files whose rows have been replaced or were never published.

    No job deletes stored data, since a reader may still be using it. Pass this list to your
    retention process while no job is running.
    """
    unused_paths = []
    for spec in tables:
        unused_paths += warehouse.dropped_files(spec)
        active_dirs, location = set(warehouse.folders(spec)), warehouse.location(spec)
        active_parent_dirs = {folder.rpartition("/")[0] for folder in active_dirs}
        for write_dir in (
            f"{location}/{name}" for name in Folder(warehouse.spark, location).names()
        ):
            if write_dir in active_parent_dirs:
                partition_dirs = (
                    f"{write_dir}/{name}"
                    for name in Folder(warehouse.spark, write_dir).names()
                    if "=" in name
                )
                unused_paths += [
                    path for path in partition_dirs if path not in active_dirs
                ]
            elif write_dir not in active_dirs:
                unused_paths.append(write_dir)
    return sorted(unused_paths)
