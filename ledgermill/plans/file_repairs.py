"""Correct file loads by releasing repaired rows from quarantine or rolling back a delivery.

Both jobs replay the affected keys and publish the tables and the quarantine atomically. They are
idempotent: either can be retried after a failure, and rerunning after a success changes nothing.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    split,
    struct,
)

from ledgermill.operators.merge import DELETED, UPDATED, latest_per_key
from ledgermill.operators.validation import filter_valid_rows
from ledgermill.plans.file_history import (
    get_active_files,
    find_free_id_offset,
    get_active_rows,
    stage_replay,
)
from ledgermill.plans.writes import run_concurrently, stage_delete
from ledgermill.schemas import (
    DELIVERED_ROWS,
    DETAIL_TABLES,
    LOADED_FILES,
    QUARANTINE,
    TableSpec,
)
from ledgermill.sources.csv_files import (
    SEPARATOR,
    check_fields,
    header_names,
    with_layout,
)
from ledgermill.sources.etl_log import RunLog
from ledgermill.sources.scratch import materialize, materialize_and_measure
from ledgermill.sources.warehouse import Change, Warehouse

REPAIRS_SCHEMA = (
    "repair_id bigint, file_path string, line_no bigint, header string, line string"
)
_ROW_KEY = ["source", "position"]


def release_quarantine(warehouse: Warehouse, repairs_df: DataFrame) -> DataFrame:
    """Load repaired file rows and remove them from the quarantine.

    A repair identifies a row by ``file_path`` and ``line_no``, and supplies the corrected ``line`` and the
    ``header`` to parse it with (null to use the file's header). The highest ``repair_id`` per row is used.
    A valid repair keeps the original row's position in the load order, so later rows still override it.

    Returns every previously quarantined row with its ``repair_id`` and a ``released`` flag. Unreleased rows
    have the ``reason`` and ``column_name`` of the repair's error, or of the original error if there is no repair.
    """
    with RunLog(warehouse, QUARANTINE.name, job="release") as log:
        quarantined_df = warehouse.read(QUARANTINE)
        files = materialize(get_active_files(warehouse), "files-in-effect")
        attempts = _get_latest_repairs(quarantined_df, repairs_df, files)
        attempts, table_names = materialize_and_measure(
            attempts, "repairs", collect_set("table_name")
        )
        tables = [spec for spec in DETAIL_TABLES if spec.name in table_names]
        repair_tasks = (
            partial(_stage_repaired_rows, warehouse, log, spec, attempts, files)
            for spec in tables
        )
        results = run_concurrently(warehouse, *repair_tasks)
        empty_df = quarantined_df.limit(0).selectExpr(
            *_ROW_KEY, "position AS repair_id", "reason", "column_name"
        )
        validated_df = reduce(
            DataFrame.union,
            (df.select(empty_df.columns) for df, _ in results),
            empty_df,
        )

        staged_delete = stage_delete(
            warehouse, QUARANTINE, filter_valid_rows(validated_df).select(*_ROW_KEY)
        )
        warehouse.publish(
            staged_delete, *chain.from_iterable(changes for _, changes in results)
        )
        log.info(
            "write",
            released=staged_delete.metrics[DELETED],
            held=warehouse.read(QUARANTINE).count(),
        )

    error_struct = struct("reason", "column_name")
    result_df = quarantined_df.join(
        validated_df.select(*_ROW_KEY, "repair_id", error_struct.alias("verdict")),
        _ROW_KEY,
        "left",
    )
    return result_df.withColumn("verdict", coalesce("verdict", error_struct)).select(
        col("source").alias("file_path"),
        col("position").alias("line_no"),
        "table_name",
        "repair_id",
        isnull("verdict.reason").alias("released"),
        "verdict.*",
    )


def _get_latest_repairs(
    quarantined_df: DataFrame, repairs_df: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the latest repair for each quarantined row, split into fields, with its header and file metadata."""
    repairs_df = repairs_df.selectExpr(
        "file_path AS source",
        "line_no AS position",
        "repair_id",
        "header AS names",
        "line",
    )
    latest_df = latest_per_key(repairs_df, _ROW_KEY, ["repair_id"]).join(
        quarantined_df, _ROW_KEY, "left_semi"
    )
    return latest_df.join(
        files.select("source", "table_name", "load_id", "folder_no", "header"), "source"
    ).withColumns(
        {
            "header": coalesce(header_names(col("names")), "header"),
            "fields": split("line", SEPARATOR),
            "seq": monotonically_increasing_id() + 1,
        }
    )


def _stage_repaired_rows(
    warehouse: Warehouse,
    log: RunLog,
    spec: TableSpec,
    attempts: DataFrame,
    files: DataFrame,
) -> tuple[DataFrame, list[Change]]:
    """Validate one table's repairs and return them with the staged changes that load the valid ones."""
    table_repairs_df = with_layout(attempts.where(col("table_name") == spec.name), spec)
    validated_df = check_fields(
        table_repairs_df, spec, ["repair_id", "load_id", "folder_no", "seq"]
    )
    stats_expr = struct(
        count_if(isnull("reason")), F.max(spec.serial or lit(0)), F.max("seq")
    )
    validated_df, (n_valid, max_id, n_ids) = materialize_and_measure(
        validated_df, "checked-repairs", stats_expr
    )
    if not n_valid:
        return validated_df, []
    valid_df = filter_valid_rows(validated_df).withColumn("run_id", lit(log.run_id))
    if spec.serial:
        new_id = col("seq") + find_free_id_offset(
            warehouse, spec, validated_df, max_id, n_ids
        )
        valid_df = valid_df.withColumn(spec.serial, coalesce(spec.serial, new_id))
    staged_rows = warehouse.stage(DELIVERED_ROWS[spec], valid_df, rebalance=False)
    return validated_df, [
        staged_rows,
        *stage_replay(warehouse, spec, log.run_id, valid_df, files),
    ]


def back_out_delivery(warehouse: Warehouse, delivery: str) -> None:
    """Roll back the files under ``delivery`` from the detail tables and the quarantine.

    ``delivery`` is a subfolder or file path, as in the ``source`` column of ``loaded_files``. Rows that came
    only from it are deleted, values it overwrote are restored, and values from later files are preserved,
    column by column. Other postings keep their ids. Rows since modified by another kind of job are left
    unchanged. The files are not reloaded unless their content changes.
    """
    with RunLog(warehouse, LOADED_FILES.name, back_out=delivery) as log:
        files = materialize(get_active_files(warehouse), "files-in-effect")
        withdrawn_df = files.where(
            concat("source", lit("/")).startswith(f"{delivery.rstrip('/')}/")
        )
        status_values = {
            "run_id": log.run_id,
            "loaded": False,
            "applied": False,
            "withdrawn": True,
        }
        tombstones_df = withdrawn_df.withColumns(
            {name: lit(value) for name, value in status_values.items()}
        )
        staged_tombstones = warehouse.stage(
            LOADED_FILES, tombstones_df, tables=collect_set("table_name")
        )
        if not staged_tombstones.metrics["rows"]:
            log.warning("check", files=0)
            return

        def stage_rollback(spec: TableSpec) -> tuple[Change, Change]:
            empty_df = get_active_rows(warehouse, spec, files).limit(0)
            return stage_replay(
                warehouse,
                spec,
                log.run_id,
                empty_df,
                files,
                withdrawn_df.select("source"),
            )

        tables = [
            spec
            for spec in DETAIL_TABLES
            if spec.name in staged_tombstones.metrics["tables"]
        ]
        delete_task = partial(
            stage_delete, warehouse, QUARANTINE, withdrawn_df.select("source")
        )
        staged_delete, *staged_rollbacks = run_concurrently(
            warehouse, delete_task, *(partial(stage_rollback, spec) for spec in tables)
        )
        warehouse.publish(
            staged_tombstones, staged_delete, *chain.from_iterable(staged_rollbacks)
        )
        log.info(
            "write",
            files=staged_tombstones.metrics["rows"],
            taken_off_quarantine=staged_delete.metrics[DELETED],
        )
        for change, _ in staged_rollbacks:
            log.info(
                "write",
                of=change.spec.name,
                removed=change.metrics[DELETED],
                restored=change.metrics[UPDATED],
            )
