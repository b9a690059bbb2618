"""Table write operations: append, upsert, period overwrite, full reload and quarantine."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import replace
from datetime import date
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ledgermill.errors import CheckFailed, ConstraintViolated
from ledgermill.operators.merge import (
    DELETED,
    INSERTED,
    STORED,
    UNCHANGED,
    UPDATED,
    compute_changed_rows,
)
from ledgermill.operators.validation import (
    OMITTED,
    filter_invalid_rows,
    filter_valid_rows,
    row_counts,
)
from ledgermill.periods import Period
from ledgermill.schemas import ARRIVAL_FIELDS, QUARANTINE, TableSpec
from ledgermill.sources.etl_log import RunLog
from ledgermill.sources.scratch import materialize_and_measure
from ledgermill.sources.warehouse import (
    ALL_ROWS,
    FILE,
    Change,
    Warehouse,
    lacks_required_value,
    on_days,
)

Result = TypeVar("Result")
_MAX_CONCURRENT_JOBS = 12


def run_concurrently(
    warehouse: Warehouse, *actions: Callable[[], Result]
) -> list[Result]:
    """Submit independent Spark jobs concurrently, so that small jobs don't wait for large ones."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        thread_targets = (
            inheritable_thread_target(warehouse.spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def collect_distinct_days(rows: DataFrame, day_column: str) -> list[date]:
    """Return the sorted distinct days in ``rows``, which identify the partitions to read or overwrite."""
    return sorted(rows.agg(collect_set(day_column)).first()[0])


def batch_stats(spec: TableSpec) -> Column:
    """Build an aggregate over validated rows: the count of valid keyed rows (``n_rows``) and the ``days`` in their keys."""
    is_valid_with_key = isnull("reason") & isnotnull(spec.key[0])
    day = (
        col(spec.day_column) if spec.day_column in spec.key else lit(None).cast("date")
    )
    days = collect_set(when(is_valid_with_key, day)).cast("array<string>")
    return struct(count_if(is_valid_with_key).alias("n_rows"), days.alias("days"))


def read_candidate_matches(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, stats: Row | None = None
) -> DataFrame:
    """Read the stored rows that could match a key in ``rows``, each with its file. Other day partitions are pruned.

    Pass ``stats`` from :func:`batch_stats` to avoid scanning ``rows`` for their days.
    """
    if spec.day_column not in spec.key:
        return warehouse.read(spec, with_file=True)
    days = (
        set(map(date.fromisoformat, stats.days))
        if stats
        else collect_distinct_days(rows, spec.day_column)
    )
    return warehouse.read(spec, days, with_file=True)


def upsert_stats(spec: TableSpec) -> Column:
    """Build an aggregate over ``compute_changed_rows`` output with the statistics :func:`stage_changed_rows` needs."""
    action = col("action")
    is_duplicate = col("n_delivered") > 1
    duplicate_info = when(
        is_duplicate, struct("n_delivered", concat_ws(",", *spec.key).alias("key"))
    )
    day_column = spec.versioning.start if spec.versioning else spec.day_column
    days = array()
    if day_column:
        # An update can move a row to another day, so its original day is affected too.
        old_day_column = (
            day_column if day_column in spec.key else f"{STORED}.{day_column}"
        )
        days = array_union(
            *(
                collect_set(when(action != UNCHANGED, col(name)))
                for name in (day_column, old_day_column)
            )
        )
    return struct(
        *(
            count_if(action == name).alias(name)
            for name in (INSERTED, UPDATED, UNCHANGED, DELETED)
        ),
        count_if(is_duplicate).alias("repeated_keys"),
        F.max(duplicate_info)["key"].alias("most_repeated"),
        collect_set(when(action.isin(UPDATED, DELETED), col(STORED)[FILE])).alias(
            "files"
        ),
        days.cast("array<string>").alias("days"),
    )


def stage_changed_rows(
    warehouse: Warehouse,
    spec: TableSpec,
    changed_rows: DataFrame,
    stats: Row,
    read_version: int,
) -> Change:
    """Stage the output of ``compute_changed_rows``. Only files with updated or deleted rows are rewritten.

    The metrics hold the key count per action, the number of duplicate keys in the batch (``repeated_keys``),
    the most frequent duplicate key (``most_repeated``) and the number of rows written (``rows``).
    """
    metrics, action = stats.asDict(), col("action")
    files = metrics.pop("files")
    days = sorted(map(date.fromisoformat, metrics.pop("days")))
    if not files and not metrics[INSERTED]:
        return Change(spec, (), metrics=metrics | {"rows": 0}, read_at=read_version)
    unchanged_rows = warehouse.read_files(spec, files).join(
        changed_rows.where(action != UNCHANGED), list(spec.key), "left_anti"
    )
    rows = (
        changed_rows.where(action.isin(INSERTED, UPDATED))
        .select(*spec.columns)
        .unionByName(unchanged_rows)
    )
    staged = warehouse.stage(
        spec, rows, read_at=read_version, rebalance=bool(spec.day_column)
    )
    changed_days = days[:1] if spec.versioning else days
    return replace(
        staged, drops=files, changed_days=changed_days, metrics=metrics | staged.metrics
    )


def stage_upsert_with_changes(
    warehouse: Warehouse, spec: TableSpec, batch: DataFrame
) -> tuple[Change, DataFrame]:
    """Stage an upsert like :func:`stage_upsert`, and also return the per-key changes from ``compute_changed_rows``."""
    read_version = warehouse.version()
    changed_rows = compute_changed_rows(
        read_candidate_matches(warehouse, spec, batch), batch, spec
    )
    changed_rows, stats = materialize_and_measure(
        changed_rows, "changed-rows", upsert_stats(spec)
    )
    return (
        stage_changed_rows(warehouse, spec, changed_rows, stats, read_version),
        changed_rows,
    )


def stage_upsert(warehouse: Warehouse, spec: TableSpec, batch: DataFrame) -> Change:
    """Stage an upsert of ``batch`` into a table, applying rows in ``seq`` order."""
    return stage_upsert_with_changes(warehouse, spec, batch)[0]


def stage_delete(warehouse: Warehouse, spec: TableSpec, matching: DataFrame) -> Change:
    """Stage a delete of the rows that match ``matching`` on all its columns. Only affected files are rewritten."""
    read_version = warehouse.version()
    matched_rows = warehouse.read(spec, with_file=True).join(
        matching, matching.columns, "left_semi"
    )
    files, n_deleted = matched_rows.agg(collect_set(FILE), count(FILE)).first()
    if not files:
        return Change(spec, (), metrics={DELETED: 0})
    remaining_rows = warehouse.read_files(spec, files).join(
        matching, matching.columns, "left_anti"
    )
    staged = warehouse.stage(spec, remaining_rows, read_at=read_version)
    return replace(staged, drops=files, metrics={**staged.metrics, DELETED: n_deleted})


def stage_quarantine(
    warehouse: Warehouse, checked: DataFrame, spec: TableSpec | None = None
) -> Change:
    """Stage the invalid rows of a batch for ``spec`` in the quarantine table, skipping those already quarantined."""
    invalid_rows = filter_invalid_rows(
        checked.withColumn("table_name", lit(spec.name)) if spec else checked
    )
    return warehouse.stage(
        QUARANTINE,
        invalid_rows.join(
            warehouse.read(QUARANTINE), list(QUARANTINE.key), "left_anti"
        ),
    )


def materialize_checks(
    checked: DataFrame, spec: TableSpec
) -> tuple[DataFrame, int, int]:
    """Materialize a validated batch so its checks run once. Return the rows, total count and invalid count."""
    needed_columns = {
        *spec.columns,
        OMITTED,
        *QUARANTINE.columns,
        *(field.name for field in ARRIVAL_FIELDS),
    }
    checked = checked.select(
        *(name for name in checked.columns if name in needed_columns)
    )
    checked, (n_rows, n_invalid) = materialize_and_measure(
        checked, "checked-rows", row_counts()
    )
    return checked, n_rows, n_invalid


def quarantine_invalid_rows(
    warehouse: Warehouse, log: RunLog, checked: DataFrame, spec: TableSpec
) -> tuple[DataFrame, Change]:
    """Run a batch's checks. Return its valid rows and a staged change that quarantines the invalid ones."""
    checked, n_rows, n_invalid = materialize_checks(checked, spec)
    log.info("read", rows=n_rows, rejected=n_invalid)
    log.warn_of(rejected=n_invalid)
    return filter_valid_rows(checked), (
        stage_quarantine(warehouse, checked, spec)
        if n_invalid
        else Change(QUARANTINE, ())
    )


def enforce_constraints(
    spec: TableSpec, rows: DataFrame, existing_rows: DataFrame | None = None
) -> None:
    """Raise ``ConstraintViolated`` if ``rows`` has a missing required value, a duplicate key or a key in ``existing_rows``."""
    key_columns = list(spec.key)
    keys = rows.select(*key_columns, lacks_required_value(spec).alias("_lacking"))
    if existing_rows is not None:
        conflicting_keys = existing_rows.join(
            keys.select(*key_columns).distinct(), key_columns, "left_semi"
        ).select(*key_columns)
        keys = keys.unionByName(conflicting_keys, allowMissingColumns=True)
    key_counts = keys.groupBy(*key_columns).agg(
        count(lit(1)).alias("n_rows"), count_if("_lacking").alias("n_lacking")
    )
    is_duplicate = expr(
        " AND ".join(["n_rows > 1", *(f"{name} IS NOT NULL" for name in key_columns)])
    )
    n_null_rows, n_duplicate_keys = key_counts.agg(
        F.sum("n_lacking"), count_if(is_duplicate)
    ).first()
    if n_null_rows or n_duplicate_keys:
        raise ConstraintViolated(spec.name, n_null_rows, n_duplicate_keys)


def stage_reload(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, allow_empty: bool
) -> Change:
    """Stage a full table overwrite. An empty batch is usually a mistake, so it fails unless ``allow_empty`` is set."""
    enforce_constraints(spec, rows)
    change = warehouse.stage(spec, rows, ALL_ROWS)
    if not change.metrics["rows"] and not allow_empty:
        raise CheckFailed(f"the delivery has no good rows and would empty {spec.name}")
    return change


def append_rows(warehouse: Warehouse, spec: TableSpec, rows: DataFrame) -> None:
    """Append typed ``rows`` that already have keys, enforcing the table's constraints."""
    with RunLog(warehouse, spec.name, job="append") as log:
        read_version = warehouse.version()
        enforce_constraints(spec, rows, read_candidate_matches(warehouse, spec, rows))
        _publish(warehouse, log, warehouse.stage(spec, rows, read_at=read_version))


def replace_period(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, period: Period
) -> None:
    """Overwrite the table's data for ``period`` with ``rows``, enforcing the table's constraints.

    Days with no input rows are emptied. Rows outside the period are ignored, but rows with a null date are not.
    """
    with RunLog(warehouse, spec.name, job="replace", period=period) as log:
        in_period = on_days(col(spec.day_column), period)
        rows = rows.where(in_period | isnull(spec.day_column))
        enforce_constraints(
            spec,
            rows,
            (
                None
                if spec.day_column in spec.key
                else warehouse.read(spec).where(~in_period)
            ),
        )
        _publish(warehouse, log, warehouse.stage(spec, rows, period))


def truncate_reload(warehouse: Warehouse, spec: TableSpec, rows: DataFrame) -> None:
    """Overwrite the whole table with ``rows``, enforcing its constraints. ``rows`` may be read from the same table."""
    with RunLog(warehouse, spec.name, job="reload") as log:
        _publish(warehouse, log, stage_reload(warehouse, spec, rows, allow_empty=True))


def _publish(warehouse: Warehouse, log: RunLog, change: Change) -> None:
    warehouse.publish(change)
    log.info("write", rows=change.metrics["rows"])
