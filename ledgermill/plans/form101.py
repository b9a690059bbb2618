"""Build, load, publish and export Form 101."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from ledgermill.errors import CheckFailed
from ledgermill.functions import date_literal
from ledgermill.operators.form101 import balance_days, validate_report, f101_report
from ledgermill.operators.merge import latest_per_key
from ledgermill.operators.validation import (
    filter_invalid_rows,
    check_text_length,
    filter_valid_rows,
    validate,
)
from ledgermill.periods import Period
from ledgermill.plans.marts import build_daily_marts, resume_daily_marts
from ledgermill.plans.writes import (
    quarantine_invalid_rows,
    run_concurrently,
    stage_reload,
    stage_upsert,
)
from ledgermill.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    CHART,
    F101,
    F101_REJECTED_ROWS,
    F101_VIEW,
    TURNOVER_MART,
    TableSpec,
)
from ledgermill.sources.csv_files import CsvFolder, csv_scan, write_csv
from ledgermill.sources.editions import replace_folder_contents
from ledgermill.sources.etl_log import RunLog
from ledgermill.sources.scratch import materialize
from ledgermill.sources.warehouse import ALL_ROWS, Change, Warehouse

REPLACE, UPSERT = "replace", "upsert"


def matches_any_period(periods: Sequence[Period]) -> Column:
    """Return a predicate for report rows whose date range exactly matches one of ``periods``."""
    bounds = [
        array(date_literal(period.start), date_literal(period.end))
        for period in periods
    ]
    return array("from_date", "to_date").isin(bounds)


def build_f101(
    warehouse: Warehouse,
    periods: Period | Sequence[Period],
    rebuild_marts: bool = True,
    allow_empty: bool = False,
) -> None:
    """Compute the report for ``periods`` from the daily marts and overwrite those periods in the report table.

    The marts are rebuilt first. With ``rebuild_marts=False``, only missing or stale days are
    rebuilt. Rows that do not fit the report table's schema go to ``f101_rejects``.
    """
    periods = [periods] if isinstance(periods, Period) else list(periods)
    date_range = Period.covering(periods)
    with RunLog(warehouse, F101.name, periods=",".join(map(str, periods))) as log:
        (build_daily_marts if rebuild_marts else resume_daily_marts)(
            warehouse, date_range, allow_empty
        )
        balances_df = warehouse.read(BALANCE_MART, balance_days(periods))
        turnover_df = warehouse.read(TURNOVER_MART, date_range)
        report_df = f101_report(
            balances_df,
            turnover_df,
            warehouse.read(ACCOUNTS),
            warehouse.read(CHART),
            periods,
        )
        validated_df = materialize(validate_report(report_df), "f101")

        def stage_period_overwrite(spec: TableSpec, df: DataFrame) -> Change:
            merged_df = (
                warehouse.read(spec)
                .where(~matches_any_period(periods))
                .unionByName(df.select(*spec.columns))
            )
            return warehouse.stage(
                spec, merged_df, ALL_ROWS, new=count_if(matches_any_period(periods))
            )

        staged_report, staged_rejects = run_concurrently(
            warehouse,
            lambda: stage_period_overwrite(
                F101, check_text_length(filter_valid_rows(validated_df), F101)
            ),
            lambda: stage_period_overwrite(
                F101_REJECTED_ROWS, filter_invalid_rows(validated_df)
            ),
        )
        warehouse.publish(staged_report, staged_rejects)
        log.warn_of(rejected=staged_rejects.metrics["new"])
        log.info("write", rows=staged_report.metrics["new"])


def load_f101(
    warehouse: Warehouse,
    source: DataFrame | str,
    mode: Literal["replace", "upsert"] = REPLACE,
    any_name: bool = False,
    allow_empty: bool = False,
) -> None:
    """Load externally computed report rows and refresh the materialized view.

    ``source`` is a DataFrame or a path containing files named ``dm_f101_round_f.csv``; ``any_name`` reads
    all CSV files at the path, such as an export. ``replace`` overwrites the table with the last valid
    row per key, and requires ``allow_empty`` if there are none. ``upsert`` merges the valid rows,
    preserving stored measures that a file omits. Invalid rows are quarantined.
    """
    if mode not in (REPLACE, UPSERT):
        raise ValueError(f"mode must be {REPLACE!r} or {UPSERT!r}, not {mode!r}")
    with RunLog(warehouse, F101.name, mode=mode) as log:
        valid_df, staged_rejects = quarantine_invalid_rows(
            warehouse, log, _read_report_rows(warehouse, source, any_name), F101
        )
        if mode == REPLACE:
            latest_df = latest_per_key(
                valid_df.select(*F101.columns, "seq"), F101.key, ["seq"]
            )
            staged_report = stage_reload(warehouse, F101, latest_df, allow_empty)
        else:
            staged_report = stage_upsert(warehouse, F101, valid_df)
        staged_view = warehouse.stage(
            F101_VIEW, warehouse.read_after(staged_report), ALL_ROWS
        )
        warehouse.publish(staged_report, staged_view, staged_rejects)
        log.info("write", rows=staged_report.metrics["rows"])
        _register_view(warehouse, log)


def _read_report_rows(
    warehouse: Warehouse, source: DataFrame | str, any_name: bool
) -> DataFrame:
    if not isinstance(source, DataFrame):
        read_options = {"as_table": F101} if any_name else {"tables": [F101]}
        return CsvFolder.read(warehouse.spark, source, **read_options).table_rows(F101)
    unknown_cols = sorted(
        {name.strip(" ").lower() for name in source.columns} - set(F101.columns)
    )
    if unknown_cols:
        raise CheckFailed(f"{F101.name} has no column {', '.join(unknown_cols)}")
    numbered_df = source.select(
        "*",
        monotonically_increasing_id().alias("seq"),
        to_json(struct("*")).alias("line"),
    )
    validated_df = validate(materialize(numbered_df, "f101-source"), F101)
    return validated_df.withColumns(
        {"source": lit("DataFrame"), "position": col("seq")}
    )


def refresh_report_view(warehouse: Warehouse) -> DataFrame:
    """Refresh the ``mv_101_report`` materialized view from the report table and return it.

    The view is also registered by name for ``spark.sql`` and published at
    :func:`published_report_path`. A failed refresh leaves the previous version in place.
    """
    with RunLog(warehouse, F101_VIEW.name) as log:
        warehouse.publish(warehouse.stage(F101_VIEW, warehouse.read(F101), ALL_ROWS))
        return _register_view(warehouse, log)


def published_report_path(warehouse: Warehouse) -> str:
    """Return the folder that holds only the materialized view, as plain Parquet readable by any session or tool."""
    return f"{warehouse.root}/published/{F101_VIEW.name}"


def restate_f101(
    warehouse: Warehouse, period: Period, allow_empty: bool = False
) -> DataFrame:
    """Refresh the marts and the report for each month of ``period``, and publish the report.

    Stale days are detected from warehouse state alone, regardless of what changed the detail tables.
    Returns the materialized view.
    """
    build_f101(warehouse, period.months(), rebuild_marts=False, allow_empty=allow_empty)
    return refresh_report_view(warehouse)


def _register_view(warehouse: Warehouse, log: RunLog) -> DataFrame:
    view_df = warehouse.read(F101_VIEW)
    view_df.createOrReplaceTempView(F101_VIEW.name)
    replace_folder_contents(view_df, published_report_path(warehouse))
    log.info("refresh", view=F101_VIEW.name, location=published_report_path(warehouse))
    return view_df


def export_f101_csv(
    warehouse: Warehouse, period: Period, folder: str, allow_empty: bool = False
) -> None:
    """Export the stored report for ``period`` as CSV to a new ``folder``, and verify that it round-trips.

    Raises ``CheckFailed`` if the period has no stored rows, unless ``allow_empty`` is set.
    """
    with RunLog(warehouse, F101.name, export=folder) as log:
        report_df = warehouse.read(F101).where(matches_any_period([period]))
        if not allow_empty and report_df.isEmpty():
            raise CheckFailed(f"no report is stored for {period}")
        write_csv(report_df, folder)
        log.info("write", period=period)
        reloaded_df = validate(csv_scan(warehouse.spark, folder), F101).select(
            *F101.columns
        )
        signed_counts_df = report_df.withColumn("n", lit(1)).unionByName(
            reloaded_df.withColumn("n", lit(-1))
        )
        n_mismatches = (
            signed_counts_df.groupBy(*F101.columns)
            .agg(F.sum("n").alias("n"))
            .where(col("n") != 0)
            .count()
        )
        if n_mismatches:
            raise CheckFailed(
                f"{n_mismatches} rows differ between the report and its export in {folder}"
            )
        log.info("verify", differing=n_mismatches)
