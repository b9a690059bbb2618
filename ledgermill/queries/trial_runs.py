"""Dry runs: run a job against a temporary warehouse and return its output.

The warehouse is created in the shared scratch directory and seeded from a directory of extracts,
which are linked rather than copied. Use these to preview a job's results before running it for real.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, rtrim, split

from ledgermill import plans
from ledgermill.functions import zero_money
from ledgermill.operators.form101 import validate_report
from ledgermill.operators.validation import filter_valid_rows
from ledgermill.operators.versions import versions_on_date
from ledgermill.periods import Period
from ledgermill.queries.sample_reports import SAMPLE_MONTH, SAMPLE_QUARTER
from ledgermill.reports.form101 import form_101
from ledgermill.schemas import (
    ACCOUNT_FEED,
    ACCOUNTS,
    BALANCE_FEED,
    BALANCE_MART,
    BALANCE_MEASURES,
    DETAIL_TABLES,
    ETL_LOG,
    F101,
    F101_REJECTED_ROWS,
    F101_VIEW,
    FEEDS,
    POSTING_FEED,
    POSTINGS,
    TURNOVER_MART,
    TURNOVER_MEASURES,
    TableSpec,
)
from ledgermill.sources.books import Extract
from ledgermill.sources.csv_files import SEPARATOR
from ledgermill.sources.scratch import scratch_path
from ledgermill.sources.warehouse import Warehouse, stage_external_data


def create_temp_warehouse(
    spark: SparkSession, path: str, tables: Sequence[TableSpec] = DETAIL_TABLES
) -> Warehouse:
    """Create a temporary warehouse seeded with ``tables`` from the extracts at ``path``, skipping missing ones."""
    extract = Extract(spark, path)
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.publish(
        *(
            stage_external_data(spec, extract.path(spec))
            for spec in tables
            if extract.has(spec)
        )
    )
    return warehouse


def init_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Initialize a warehouse, copy in the extracts, rerun the initialization, and describe its ten tables."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    plans.init_tables(warehouse)
    plans.adopt_tables(warehouse, Extract(spark, path))
    plans.init_tables(warehouse)
    return plans.describe_tables(warehouse)


def build_turnover_mart(
    spark: SparkSession, path: str, period: Period | None = None
) -> DataFrame:
    """Build and return the turnover mart for ``period``, or for all dates if omitted."""
    warehouse = create_temp_warehouse(spark, path)
    plans.build_turnover_mart(warehouse, period)
    return warehouse.read(TURNOVER_MART)


def build_daily_marts(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Build the daily marts and return the balance mart for ``period`` and its opening date."""
    warehouse = create_temp_warehouse(spark, path)
    plans.build_daily_marts(warehouse, period, allow_empty=True)
    return warehouse.read(BALANCE_MART)


def close_one_day(
    spark: SparkSession, path: str, day: date = date(2018, 1, 9)
) -> DataFrame:
    """Backfill the month's earlier days, run the daily close for ``day``, and return account turnovers and balances."""
    warehouse = create_temp_warehouse(spark, path)
    if day.day > 1:
        plans.build_daily_marts(
            warehouse,
            Period(day.replace(day=1), day - timedelta(days=1)),
            allow_empty=True,
        )
    plans.close_one_day(warehouse, day, allow_empty=True)
    end_of_day = (
        warehouse.read(BALANCE_MART, [day])
        .join(warehouse.read(TURNOVER_MART, [day]), list(BALANCE_MART.key), "left")
        .join(versions_on_date(warehouse.read(ACCOUNTS), ACCOUNTS, day), "account_rk")
    )
    turnover_cols = (
        coalesce(name, zero_money()).alias(name) for name in TURNOVER_MEASURES
    )
    return end_of_day.select(
        "on_date", "account_rk", "char_type", *turnover_cols, *BALANCE_MEASURES
    )


def rerun_backdated_postings(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Build the marts for ``period``, apply the posting feed as late-arriving data, and return the changed balances."""
    warehouse = create_temp_warehouse(spark, path)
    plans.build_daily_marts(warehouse, period, allow_empty=True)
    return plans.rerun_backdated_postings(
        warehouse, Extract(spark, path).read(POSTING_FEED), period, allow_empty=True
    )


def replace_turnover_period(
    spark: SparkSession,
    path: str,
    period: Period = Period(date(2017, 12, 1), date(2018, 1, 31)),
) -> DataFrame:
    """Rebuild ``period`` from the posting feed alone and return the full turnover mart."""
    warehouse = create_temp_warehouse(spark, path)
    plans.build_turnover_mart(warehouse)
    plans.replace_turnover_period(
        warehouse, Extract(spark, path).read(POSTING_FEED), period
    )
    return warehouse.read(TURNOVER_MART)


def _build_f101_with_rejects(
    spark: SparkSession, path: str, periods: Sequence[Period]
) -> DataFrame:
    warehouse = create_temp_warehouse(spark, path)
    plans.build_f101(warehouse, periods, allow_empty=True)
    stored = warehouse.read(F101).withColumns(
        {"ledger_account": rtrim("ledger_account"), "stored": lit(True)}
    )
    return stored.unionByName(
        warehouse.read(F101_REJECTED_ROWS)
        .drop("reason")
        .withColumn("stored", lit(False))
    )


def build_f101(
    spark: SparkSession, path: str, period: Period = SAMPLE_MONTH
) -> DataFrame:
    """Build Form 101 from the stored marts. ``stored`` is false for rejected rows."""
    return _build_f101_with_rejects(spark, path, [period])


def f101_period_series(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Build Form 101 for each month of ``period`` and for the full period, building the marts only once."""
    return _build_f101_with_rejects(spark, path, [*period.months(), period])


def load_computed_f101(
    spark: SparkSession, path: str, period: Period = SAMPLE_MONTH
) -> DataFrame:
    """Load an externally computed Form 101 into the warehouse and return the consumer-facing copy."""
    warehouse = create_temp_warehouse(spark, path, [])
    plans.load_f101(
        warehouse,
        filter_valid_rows(validate_report(form_101(spark, path, period))).drop(
            "reason"
        ),
        allow_empty=True,
    )
    return warehouse.read(F101_VIEW)


def export_f101_csv(
    spark: SparkSession, path: str, period: Period = SAMPLE_MONTH
) -> DataFrame:
    """Export the Form 101 submission for ``period`` to CSV and return its lines, excluding headers."""
    warehouse = create_temp_warehouse(spark, path)
    export_dir = scratch_path(spark, "export")
    plans.build_f101(warehouse, period, allow_empty=True)
    plans.export_f101_csv(warehouse, period, export_dir, allow_empty=True)
    lines = spark.read.text(export_dir).where(
        col("value") != SEPARATOR.join(F101.columns).upper()
    )
    ledger_account = split("value", SEPARATOR)[F101.columns.index("ledger_account")]
    return lines.select(
        ledger_account.alias("ledger_account"), col("value").alias("line")
    )


def upsert_balances(spark: SparkSession, path: str) -> DataFrame:
    """Upsert the balance feed and return the balance table with each row's merge action."""
    return plans.upsert_balances(
        create_temp_warehouse(spark, path), Extract(spark, path).read(BALANCE_FEED)
    )


def merge_account_history(spark: SparkSession, path: str) -> DataFrame:
    """Merge the account feed, close superseded versions, and return the account table."""
    warehouse = create_temp_warehouse(spark, path)
    plans.merge_account_history(warehouse, Extract(spark, path).read(ACCOUNT_FEED))
    return warehouse.read(ACCOUNTS)


def stale_marts_after_account_merge(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Count stale rows per mart and day after merging the account feed."""
    warehouse = create_temp_warehouse(spark, path)
    plans.build_daily_marts(warehouse, period, allow_empty=True)
    plans.merge_account_history(warehouse, Extract(spark, path).read(ACCOUNT_FEED))
    return plans.verify_marts(warehouse, period)


def append_postings_with_ids(spark: SparkSession, path: str) -> DataFrame:
    """Append the posting feed with newly assigned IDs and return the posting table."""
    warehouse = create_temp_warehouse(spark, path)
    plans.append_postings(warehouse, Extract(spark, path).read(POSTING_FEED))
    return warehouse.read(POSTINGS)


def reload_postings(spark: SparkSession, path: str, n_runs: int = 2) -> DataFrame:
    """Overwrite the posting table from the feed ``n_runs`` times and return it. The reload is idempotent."""
    warehouse = create_temp_warehouse(spark, path)
    for _ in range(n_runs):
        plans.reload_postings(
            warehouse, Extract(spark, path).read(POSTING_FEED), allow_empty=True
        )
    return warehouse.read(POSTINGS)


def log_feed_checks(spark: SparkSession, path: str) -> DataFrame:
    """Validate the three feeds and return the ETL log, with a ``has_time`` flag in place of the timestamp."""
    warehouse = create_temp_warehouse(spark, path, [ETL_LOG])
    extract = Extract(spark, path)
    plans.check_feeds(warehouse, {feed: extract.read(feed) for feed in FEEDS})
    return warehouse.read(ETL_LOG).select(
        "id", "severity", "message", isnotnull("log_time").alias("has_time")
    )
