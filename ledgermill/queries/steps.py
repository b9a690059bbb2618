"""Individual pipeline steps, each applied to whole tables.

Use these to debug a reported figure by inspecting the intermediate results: how a feed was cast,
which version or exchange rate applied, and what an account's turnover was.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermill import plans
from ledgermill.functions import (
    is_rouble,
    ledger_prefix,
    parse_date,
    period_bounds,
    to_money,
    to_roubles,
)
from ledgermill.operators.balances import daily_balance, running_balances, seed_balances
from ledgermill.operators.form101 import f101_closing, f101_opening, f101_turnovers
from ledgermill.operators.lookups import (
    join_account_version,
    join_currency,
    join_exchange_rate,
    join_ledger_account,
)
from ledgermill.operators.merge import append_with_ids, latest_per_key, upsert_by_key
from ledgermill.operators.turnover import (
    aggregate_daily_turnover,
    explode_posting_legs,
    compute_turnover_mart,
)
from ledgermill.operators.validation import (
    apply_defaults,
    check_not_null,
    check_text_length,
    check_unique_key,
    conform_to_schema,
    fault_column,
    filter_valid_rows,
    validate_feed,
)
from ledgermill.operators.versions import (
    explode_account_days,
    compact_history,
    facts_in_period,
    versions_in_period,
    versions_on_date,
)
from ledgermill.periods import Period
from ledgermill.queries.sample_reports import SAMPLE_QUARTER
from ledgermill.queries.trial_runs import create_temp_warehouse
from ledgermill.reports.form101 import compute_report_marts
from ledgermill.schemas import (
    ACCOUNT_FEED,
    ACCOUNTS,
    BALANCE_FEED,
    BALANCES,
    CHART,
    CORE_TABLES,
    CURRENCIES,
    F101,
    POSTING_FEED,
    POSTINGS,
    RATES,
    Feed,
)
from ledgermill.sources.books import DataSource, Extract, open_data_source


def _read_raw_feed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    return Extract(spark, path).read(feed).drop("received_at")


def _read_valid_feed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    return filter_valid_rows(
        validate_feed(Extract(spark, path).read(feed), feed)
    ).select("seq", *feed.text_columns)


def _read_mart_inputs(
    source: DataSource, period: Period
) -> tuple[DataFrame, DataFrame, DataFrame]:
    accounts = source.read(ACCOUNTS)
    rates = source.read(RATES)
    opening = seed_balances(
        source.read(BALANCES, [period.opening_date]), rates, period.opening_date
    )
    return (
        opening,
        compute_turnover_mart(source.read(POSTINGS, period), accounts, rates, period),
        accounts,
    )


def parsed_feed_dates(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw and parsed posting date of each row in the posting feed."""
    feed = _read_raw_feed(spark, path, POSTING_FEED)
    return feed.select("seq", "oper_date", parse_date(col("oper_date")).alias("parsed"))


def typed_balance_feed(spark: SparkSession, path: str) -> DataFrame:
    """Cast the balance feed to the balance table's schema and flag unparseable values."""
    return conform_to_schema(_read_raw_feed(spark, path, BALANCE_FEED), BALANCES).drop(
        "omitted"
    )


def missing_account_values(spark: SparkSession, path: str) -> DataFrame:
    """Conform the account feed to the account table's types and widths, and flag null or empty required values."""
    typed_feed = check_text_length(
        conform_to_schema(_read_raw_feed(spark, path, ACCOUNT_FEED), ACCOUNTS), ACCOUNTS
    )
    return check_not_null(typed_feed, ACCOUNTS).select(
        "seq", *ACCOUNTS.columns, *map(fault_column, ACCOUNTS.columns)
    )


def truncated_account_texts(spark: SparkSession, path: str) -> DataFrame:
    """Truncate account feed strings to their column widths, or flag them if more than trailing spaces would be lost."""
    return check_text_length(_read_raw_feed(spark, path, ACCOUNT_FEED), ACCOUNTS)


def duplicate_account_keys(spark: SparkSession, path: str) -> DataFrame:
    """Return the account version keys that are duplicated in the feed."""
    return check_unique_key(_read_valid_feed(spark, path, ACCOUNT_FEED), ACCOUNTS.key)


def latest_feed_balances(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest valid balance feed row for each day and account."""
    return latest_per_key(
        _read_valid_feed(spark, path, BALANCE_FEED), BALANCES.key, ["seq"]
    )


def upserted_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Return the account table with the account feed upserted by key, and the action applied to each row."""
    return upsert_by_key(
        open_data_source(spark, path).read(ACCOUNTS),
        _read_valid_feed(spark, path, ACCOUNT_FEED),
        ACCOUNTS,
    )


def postings_with_feed(spark: SparkSession, path: str) -> DataFrame:
    """Return the existing postings plus the feed's, which are assigned IDs in order of posting date and ``seq``."""
    existing_postings = open_data_source(spark, path).read(POSTINGS)
    return append_with_ids(
        existing_postings,
        _read_valid_feed(spark, path, POSTING_FEED),
        ["oper_date", "seq"],
    )


def rounded_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Round each posting's credit and debit amounts to the money type."""
    amounts = (
        to_money(col(name)).alias(name) for name in ("credit_amount", "debet_amount")
    )
    return open_data_source(spark, path).read(POSTINGS).select("id", *amounts)


def posting_months(spark: SparkSession, path: str) -> DataFrame:
    """Return the reporting month of each posting."""
    postings = open_data_source(spark, path).read(POSTINGS)
    return postings.withColumn("month", period_bounds(col("oper_date"))).select(
        "id", "oper_date", "month.*"
    )


def postings_in_period(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Return the postings dated within ``period``."""
    return facts_in_period(
        open_data_source(spark, path).read(POSTINGS), "oper_date", period
    )


def exploded_posting_legs(spark: SparkSession, path: str) -> DataFrame:
    """Explode each posting into a debit leg and a credit leg."""
    return explode_posting_legs(open_data_source(spark, path).read(POSTINGS)).drop(
        "is_debit", "raw_amount"
    )


def postings_with_debit_account(spark: SparkSession, path: str) -> DataFrame:
    """Join each posting to the version of its debit account effective on the posting date."""
    source = open_data_source(spark, path)
    return join_account_version(
        source.read(POSTINGS), source.read(ACCOUNTS), "oper_date", prefix="debet_"
    )


def account_ledger_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Return the ledger account of each account version."""
    accounts = open_data_source(spark, path).read(ACCOUNTS)
    return accounts.select(
        *ACCOUNTS.key, ledger_prefix(col("account_number")).alias("ledger_account")
    )


def account_rouble_flags(spark: SparkSession, path: str) -> DataFrame:
    """Flag whether each account version is denominated in roubles."""
    accounts = open_data_source(spark, path).read(ACCOUNTS)
    return accounts.select(
        *ACCOUNTS.key,
        "currency_code",
        is_rouble(col("currency_code")).alias("is_rouble"),
    )


def accounts_as_of(
    spark: SparkSession, path: str, day: date = SAMPLE_QUARTER.end
) -> DataFrame:
    """Return the version of each account effective on ``day``."""
    return versions_on_date(open_data_source(spark, path).read(ACCOUNTS), ACCOUNTS, day)


def accounts_in_period(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Return the version of each account used to report ``period``."""
    return versions_in_period(
        open_data_source(spark, path).read(ACCOUNTS), ACCOUNTS, period
    )


def accounts_in_chart(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Join each account version to the chart of accounts for ``period``."""
    source = open_data_source(spark, path)
    return join_ledger_account(source.read(ACCOUNTS), source.read(CHART), period)


def account_calendar(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Return one row for each day of ``period`` and each account effective on that day."""
    return explode_account_days(open_data_source(spark, path).read(ACCOUNTS), period)


def balances_with_currency(spark: SparkSession, path: str) -> DataFrame:
    """Join each supplied balance to its alphabetic currency code as of the balance date."""
    source = open_data_source(spark, path)
    return join_currency(source.read(BALANCES), source.read(CURRENCIES), "on_date")


def balances_with_rate(spark: SparkSession, path: str) -> DataFrame:
    """Join each supplied balance to its exchange rate as of the balance date."""
    source = open_data_source(spark, path)
    return join_exchange_rate(source.read(BALANCES), source.read(RATES), "on_date")


def balances_in_roubles(spark: SparkSession, path: str) -> DataFrame:
    """Convert each supplied balance to roubles. Null balances stay null."""
    rouble_balance = to_roubles(to_money(col("balance_out")), col("rate"))
    return balances_with_rate(spark, path).select(
        *BALANCES.key, rouble_balance.alias("balance_out_rub")
    )


def account_currency_turnovers(
    spark: SparkSession, path: str, period: Period | None = None
) -> DataFrame:
    """Compute each account's daily turnover in the account's currency."""
    return aggregate_daily_turnover(
        open_data_source(spark, path).read(POSTINGS, period)
    )


def rouble_turnovers(
    spark: SparkSession, path: str, period: Period | None = None
) -> DataFrame:
    """Compute the turnover mart rows without writing them."""
    source = open_data_source(spark, path)
    return compute_turnover_mart(
        source.read(POSTINGS, period), source.read(ACCOUNTS), source.read(RATES), period
    )


def opening_balances(
    spark: SparkSession, path: str, day: date = SAMPLE_QUARTER.opening_date
) -> DataFrame:
    """Return the balances supplied for ``day`` as seed rows for the balance mart."""
    source = open_data_source(spark, path)
    return seed_balances(source.read(BALANCES, [day]), source.read(RATES), day)


def first_day_balances(
    spark: SparkSession, path: str, day: date = SAMPLE_QUARTER.start
) -> DataFrame:
    """Compute the balances for ``day`` by rolling forward those supplied for the previous day."""
    return daily_balance(
        *_read_mart_inputs(open_data_source(spark, path), Period.day(day)), day
    )


def rolled_balances(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Compute the balance mart rows without writing them."""
    return running_balances(
        *_read_mart_inputs(open_data_source(spark, path), period), period
    )


def report_opening_balances(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Compute the Form 101 opening balance columns for each month of ``period``."""
    source = open_data_source(spark, path)
    months = period.months()
    return f101_opening(
        compute_report_marts(source, months)[0],
        source.read(ACCOUNTS),
        source.read(CHART),
        months,
    )


def report_turnovers(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Compute the Form 101 turnover columns for each month of ``period``."""
    source = open_data_source(spark, path)
    turnover = rouble_turnovers(spark, path, period)
    return f101_turnovers(
        turnover, source.read(ACCOUNTS), source.read(CHART), period.months()
    )


def report_closing_balances(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Compute the Form 101 closing balance columns for each month of ``period``."""
    source = open_data_source(spark, path)
    months = period.months()
    return f101_closing(
        compute_report_marts(source, months)[0],
        source.read(ACCOUNTS),
        source.read(CHART),
        months,
    )


def turnover_only_report(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Return monthly turnover in the full Form 101 schema, with the balance columns defaulted to 0."""
    return apply_defaults(report_turnovers(spark, path, period), F101).select(
        *F101.columns
    )


def tables_after_setup(spark: SparkSession, path: str) -> DataFrame:
    """Create any missing tables, preserving the extract data, and describe the ten core tables."""
    warehouse = create_temp_warehouse(spark, path, CORE_TABLES)
    plans.init_tables(warehouse)
    return plans.describe_tables(warehouse)


def balances_after_redelivery(
    spark: SparkSession, path: str, period: Period = SAMPLE_QUARTER
) -> DataFrame:
    """Return the stored balance table after overwriting ``period`` with rows from the balance feed."""
    warehouse = create_temp_warehouse(spark, path)
    plans.replace_period(warehouse, BALANCES, latest_feed_balances(spark, path), period)
    return warehouse.read(BALANCES)


def accounts_after_compaction(spark: SparkSession, path: str) -> DataFrame:
    """Return the stored account table after overwriting it with its compacted history."""
    warehouse = create_temp_warehouse(spark, path)
    plans.truncate_reload(
        warehouse, ACCOUNTS, compact_history(warehouse.read(ACCOUNTS), ACCOUNTS)
    )
    return warehouse.read(ACCOUNTS)
