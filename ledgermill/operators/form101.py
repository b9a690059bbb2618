"""Form 101 (trial balance): opening balances, turnovers and closing balances by ledger account, in roubles.

All functions accept multiple periods and compute them in a single pass over the marts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, date_sub, isnotnull, lit, when

from ledgermill.functions import is_rouble, ledger_prefix, sum_money, zero_money
from ledgermill.operators.lookups import CHART_HIERARCHY, chart_by_prefix
from ledgermill.operators.skew import prepare_for_skew_join
from ledgermill.operators.validation import check_not_null, fault_column
from ledgermill.operators.versions import (
    facts_in_period,
    cross_join_periods,
    versions_by_period,
)
from ledgermill.periods import Period
from ledgermill.schemas import ACCOUNTS, CHART, F101, F101_FIGURES

REPORT_GROUP = ("from_date", "to_date", "chapter", "ledger_account", "characteristic")
_PERIOD_COLUMNS = ["from_date", "to_date"]


def balance_days(periods: Sequence[Period]) -> set[date]:
    """Return the opening and closing balance dates needed to report on ``periods``."""
    return {day for period in periods for day in (period.opening_date, period.end)}


def classify_accounts(accounts: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Derive ``ledger_account``, ``characteristic`` and ``is_rouble`` for each account and period.

    Uses the version with the latest start date among those that overlap the period.
    """
    return versions_by_period(accounts, ACCOUNTS, periods).select(
        *_PERIOD_COLUMNS,
        "account_rk",
        "account_number",
        ledger_prefix(col("account_number")).alias("ledger_account"),
        col("char_type").alias("characteristic"),
        is_rouble(col("currency_code")).alias("is_rouble"),
    )


def join_chart_hierarchy(
    df: DataFrame, chart: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Add the chapter, section and three-digit account for each row's ledger account and period."""
    chart_versions = versions_by_period(chart_by_prefix(chart), CHART, periods)
    join_keys = [*_PERIOD_COLUMNS, "ledger_account"]
    return df.join(
        prepare_for_skew_join(
            chart_versions.select(*join_keys, *CHART_HIERARCHY), "ledger_account"
        ),
        join_keys,
        "left",
    )


def split_by_currency(measure: str) -> list[Column]:
    """Return expressions that sum ``measure`` over rouble accounts, foreign-currency accounts and all accounts."""
    amount = col(measure)
    in_roubles = col("is_rouble")
    return [
        sum_money(when(in_roubles, amount)).alias(f"{measure}_rub"),
        sum_money(when(~in_roubles, amount)).alias(f"{measure}_val"),
        sum_money(amount).alias(f"{measure}_total"),
    ]


def _balance_figures(
    balances: DataFrame, periods: Sequence[Period], days: set[date]
) -> DataFrame:
    on_date = col("on_date")
    balance = col("balance_out_rub")
    is_opening = on_date == date_sub("from_date", 1)
    is_closing = on_date == col("to_date")
    with_periods = cross_join_periods(
        balances.where(on_date.isin([day.isoformat() for day in sorted(days)])), periods
    )
    return with_periods.where(is_opening | is_closing).select(
        *_PERIOD_COLUMNS,
        "account_rk",
        when(is_opening, balance).alias("balance_in"),
        when(is_closing, balance).alias("balance_out"),
    )


def _turnover_figures(turnover: DataFrame, periods: Sequence[Period]) -> DataFrame:
    with_periods = cross_join_periods(
        facts_in_period(turnover, "on_date", Period.covering(periods)), periods
    )
    return with_periods.where(
        col("on_date").between(col("from_date"), col("to_date"))
    ).select(
        *_PERIOD_COLUMNS,
        "account_rk",
        col("debet_amount_rub").alias("turn_deb"),
        col("credit_amount_rub").alias("turn_cre"),
    )


def _aggregate_by_account(
    amounts: DataFrame,
    measures: Sequence[str],
    accounts: DataFrame,
    periods: Sequence[Period],
) -> DataFrame:
    join_keys = [*_PERIOD_COLUMNS, "account_rk"]
    totals = amounts.groupBy(*join_keys).agg(
        *(sum_money(col(name)).alias(name) for name in measures)
    )
    joined = classify_accounts(accounts, periods).join(totals, join_keys, "left")
    return joined.withColumns({name: coalesce(name, zero_money()) for name in measures})


def _aggregate_by_ledger_account(
    account_totals: DataFrame, chart: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    agg_exprs = [
        column
        for name in F101_FIGURES
        if name in account_totals.columns
        for column in split_by_currency(name)
    ]
    group_cols = [*_PERIOD_COLUMNS, "ledger_account", "characteristic"]
    report = account_totals.groupBy(*group_cols).agg(*agg_exprs)
    return join_chart_hierarchy(report, chart, periods).select(
        *REPORT_GROUP, *report.columns[len(group_cols) :]
    )


def f101_accounts(
    balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    periods: Sequence[Period],
) -> DataFrame:
    """Compute the four report measures per period for every account effective on any day of that period."""
    amounts = _balance_figures(balances, periods, balance_days(periods)).unionByName(
        _turnover_figures(turnover, periods), allowMissingColumns=True
    )
    return _aggregate_by_account(amounts, F101_FIGURES, accounts, periods)


def f101_report(
    balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    periods: Sequence[Period],
) -> DataFrame:
    """Build the report from the balance and turnover marts: one row per period, ledger account and characteristic."""
    return _aggregate_by_ledger_account(
        f101_accounts(balances, turnover, accounts, periods), chart, periods
    )


def f101_opening(
    balances: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    periods: Sequence[Period],
) -> DataFrame:
    """Compute only the report's opening balances, as of the day before each period."""
    amounts = _balance_figures(
        balances, periods, {period.opening_date for period in periods}
    )
    return _aggregate_by_ledger_account(
        _aggregate_by_account(amounts, ["balance_in"], accounts, periods),
        chart,
        periods,
    )


def f101_turnovers(
    turnover: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    periods: Sequence[Period],
) -> DataFrame:
    """Compute only the report's debit and credit turnovers."""
    amounts = _turnover_figures(turnover, periods)
    return _aggregate_by_ledger_account(
        _aggregate_by_account(amounts, ["turn_deb", "turn_cre"], accounts, periods),
        chart,
        periods,
    )


def f101_closing(
    balances: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    periods: Sequence[Period],
) -> DataFrame:
    """Compute only the report's closing balances."""
    amounts = _balance_figures(balances, periods, {period.end for period in periods})
    return _aggregate_by_ledger_account(
        _aggregate_by_account(amounts, ["balance_out"], accounts, periods),
        chart,
        periods,
    )


def validate_report(report: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the report table constraint that a row violates, or null if it is valid.

    The table requires a chapter, and its key does not allow a ledger account to have two account types.
    """
    checked = check_not_null(report, F101)
    required_cols = [field.name for field in F101.fields if field.required]
    missing_reasons = [
        when(isnotnull(fault_column(name)), f"missing_{name}") for name in required_cols
    ]
    duplicate_reason = when(
        count(lit(1)).over(Window.partitionBy(*F101.key)) > 1, "repeated_key"
    )
    return checked.select(
        *report.columns, coalesce(*missing_reasons, duplicate_reason).alias("reason")
    )
