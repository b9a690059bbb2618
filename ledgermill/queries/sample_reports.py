"""Reports with their period or date argument preset for the sample data, which covers Q1 2018."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermill.learning import volume
from ledgermill.periods import Period
from ledgermill.reports import accounts, balances, form101

SAMPLE_QUARTER = Period(date(2018, 1, 1), date(2018, 3, 31))
SAMPLE_MONTH = Period.month(SAMPLE_QUARTER.start)


def accounts_on_date(spark: SparkSession, path: str) -> DataFrame:
    return accounts.accounts_on_date(spark, path, date(2018, 2, 15))


def classify_accounts_by_month(spark: SparkSession, path: str) -> DataFrame:
    return accounts.classify_accounts_by_month(spark, path, SAMPLE_QUARTER)


def account_chart_audit(spark: SparkSession, path: str) -> DataFrame:
    return accounts.account_chart_audit(spark, path, SAMPLE_QUARTER.end)


def dormant_accounts(spark: SparkSession, path: str) -> DataFrame:
    return accounts.dormant_accounts(spark, path, SAMPLE_QUARTER.end)


def form_101(spark: SparkSession, path: str) -> DataFrame:
    return form101.form_101(spark, path, SAMPLE_MONTH)


def f101_account_detail(spark: SparkSession, path: str) -> DataFrame:
    return form101.f101_account_detail(spark, path, SAMPLE_MONTH)


def f101_hierarchy_totals(spark: SparkSession, path: str) -> DataFrame:
    return form101.f101_hierarchy_totals(spark, path, SAMPLE_MONTH)


def f101_control_breaks(spark: SparkSession, path: str) -> DataFrame:
    return form101.f101_control_breaks(spark, path, SAMPLE_QUARTER)


def f101_restatement(spark: SparkSession, path: str) -> DataFrame:
    return form101.f101_restatement(spark, path, SAMPLE_MONTH)


def reconcile_supplied_balances(spark: SparkSession, path: str) -> DataFrame:
    return balances.reconcile_supplied_balances(spark, path, SAMPLE_QUARTER)


def fx_revaluation(spark: SparkSession, path: str) -> DataFrame:
    return balances.fx_revaluation(spark, path, SAMPLE_QUARTER)


def daily_trial_balance(spark: SparkSession, path: str) -> DataFrame:
    return balances.daily_trial_balance(spark, path, SAMPLE_QUARTER)


def average_daily_balance(spark: SparkSession, path: str) -> DataFrame:
    return balances.average_daily_balance(spark, path, SAMPLE_QUARTER)


def negative_balance_spells(spark: SparkSession, path: str) -> DataFrame:
    return balances.negative_balance_spells(spark, path, SAMPLE_QUARTER)


def currency_position(spark: SparkSession, path: str) -> DataFrame:
    return balances.currency_position(spark, path, SAMPLE_QUARTER)


def open_item_ageing(spark: SparkSession, path: str) -> DataFrame:
    return balances.open_item_ageing(spark, path, SAMPLE_QUARTER)


def account_statements(spark: SparkSession, path: str) -> DataFrame:
    return balances.account_statements(spark, path, SAMPLE_QUARTER)


def forecast_posting_volume(spark: SparkSession, path: str) -> DataFrame:
    return volume.forecast_posting_volume(spark, path, SAMPLE_QUARTER)
