"""Aggregate double-entry postings into daily turnover per account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, when

from ledgermill.functions import money_or_zero, sum_money, to_money, to_roubles
from ledgermill.operators.lookups import join_account_version, join_exchange_rate
from ledgermill.operators.versions import facts_in_period
from ledgermill.periods import Period
from ledgermill.schemas import TURNOVER_MART

DEBIT, CREDIT = "debit", "credit"


def explode_posting_legs(postings: DataFrame) -> DataFrame:
    """Explode each posting into a debit row and a credit row in a single scan.

    ``amount`` is the leg's amount cast to money, with null replaced by 0. ``raw_amount`` is the original double.
    """

    def select_by_side(debit: Column | str, credit: Column | str) -> Column:
        return when(col("is_debit"), debit).otherwise(credit)

    debit_account = col("debet_account_rk")
    credit_account = col("credit_account_rk")
    raw_amount = select_by_side(col("debet_amount"), col("credit_amount"))
    return postings.withColumn(
        "is_debit", explode(array(lit(True), lit(False)))
    ).select(
        "id",
        col("oper_date").alias("on_date"),
        "is_debit",
        select_by_side(DEBIT, CREDIT).alias("side"),
        select_by_side(debit_account, credit_account).alias("account_rk"),
        select_by_side(credit_account, debit_account).alias("other_account_rk"),
        money_or_zero(raw_amount).alias("amount"),
        raw_amount.alias("raw_amount"),
    )


def aggregate_daily_turnover(
    postings: DataFrame, period: Period | None = None
) -> DataFrame:
    """Aggregate ``credit_amount``, ``debet_amount`` and ``n_sides`` per day and account, in account currency.

    This is the only shuffle of the postings that the marts need, and it uses map-side partial
    aggregation. The result has no skew: even a hot account has only one row per day.
    """
    legs = explode_posting_legs(
        facts_in_period(postings, "oper_date", period) if period else postings
    )
    is_debit = col("is_debit")
    amount = col("amount")
    return legs.groupBy("on_date", "account_rk").agg(
        sum_money(when(~is_debit, amount)).alias("credit_amount"),
        sum_money(when(is_debit, amount)).alias("debet_amount"),
        count(lit(1)).alias("n_sides"),
    )


def add_turnovers(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two sets of daily turnovers, in account currency."""
    amounts = ("credit_amount", "debet_amount")
    combined = left.select(*TURNOVER_MART.key, *amounts).unionByName(
        right.select(*TURNOVER_MART.key, *amounts)
    )
    return combined.groupBy(*TURNOVER_MART.key).agg(
        *(sum_money(col(name)).alias(name) for name in amounts)
    )


def convert_turnover_to_roubles(
    turnover: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period | None = None,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Convert daily turnover to roubles at that day's exchange rate for each account's currency.

    Also adds ``currency_rk``, ``rate``, ``rate_missing`` and the requested account ``attributes``.
    An account with no valid version on that day has no currency, so its rate defaults to 1.
    """
    with_currency = join_account_version(
        turnover, accounts, "on_date", ["currency_rk", *attributes], period
    )
    with_rate = join_exchange_rate(with_currency, rates, "on_date", period)
    return with_rate.withColumns(
        {
            f"{name}_rub": to_roubles(col(name), col("rate"))
            for name in ("credit_amount", "debet_amount")
        }
    )


def compute_turnover_mart(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Compute the turnover mart for ``period`` or all dates, repartitioning by account if ``n_partitions`` is set."""
    turnover = aggregate_daily_turnover(postings, period)
    turnover = (
        turnover.repartition(n_partitions, "account_rk") if n_partitions else turnover
    )
    return convert_turnover_to_roubles(turnover, accounts, rates, period).select(
        *TURNOVER_MART.columns
    )


def convert_side_to_roubles(
    postings: DataFrame,
    side: str,
    accounts: DataFrame,
    rates: DataFrame,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Convert the ``debet`` or ``credit`` side of each individual posting to roubles.

    Rounds ``<side>_amount`` and adds ``<side>_rub``, ``<side>_currency_rk`` and the account's
    ``attributes`` with the same prefix. A null amount stays null.
    """
    prefix = f"{side}_"
    with_currency = join_account_version(
        postings, accounts, "oper_date", ["currency_rk", *attributes], prefix=prefix
    )
    with_rate = join_exchange_rate(with_currency, rates, "oper_date", prefix=prefix)
    rounded = with_rate.withColumn(f"{side}_amount", to_money(col(f"{side}_amount")))
    return rounded.withColumn(
        f"{side}_rub", to_roubles(col(f"{side}_amount"), col(f"{side}_rate"))
    )
