"""Daily turnover reports. Each one pre-aggregates postings by account and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    try_divide,
    unix_date,
)

from ledgermill.functions import (
    is_rouble,
    ledger_prefix,
    month_start,
    sum_money,
    to_money,
    to_rate,
)
from ledgermill.operators.lookups import (
    join_account_version,
    join_exchange_rate,
    join_history,
)
from ledgermill.operators.turnover import (
    aggregate_daily_turnover,
    explode_posting_legs,
    convert_turnover_to_roubles,
)
from ledgermill.operators.versions import resolve_validity_spans
from ledgermill.schemas import ACCOUNTS, POSTINGS, RATES
from ledgermill.sources.books import open_data_source


def missing_rate_exposure(spark: SparkSession, path: str) -> DataFrame:
    """Return the exposure and last known rate for each day and foreign currency with postings but no exchange rate."""
    data_source = open_data_source(spark, path)
    rates = data_source.read(RATES)
    daily = (
        explode_posting_legs(data_source.read(POSTINGS))
        .groupBy("on_date", "account_rk")
        .agg(count(lit(1)).alias("n_sides"), F.sum(F.abs("amount")).alias("amount"))
    )
    with_currency = join_account_version(
        daily, data_source.read(ACCOUNTS), "on_date", ["currency_rk", "currency_code"]
    )
    exposure = (
        join_exchange_rate(
            with_currency.where(~is_rouble(col("currency_code"))), rates, "on_date"
        )
        .where("rate_missing")
        .groupBy("on_date", "currency_rk")
        .agg(
            F.sum("n_sides").alias("n_sides"),
            count(lit(1)).alias("n_accounts"),
            sum_money(col("amount")).alias("amount"),
        )
    )
    # Clear the end dates to forward-fill each non-null rate until the next one starts.
    open_ended_rates = rates.where(isnotnull("reduced_cource")).withColumns(
        {
            "data_actual_end_date": lit(None).cast("date"),
            "last_rate": to_rate(col("reduced_cource")),
            "last_rate_date": col("data_actual_date"),
        }
    )
    last_known_rates = resolve_validity_spans(
        open_ended_rates, RATES, ["last_rate", "last_rate_date"]
    )
    return join_history(exposure, last_known_rates, "currency_rk", "on_date")


def top_accounts_by_turnover(
    spark: SparkSession, path: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` accounts by rouble turnover per ledger account and month, with their share."""
    data_source = open_data_source(spark, path)
    daily = convert_turnover_to_roubles(
        aggregate_daily_turnover(data_source.read(POSTINGS)),
        data_source.read(ACCOUNTS),
        data_source.read(RATES),
        attributes=["account_number"],
    )
    monthly = (
        daily.where(isnotnull("account_number"))
        .groupBy(
            month_start(col("on_date")).alias("month_start"),
            ledger_prefix(col("account_number")).alias("ledger_account"),
            "account_rk",
        )
        .agg(
            sum_money(col("debet_amount_rub") + col("credit_amount_rub")).alias(
                "turnover_rub"
            )
        )
    )
    group_keys = ["month_start", "ledger_account"]
    # Rank separately from the totals so that each task shuffles only its local top N rows.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("turnover_rub"), "account_rk"
    )
    top_accounts = monthly.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= places
    )
    totals = monthly.groupBy(*group_keys).agg(
        F.sum("turnover_rub").cast("double").alias("total")
    )
    share = try_divide(col("turnover_rub").cast("double"), "total")
    return top_accounts.join(totals, group_keys).select(
        *group_keys, "place", "account_rk", "turnover_rub", share.alias("share")
    )


def turnover_spikes(
    spark: SparkSession,
    path: str,
    factor: int = 10,
    history_days: int = 30,
    min_prior_days: int = 5,
) -> DataFrame:
    """Return the days when an account's debits exceed ``factor`` times its trailing average over days with debits."""
    daily = (
        open_data_source(spark, path)
        .read(POSTINGS)
        .groupBy(
            col("debet_account_rk").alias("account_rk"),
            col("oper_date").alias("on_date"),
        )
        .agg(sum_money(to_money(col("debet_amount"))).alias("debet_amount"))
    )
    lookback = (
        Window.partitionBy("account_rk")
        .orderBy(unix_date("on_date"))
        .rangeBetween(-history_days, -1)
    )
    with_baseline = daily.withColumns(
        {
            "prior_days": count(lit(1)).over(lookback).cast("int"),
            "prior_amount": F.sum("debet_amount").over(lookback),
        }
    )
    prior_days = col("prior_days")
    prior_amount = to_money(col("prior_amount"))
    is_spike = (prior_amount > 0) & (
        col("debet_amount") * prior_days > prior_amount * factor
    )
    return with_baseline.where((prior_days >= min_prior_days) & is_spike).withColumn(
        "prior_amount", prior_amount
    )
