"""Reports on balances, rolled forward from the opening balances supplied for the day before the period."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    last_day,
    least,
    lit,
    max_by,
    struct,
    when,
)

from ledgermill.functions import (
    ASSET,
    LIABILITY,
    date_literal,
    is_rouble,
    ledger_prefix,
    signed_by_type,
    sum_money,
    to_money,
    to_roubles,
)
from ledgermill.operators.balances import (
    balance_spans,
    seed_balances,
    expand_spans_to_days,
    supplied_balances,
    with_rouble_balance,
)
from ledgermill.operators.lookups import (
    chart_by_prefix,
    join_account_version,
    join_currency,
    join_exchange_rate,
    join_spans,
)
from ledgermill.operators.ordering import running_sum, running_totals
from ledgermill.operators.turnover import (
    aggregate_daily_turnover,
    explode_posting_legs,
    compute_turnover_mart,
)
from ledgermill.operators.versions import (
    resolve_validity_spans,
    explode_spans_to_days,
    versions_on_date,
    with_run_start,
)
from ledgermill.periods import Period
from ledgermill.schemas import (
    ACCOUNTS,
    BALANCES,
    CHART,
    CURRENCIES,
    MONEY,
    POSTINGS,
    RATES,
)
from ledgermill.sources.books import DataSource, open_data_source

# Inclusive (min, max) age of each band, in days.
AGE_BANDS = {
    "age_0_7": (0, 7),
    "age_8_30": (8, 30),
    "age_31_60": (31, 60),
    "age_61_plus": (61, math.inf),
}


def _read_opening_balances(source: DataSource, period: Period) -> DataFrame:
    return supplied_balances(
        source.read(BALANCES, [period.opening_date]), period.opening_date
    )


def _account_currency_balance_spans(
    source: DataSource, period: Period, attributes: Sequence[str] = ()
) -> DataFrame:
    turnover = aggregate_daily_turnover(source.read(POSTINGS, period))
    return balance_spans(
        _read_opening_balances(source, period),
        turnover,
        source.read(ACCOUNTS),
        period,
        attributes,
    )


def _rouble_balance_spans(
    source: DataSource, period: Period, attributes: Sequence[str]
) -> DataFrame:
    accounts = source.read(ACCOUNTS)
    rates = source.read(RATES)
    opening_balances = seed_balances(
        source.read(BALANCES, [period.opening_date]), rates, period.opening_date
    )
    turnover = compute_turnover_mart(
        source.read(POSTINGS, period), accounts, rates, period
    )
    return balance_spans(opening_balances, turnover, accounts, period, attributes)


def _sum_for_account_type(char_type: str, balance_col: str) -> Column:
    return sum_money(when(col("char_type") == char_type, col(balance_col)))


def convert_supplied_balances(spark: SparkSession, path: str) -> DataFrame:
    """Convert each supplied balance to roubles at the exchange rate for its currency and date."""
    source = open_data_source(spark, path)
    converted = with_rouble_balance(source.read(BALANCES), source.read(RATES))
    return join_currency(converted, source.read(CURRENCIES), "on_date").select(
        *BALANCES.key,
        "currency_rk",
        "code_iso_char",
        "balance_out",
        "rate",
        "rate_missing",
        "balance_out_rub",
    )


def reconcile_supplied_balances(
    spark: SparkSession, path: str, period: Period
) -> DataFrame:
    """Reconcile each supplied balance in ``period`` against the balance computed from postings and assign a status."""
    source = open_data_source(spark, path)
    computed = _account_currency_balance_spans(source, period, ["currency_rk"]).select(
        "account_rk",
        "valid_from",
        "valid_to",
        col("currency_rk").alias("account_currency_rk"),
        col("balance_out").alias("computed"),
    )
    supplied = source.read(BALANCES, period).withColumn(
        "supplied", to_money(col("balance_out"))
    )
    compared = join_spans(supplied, computed, "account_rk", "on_date")
    compared = compared.withColumn(
        "difference", to_money(col("supplied") - col("computed"))
    )
    status = (
        when(isnull("computed"), "no_account")
        .when(isnull("supplied"), "no_amount")
        .when(col("currency_rk") != col("account_currency_rk"), "other_currency")
        .when(F.abs("difference") * 100 < 1, "match")
        .otherwise("break")
    )
    return compared.select(
        "on_date",
        "account_rk",
        "supplied",
        "computed",
        "difference",
        status.alias("status"),
    )


def fx_revaluation(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Compare each foreign-currency account's rouble book value with its market value at each month-end rate."""
    source = open_data_source(spark, path)
    fx_spans = _rouble_balance_spans(
        source, period, ["currency_rk", "currency_code"]
    ).where(~is_rouble(col("currency_code")))
    month_end_balances = expand_spans_to_days(
        fx_spans, [month.end for month in period.months()]
    )
    with_rates = join_exchange_rate(
        month_end_balances, source.read(RATES), "on_date", period
    ).select(
        "on_date",
        "account_rk",
        "currency_rk",
        "balance_out",
        col("balance_out_rub").alias("booked_rub"),
        when(~col("rate_missing"), col("rate")).alias("rate"),
    )
    revalued = with_rates.withColumn(
        "market_rub", to_roubles(col("balance_out"), col("rate"))
    )
    return revalued.withColumn(
        "difference", to_money(col("market_rub") - col("booked_rub"))
    )


def daily_trial_balance(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Aggregate assets, liabilities, debits and credits in roubles by day and chapter."""
    source = open_data_source(spark, path)
    spans = _rouble_balance_spans(source, period, ["account_number"]).withColumns(
        {
            "ledger_account": ledger_prefix(col("account_number")),
            "moved_on": col("valid_from"),
        }
    )
    chapters = resolve_validity_spans(
        chart_by_prefix(source.read(CHART)), CHART, ["chapter"], period
    )
    is_span_start = col("on_date") == col("moved_on")
    assets = _sum_for_account_type(ASSET, "balance_out_rub")
    liabilities = _sum_for_account_type(LIABILITY, "balance_out_rub")
    return (
        join_spans(explode_spans_to_days(spans), chapters, "ledger_account", "on_date")
        .groupBy("on_date", "chapter")
        .agg(
            count(lit(1)).alias("n_accounts"),
            assets.alias("assets_rub"),
            liabilities.alias("liabilities_rub"),
            to_money(assets - liabilities).alias("difference_rub"),
            sum_money(when(is_span_start, col("debet_amount_rub"))).alias("debet_rub"),
            sum_money(when(is_span_start, col("credit_amount_rub"))).alias(
                "credit_rub"
            ),
        )
    )


def average_daily_balance(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Compute each account's average, minimum, maximum and last daily balance per month, in account currency.

    Balances are weighted by span length, which avoids generating rows for days with no activity.
    """
    spans = _account_currency_balance_spans(open_data_source(spark, path), period)
    month_starts = array(
        *(date_literal(month.start.replace(day=1)) for month in period.months())
    )
    overlap_days = (
        datediff(
            least("valid_to", last_day("month_start")),
            greatest("valid_from", "month_start"),
        )
        + 1
    )
    monthly_spans = (
        spans.withColumn("month_start", explode(month_starts))
        .withColumn("days", overlap_days)
        .where(col("days") > 0)
    )
    balance = col("balance_out")
    n_days = F.sum("days")
    # These precisions give the quotient three extra decimal places, enough for exact rounding with divisors up to 31.
    average = F.sum(balance * col("days")).cast("decimal(25,8)") / n_days.cast(
        "decimal(2,0)"
    )
    return monthly_spans.groupBy("account_rk", "month_start").agg(
        n_days.cast("int").alias("n_days"),
        to_money(average).alias("avg_balance"),
        F.min(balance).alias("min_balance"),
        F.max(balance).alias("max_balance"),
        max_by(balance, "valid_from").alias("last_balance"),
    )


def negative_balance_spells(
    spark: SparkSession, path: str, period: Period
) -> DataFrame:
    """Find each account's runs of consecutive days with a negative balance, and the minimum balance of each run."""
    negative_spans = _account_currency_balance_spans(
        open_data_source(spark, path), period
    ).where(col("balance_out") < 0)
    min_balance_struct = F.min(struct("balance_out", "valid_from"))
    return (
        with_run_start(negative_spans, "account_rk")
        .groupBy("account_rk", col("run_from").alias("from_date"))
        .agg(
            F.max("valid_to").alias("to_date"),
            (datediff(F.max("valid_to"), F.min("valid_from")) + 1).alias("n_days"),
            min_balance_struct["balance_out"].alias("lowest_balance"),
            min_balance_struct["valid_from"].alias("lowest_date"),
        )
    )


def currency_position(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Compute each currency's daily open position (assets minus liabilities) and its rouble value at that day's rate."""
    source = open_data_source(spark, path)
    position = (
        explode_spans_to_days(
            _account_currency_balance_spans(source, period, ["currency_rk"])
        )
        .groupBy("on_date", "currency_rk")
        .agg(
            count(lit(1)).alias("n_accounts"),
            _sum_for_account_type(ASSET, "balance_out").alias("assets"),
            _sum_for_account_type(LIABILITY, "balance_out").alias("liabilities"),
        )
        .withColumn("net_position", to_money(col("assets") - col("liabilities")))
    )
    with_currency = join_currency(position, source.read(CURRENCIES), "on_date", period)
    return join_exchange_rate(
        with_currency, source.read(RATES), "on_date", period
    ).select(
        "on_date",
        "currency_rk",
        "code_iso_char",
        *position.columns[2:],
        to_roubles(col("net_position"), col("rate")).alias("net_position_rub"),
    )


def open_item_ageing(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Split each account's outstanding amount at the end of ``period`` into age bands, using FIFO settlement.

    The account type as of the last day applies to the whole period. Same-day movements have the same
    age, so they are pre-aggregated to one row per account and day before the running total.
    """
    source = open_data_source(spark, path)
    net_debit = when(col("is_debit"), col("amount")).otherwise(-col("amount"))
    daily_totals = (
        explode_posting_legs(source.read(POSTINGS, period))
        .withColumn("net", net_debit)
        .groupBy("account_rk", "on_date")
        .agg(
            sum_money(when(col("net") > 0, col("net"))).alias("debited"),
            sum_money(when(col("net") < 0, -col("net"))).alias("credited"),
        )
    )
    opening_balances = _read_opening_balances(source, period).select(
        "account_rk", "on_date", col("balance_out").alias("opening")
    )
    account_types = versions_on_date(
        source.read(ACCOUNTS), ACCOUNTS, period.end
    ).select("account_rk", "char_type")
    movements = daily_totals.unionByName(
        opening_balances, allowMissingColumns=True
    ).join(account_types.where(col("char_type").isin(ASSET, LIABILITY)), "account_rk")

    def select_amount_by_type(
        asset_col: str, liability_col: str, opening_amount: Column
    ) -> Column:
        posted_amount = when(col("char_type") == ASSET, col(asset_col)).otherwise(
            col(liability_col)
        )
        return coalesce(posted_amount, greatest(opening_amount, lit(0)))

    increase = select_amount_by_type("debited", "credited", col("opening"))
    decrease = select_amount_by_type("credited", "debited", -col("opening"))
    running_window = Window.partitionBy("account_rk").orderBy("on_date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    open_amount = least(
        increase,
        F.sum(increase).over(running_window) - F.sum(decrease).over(full_window),
    ).cast(MONEY)
    open_items = movements.withColumn("open", open_amount).where(col("open") > 0)

    age = datediff(date_literal(period.end), "on_date")
    band_totals = (
        sum_money(when(age.between(min_age, max_age), col("open"))).alias(name)
        for name, (min_age, max_age) in AGE_BANDS.items()
    )
    return open_items.groupBy("account_rk").agg(
        sum_money(col("open")).alias("open_amount"),
        *band_totals,
        F.min("on_date").alias("oldest_date"),
    )


def account_statements(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Return each account's postings in order, with line numbers and a running balance.

    A line leaves the balance unchanged if the account has no effective version or no valid type on
    that date. High-volume accounts are split into blocks and processed by multiple tasks.
    """
    source = open_data_source(spark, path)
    legs = explode_posting_legs(source.read(POSTINGS, period))
    net_debit = when(col("is_debit"), col("amount")).otherwise(-col("amount"))
    lines = join_account_version(
        legs, source.read(ACCOUNTS), "on_date", ["char_type"], period
    ).withColumns(
        {
            "is_credit": ~col("is_debit"),
            "move": signed_by_type(col("char_type"), net_debit),
        }
    )
    # Seed the running total with a synthetic opening-balance row, excluded from line numbering and the output.
    opening_balances = _read_opening_balances(source, period).select(
        "account_rk",
        "on_date",
        lit(0).alias("id"),
        lit(False).alias("is_credit"),
        col("balance_out").alias("move"),
    )
    statements = running_totals(
        lines.unionByName(opening_balances, allowMissingColumns=True),
        order=["on_date", "id", "is_credit"],
        totals={
            "line_no": running_sum(isnotnull("side").cast("long")),
            "balance_after": running_sum(col("move")),
        },
        group=["account_rk"],
        sizes_from=legs,
    )
    return statements.where(isnotnull("side")).select(
        "account_rk",
        "line_no",
        col("on_date").alias("oper_date"),
        "id",
        "side",
        "other_account_rk",
        "amount",
        "balance_after",
    )
