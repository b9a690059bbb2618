"""Closing balances, rolled forward from an opening date.

An account has a balance on every day on which it has an effective version. After a gap in validity,
the balance resets to zero. Rouble balances accumulate rouble turnovers and are never revalued.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    last,
    lead,
    least,
    lit,
    struct,
)

from ledgermill.functions import (
    date_literal,
    money_or_zero,
    signed_by_type,
    to_money,
    to_roubles,
    zero_money,
)
from ledgermill.operators.lookups import join_exchange_rate
from ledgermill.operators.versions import (
    facts_in_period,
    resolve_validity_spans,
    explode_spans_to_days,
    versions_on_date,
    with_run_start,
)
from ledgermill.periods import Period
from ledgermill.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    BALANCE_MEASURES,
    TURNOVER_MEASURES,
)

# Event order within a day: account version, then opening balance, then turnover.
_VERSION, _OPENING, _TURNOVER = range(3)


def _net_debit(balance_col: str) -> Column:
    """Return debits minus credits, in the currency of ``balance_col``."""
    suffix = balance_col.removeprefix("balance_out")
    return coalesce(f"debet_amount{suffix}", zero_money()) - coalesce(
        f"credit_amount{suffix}", zero_money()
    )


def supplied_balances(balances: DataFrame, day: date) -> DataFrame:
    """Return the source balances for ``day``, cast to the money type with nulls replaced by 0."""
    day_balances = facts_in_period(balances, "on_date", Period.day(day))
    return day_balances.withColumn("balance_out", money_or_zero(col("balance_out")))


def with_rouble_balance(
    balances: DataFrame, rates: DataFrame, period: Period | None = None
) -> DataFrame:
    """Add ``balance_out_rub`` using the exchange rate for each row's own currency and date.

    The accounts table is not joined, since an opening balance may predate its account's first version.
    """
    rounded = balances.withColumn("balance_out", money_or_zero(col("balance_out")))
    with_rate = join_exchange_rate(rounded, rates, "on_date", period)
    return with_rate.withColumn(
        "balance_out_rub", to_roubles(col("balance_out"), col("rate"))
    )


def seed_balances(balances: DataFrame, rates: DataFrame, day: date) -> DataFrame:
    """Build the first day of the balance mart from the source balances for ``day``."""
    period = Period.day(day)
    return with_rouble_balance(
        facts_in_period(balances, "on_date", period), rates, period
    ).select(*BALANCE_MART.columns)


def daily_balance(
    previous: DataFrame, turnover: DataFrame, accounts: DataFrame, day: date
) -> DataFrame:
    """Compute the balance mart rows for ``day`` from its turnovers and the previous day's balances.

    Each row also includes the ``char_type`` that determined the sign of its movement.
    """
    day_turnover = facts_in_period(turnover, "on_date", Period.day(day)).select(
        "account_rk", *TURNOVER_MEASURES
    )
    joined = (
        versions_on_date(accounts, ACCOUNTS, day)
        .join(previous.select("account_rk", *BALANCE_MEASURES), "account_rk", "left")
        .join(day_turnover, "account_rk", "left")
    )
    closing = (
        to_money(
            coalesce(name, zero_money())
            + signed_by_type(col("char_type"), _net_debit(name))
        ).alias(name)
        for name in BALANCE_MEASURES
    )
    return joined.select(
        date_literal(day).alias("on_date"), "account_rk", *closing, "char_type"
    )


def balance_spans(
    opening: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    period: Period,
    attributes: Sequence[str] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute balances over ``period``, with one row per account and date range between events.

    Returns ``account_rk``, ``valid_from``, ``valid_to``, ``char_type`` and other ``attributes``, the
    turnovers of the span's first day, and whichever of ``balance_out`` and ``balance_out_rub`` are
    present in ``opening``.

    Versions, opening balances and turnovers are unioned into one timeline per account, which needs a single
    shuffle and no join. Days without events produce no rows, and an account has at most three rows per day.
    If ``turnover`` is already partitioned by account into ``n_tasks`` partitions, only the other inputs are shuffled.
    """
    balance_cols = [name for name in BALANCE_MEASURES if name in opening.columns]
    turnover_cols = [name for name in TURNOVER_MEASURES if name in turnover.columns]
    attribute_cols = ["char_type", *attributes]
    version_events = with_run_start(
        resolve_validity_spans(accounts, ACCOUNTS, attribute_cols, period), "account_rk"
    ).select(
        "account_rk",
        col("valid_from").alias("on_date"),
        lit(_VERSION).alias("_step"),
        struct("valid_to", "run_from", *attribute_cols).alias("_version"),
    )
    opening_events = opening.select(
        "account_rk",
        date_literal(period.start).alias("on_date"),
        lit(_OPENING).alias("_step"),
        *balance_cols,
    )
    turnover_events = facts_in_period(turnover, "on_date", period).select(
        "account_rk", "on_date", lit(_TURNOVER).alias("_step"), *turnover_cols
    )
    start_events = version_events.unionByName(opening_events, allowMissingColumns=True)
    start_events = (
        start_events.repartition(n_tasks, "account_rk") if n_tasks else start_events
    )
    events = start_events.unionByName(turnover_events, allowMissingColumns=True)

    def running_window(*partition_cols: str) -> Window:
        timeline = Window.partitionBy(*partition_cols).orderBy("on_date", "_step")
        return timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    versioned = events.withColumn(
        "_version",
        last("_version", ignorenulls=True).over(running_window("account_rk")),
    )
    effective_events = (
        versioned.select("*", "_version.*")
        .drop("_version")
        .where(col("on_date") <= col("valid_to"))
    )

    next_event_date = lead("on_date").over(
        Window.partitionBy("account_rk", "run_from").orderBy("on_date", "_step")
    )
    deltas = {
        name: coalesce(name, signed_by_type(col("char_type"), _net_debit(name)))
        for name in balance_cols
    }
    spans = effective_events.select(
        "account_rk",
        col("on_date").alias("valid_from"),
        least("valid_to", date_sub(next_event_date, 1)).alias("valid_to"),
        *attribute_cols,
        *turnover_cols,
        *(
            F.sum(delta).over(running_window("account_rk", "run_from")).alias(name)
            for name, delta in deltas.items()
        ),
    )
    end_of_day_spans = spans.where(col("valid_from") <= col("valid_to"))
    return end_of_day_spans.withColumns(
        {name: money_or_zero(col(name)) for name in (*turnover_cols, *balance_cols)}
    )


def expand_spans_to_days(spans: DataFrame, days: Collection[date]) -> DataFrame:
    """Expand each span to one ``on_date`` row for each of ``days`` that it covers. Intended for a few dates."""
    exploded = spans.withColumn(
        "on_date", explode(array(*(date_literal(day) for day in sorted(set(days)))))
    )
    return exploded.where(col("on_date").between(col("valid_from"), col("valid_to")))


def running_balances(
    opening: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    period: Period,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute the balance mart rows for ``period`` in one plan, equivalent to running :func:`daily_balance` per day."""
    spans = balance_spans(opening, turnover, accounts, period, n_tasks=n_tasks)
    return explode_spans_to_days(spans).select(*BALANCE_MART.columns, "char_type")
