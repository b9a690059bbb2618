"""Incremental updates of turnovers and balances from streaming postings, including back-dated ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledgermill.functions import (
    ASSET,
    LIABILITY,
    date_literal,
    money_or_zero,
    signed_by_type,
    sum_money,
    to_money,
)
from ledgermill.operators.balances import supplied_balances
from ledgermill.operators.form101 import classify_accounts, split_by_currency
from ledgermill.operators.lookups import join_account_version
from ledgermill.operators.skew import (
    BROADCAST_ROWS,
    broadcast_if_small,
    bloom_prefilter,
)
from ledgermill.operators.turnover import (
    aggregate_daily_turnover,
    explode_posting_legs,
    convert_turnover_to_roubles,
)
from ledgermill.periods import Period
from ledgermill.plans.marts import (
    estimate_account_partitions,
    get_fresh_turnover_days,
    sort_for_compression,
    is_small,
)
from ledgermill.schemas import (
    ACCOUNTS,
    BALANCES,
    POSTINGS,
    RATES,
    TURNOVER_MART,
    TURNOVER_MEASURES,
)
from ledgermill.sources.etl_log import RunLog
from ledgermill.sources.scratch import materialize_and_count, materialize_and_measure
from ledgermill.sources.warehouse import ALL_ROWS, Change, Days, Warehouse
from ledgermill.streaming.runner import start_stream
from ledgermill.streaming.tables import (
    CURRENT_BALANCES,
    F101_TURNOVERS,
    CLASSIFIED_TURNOVERS,
)

_OPENING_DATE_KEY = "current_balances_opened_on"
_AMOUNT_COLUMNS = ("credit_amount", "debet_amount")
_ROUBLE_AMOUNT_COLUMNS = ("credit_amount_rub", "debet_amount_rub")
# Approximate memory use of a row with both old and new turnovers, relative to a plain mart row.
_ROW_WEIGHT = 2


def stream_turnover_mart(
    warehouse: Warehouse,
    postings: DataFrame,
    f101_turnovers: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Store each batch of ``postings`` and add it to the turnover mart, skipping ids already stored for its days.

    A batch writes one increment per affected account and day. The rouble increment is the converted new
    daily total minus the previous one, so the mart doesn't depend on batch boundaries.
    Stale days are rebuilt. With ``f101_turnovers``, which must be enabled from the stream's
    first batch onwards, the monthly turnover columns of Form 101 are also maintained.
    """

    def stage_batch(batch: DataFrame, log: RunLog) -> list[Change]:
        read_at = warehouse.version()
        batch_stats = batch.agg(
            collect_set("oper_date"), F.min("id"), F.max("id"), count(lit(1))
        )
        days, min_id, max_id, n_postings = batch_stats.first()
        if not days:
            return []
        existing_df = warehouse.read(POSTINGS, days).where(
            col("id").between(min_id, max_id)
        )
        new_df = _drop_known_ids(batch, existing_df)
        staged_postings = warehouse.stage(
            POSTINGS, new_df, rebalance=is_small(n_postings), read_at=read_at
        )
        fresh_days = get_fresh_turnover_days(warehouse).intersection(days)
        stale_days = warehouse.days(TURNOVER_MART).intersection(days) - fresh_days
        pending_df = warehouse.read_staged(staged_postings).unionByName(
            warehouse.read(POSTINGS, set(days) - fresh_days)
        )
        months = [Period.month(day) for day in days] if f101_turnovers else []
        turnover = _stage_increments(
            warehouse,
            pending_df,
            fresh_days,
            Period(min(days), max(days)),
            months,
            read_at,
        )

        changes = [
            replace(turnover, spec=TURNOVER_MART, replaces=stale_days),
            staged_postings,
        ]
        if f101_turnovers:
            removed_df = _with_f101_keys(
                warehouse.read(TURNOVER_MART, stale_days),
                warehouse.read(ACCOUNTS),
                months,
            )
            changes.append(
                _stage_f101_turnovers(
                    warehouse, removed_df, warehouse.read_staged(turnover)
                )
            )
        log.warn_of(outdated_days=len(stale_days))
        return changes

    return start_stream(warehouse, "turnover_mart", postings, stage_batch, every)


def _drop_known_ids(batch: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop postings whose ids already exist. Only ids are shuffled if the duplicates are few enough to broadcast."""
    duplicate_ids = existing_df.select("id").join(batch.select("id"), "id", "left_semi")
    return batch.join(
        broadcast_if_small(*materialize_and_count(duplicate_ids, "repeated-ids")),
        "id",
        "left_anti",
    )


def _get_batch_accounts(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Return the versions of the accounts in ``rows``, so that only the histories a batch needs are resolved."""
    return warehouse.read(ACCOUNTS).join(rows, "account_rk", "left_semi")


def _get_fx_accounts(warehouse: Warehouse) -> DataFrame:
    """Return the accounts that ever have an exchange rate other than 1. The rest need no conversion to roubles."""
    fx_currencies = (
        warehouse.read(RATES)
        .where(col("reduced_cource") != 1)
        .select("currency_rk")
        .distinct()
    )
    return (
        warehouse.read(ACCOUNTS)
        .join(broadcast(fx_currencies), "currency_rk", "left_semi")
        .select("account_rk")
    )


def _with_stored_amounts(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return each new row with its own amounts as ``new_*``, the daily totals, and stored rouble amounts as ``old_*``.

    Most keys have one row, so a groupBy would hold them all in two wide hash tables. A window needs only the sort
    that the joins on account already require.
    """
    key_window = Window.partitionBy("account_rk", "on_date")
    totals = {
        name: money_or_zero(F.sum(name).over(key_window)) for name in TURNOVER_MEASURES
    }
    combined_df = new_df.withColumn("is_new", lit(True)).unionByName(
        old_df, allowMissingColumns=True
    )
    return combined_df.select(
        *TURNOVER_MART.key,
        "is_new",
        *(col(name).alias(f"new_{name}") for name in _AMOUNT_COLUMNS),
        *(totals[name].alias(name) for name in _AMOUNT_COLUMNS),
        *(totals[name].alias(f"old_{name}") for name in _ROUBLE_AMOUNT_COLUMNS),
    ).where("is_new")


def _with_f101_keys(
    turnover: DataFrame, accounts: DataFrame, months: Sequence[Period]
) -> DataFrame:
    """Add the Form 101 keys to each row. ``from_date`` is null if its account has no version in that month.

    The account is the only join key, so inputs already partitioned by account are not shuffled again.
    """
    f101_keys = (
        classify_accounts(accounts, months)
        .withColumnRenamed("account_rk", "_account")
        .hint("merge")
    )
    condition = (col("account_rk") == col("_account")) & col("on_date").between(
        col("from_date"), col("to_date")
    )
    return turnover.join(f101_keys, condition, "left").select(
        *CLASSIFIED_TURNOVERS.columns
    )


def _stage_increments(
    warehouse: Warehouse,
    postings: DataFrame,
    days: Days,
    period: Period,
    months: Sequence[Period],
    read_at: int,
) -> Change:
    """Stage the turnover mart increments for ``postings``. Existing mart rows are used only for ``days``.

    New totals and stored rows are co-partitioned in one shuffle by account, which is reused to look up their currency
    and, if ``months`` are given, their Form 101 keys. A small batch broadcasts its keys first, so that only the
    affected stored rows are shuffled. A large batch shuffles the stored rows of accounts that need currency conversion.
    """
    key = list(TURNOVER_MART.key)
    n_legs = 2 * postings.count()
    mart_df, accounts = warehouse.read(
        TURNOVER_MART, days, with_file=True
    ), warehouse.read(ACCOUNTS)
    if n_legs <= BROADCAST_ROWS:
        batch_keys = broadcast(explode_posting_legs(postings).select(*key))
        mart_df, accounts, n_rows = (
            mart_df.join(batch_keys, key, "left_semi"),
            _get_batch_accounts(warehouse, batch_keys),
            n_legs,
        )
    else:
        mart_df = bloom_prefilter(
            mart_df, _get_fx_accounts(warehouse), accounts.count()
        )
        n_rows = n_legs + mart_df.count()
    daily_df = aggregate_daily_turnover(postings).select(*key, *_AMOUNT_COLUMNS)
    n_partitions = estimate_account_partitions(warehouse, _ROW_WEIGHT * n_rows)
    rebalance = is_small(_ROW_WEIGHT * n_rows)
    new_df, old_df = (
        df.repartition(n_partitions, "account_rk")
        for df in (daily_df, mart_df.select(*TURNOVER_MART.columns))
    )
    converted_df = convert_turnover_to_roubles(
        _with_stored_amounts(new_df, old_df), accounts, warehouse.read(RATES), period
    )
    amount_deltas = (col(f"new_{name}").alias(name) for name in _AMOUNT_COLUMNS)
    rouble_deltas = (
        to_money(col(name) - col(f"old_{name}")).alias(name)
        for name in _ROUBLE_AMOUNT_COLUMNS
    )
    spec = TURNOVER_MART
    increments = converted_df.select(*key, *amount_deltas, *rouble_deltas)
    if months:
        spec = CLASSIFIED_TURNOVERS
        increments = _with_f101_keys(
            increments, accounts.repartition(n_partitions, "account_rk"), months
        )
    return warehouse.stage(
        spec,
        sort_for_compression(increments),
        increments=True,
        rebalance=rebalance,
        read_at=read_at,
    )


def _stage_f101_turnovers(
    warehouse: Warehouse, removed_df: DataFrame, added_df: DataFrame
) -> Change:
    """Update the monthly totals by adding the classified mart rows in ``added_df`` and subtracting ``removed_df``."""

    def apply_sign(turnover: DataFrame, sign: int) -> DataFrame:
        return turnover.where(isnotnull("from_date")).select(
            *F101_TURNOVERS.key,
            "is_rouble",
            (col("debet_amount_rub") * sign).alias("turn_deb"),
            (col("credit_amount_rub") * sign).alias("turn_cre"),
        )

    grouped = (
        apply_sign(added_df, 1)
        .unionByName(apply_sign(removed_df, -1))
        .groupBy(*F101_TURNOVERS.key)
    )
    deltas = grouped.agg(*split_by_currency("turn_deb"), *split_by_currency("turn_cre"))
    totals = (
        deltas.unionByName(warehouse.read(F101_TURNOVERS))
        .groupBy(*F101_TURNOVERS.key)
        .agg(
            *(
                sum_money(col(field.name)).alias(field.name)
                for field in F101_TURNOVERS.value_fields
            )
        )
    )
    return warehouse.stage(F101_TURNOVERS, totals, ALL_ROWS)


def stream_account_balances(
    warehouse: Warehouse,
    postings: DataFrame,
    opening_date: date,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``dm_current_balance``: the balances supplied for ``opening_date`` plus all later postings.

    A posting leg whose account has no effective version on that day, or no valid type, leaves the balance
    unchanged and is counted in ``n_unapplied``. A batch writes one increment per affected account.
    """
    if warehouse.mark(_OPENING_DATE_KEY) is None:
        opening_balances = supplied_balances(
            warehouse.read(BALANCES, [opening_date]), opening_date
        ).withColumns(
            {
                "n_sides": lit(0),
                "n_unapplied": lit(0),
                "last_oper_date": lit(None).cast("date"),
            }
        )
        staged_balances = warehouse.stage(CURRENT_BALANCES, opening_balances, ALL_ROWS)
        warehouse.publish(
            staged_balances, marks={_OPENING_DATE_KEY: opening_date.isoformat()}
        )
    elif warehouse.mark(_OPENING_DATE_KEY) != opening_date.isoformat():
        raise ValueError(
            f"the current balances were opened on {warehouse.mark(_OPENING_DATE_KEY)}, not {opening_date}"
        )

    def stage_batch(batch: DataFrame, _: RunLog) -> list[Change]:
        daily_df = aggregate_daily_turnover(
            batch.where(col("oper_date") > date_literal(opening_date))
        )
        date_range = concat_ws("..", F.min("on_date"), F.max("on_date"))
        daily_df, date_range = materialize_and_measure(
            daily_df, "daily-sums", date_range
        )
        if not date_range:
            return []
        char_type = col("char_type")
        n_sides = col("n_sides")
        accounts = _get_batch_accounts(warehouse, daily_df)
        enriched_df = join_account_version(
            daily_df, accounts, "on_date", ["char_type"], Period.parse(date_range)
        )
        increments = enriched_df.groupBy("account_rk").agg(
            sum_money(
                signed_by_type(char_type, col("debet_amount") - col("credit_amount"))
            ).alias("balance_out"),
            F.sum(n_sides).alias("n_sides"),
            F.sum(when(char_type.isin(ASSET, LIABILITY), 0).otherwise(n_sides)).alias(
                "n_unapplied"
            ),
            F.max("on_date").alias("last_oper_date"),
        )
        return [
            warehouse.stage(
                CURRENT_BALANCES, increments, increments=True, rebalance=False
            )
        ]

    return start_stream(warehouse, "account_balances", postings, stage_batch, every)
