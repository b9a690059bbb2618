"""Update stored marts after late-arriving postings, redelivered postings or exchange rate corrections."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    floor,
    isnotnull,
    lit,
    nvl,
    sequence,
    split,
    struct,
    when,
)

from ledgermill.functions import date_literal
from ledgermill.operators.lookups import join_exchange_rate
from ledgermill.operators.skew import bloom_prefilter
from ledgermill.operators.turnover import (
    explode_posting_legs,
    convert_turnover_to_roubles,
)
from ledgermill.operators.versions import facts_in_period
from ledgermill.periods import Period
from ledgermill.plans.feed_load import validate_and_quarantine_feed, append_postings
from ledgermill.plans.marts import (
    estimate_account_partitions,
    get_fresh_turnover_days,
    resume_daily_marts,
    stage_turnover,
)
from ledgermill.plans.writes import (
    quarantine_invalid_rows,
    collect_distinct_days,
    stage_upsert,
)
from ledgermill.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    BALANCE_MEASURES,
    POSTING_FEED,
    RATES,
    TURNOVER_MART,
)
from ledgermill.sources.csv_files import CsvFolder
from ledgermill.sources.etl_log import RunLog
from ledgermill.sources.scratch import materialize_and_measure
from ledgermill.sources.warehouse import Warehouse, on_days

_ROUBLE_TURNOVERS = ("credit_amount_rub", "debet_amount_rub")
_FORTNIGHT_DAYS = 14


def _old_column_names(columns: Collection[str]) -> list[str]:
    return [f"old_{name}" for name in columns]


def _filter_changed_rows(df: DataFrame, columns: Collection[str]) -> DataFrame:
    return df.where(array(*_old_column_names(columns)) != array(*columns))


def rerun_backdated_postings(
    warehouse: Warehouse, feed: DataFrame, period: Period, allow_empty: bool = False
) -> DataFrame:
    """Append late-arriving postings and rebuild both marts for ``period`` from the earliest affected day.

    Safe to rerun after a failure: it doesn't duplicate postings and identifies the same days to
    rebuild. Returns the balances changed by this run.
    """
    snapshot_df = warehouse.read(BALANCE_MART, period)
    late_postings_df = append_postings(warehouse, feed).withColumnRenamed("seq", "id")
    rebuilt_days = resume_daily_marts(warehouse, period, allow_empty) or []

    legs_df = explode_posting_legs(
        facts_in_period(late_postings_df, "oper_date", period)
    )
    affected_df = legs_df.groupBy(col("account_rk").alias("affected_rk")).agg(
        F.min("on_date").alias("affected_from")
    )
    old_df = snapshot_df.where(on_days(col("on_date"), rebuilt_days))
    new_df = warehouse.read(BALANCE_MART, rebuilt_days)
    return _filter_changed_rows(
        _compare_balances(warehouse, old_df, new_df, affected_df, period.end),
        BALANCE_MEASURES,
    )


def _compare_balances(
    warehouse: Warehouse,
    old_df: DataFrame,
    new_df: DataFrame,
    affected_df: DataFrame,
    end: date,
) -> DataFrame:
    """Return the old and new balances of each ``affected_rk`` from ``affected_from`` onward.

    A Bloom filter removes most unaffected rows before the shuffle.
    """

    def count_remaining_fortnights(date_col: str) -> Column:
        return floor(datediff(date_literal(end), date_col) / _FORTNIGHT_DAYS)

    n_fortnights = count_remaining_fortnights("affected_from")
    affected_df, n_keys = materialize_and_measure(
        affected_df, "affected-accounts", nvl(F.sum(n_fortnights + 1), lit(0))
    )
    keys_df = affected_df.select(
        "affected_rk", explode(sequence(lit(0), n_fortnights))
    ).toDF("account_rk", "fortnight")
    combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    candidates_df = bloom_prefilter(
        combined_df.withColumn("fortnight", count_remaining_fortnights("on_date")),
        keys_df,
        n_keys,
    ).drop("fortnight")

    balances = struct(*BALANCE_MEASURES)
    paired_df = (
        candidates_df.repartition(
            estimate_account_partitions(warehouse, 2 * _FORTNIGHT_DAYS * n_keys),
            "account_rk",
        )
        .groupBy(*BALANCE_MART.key)
        .agg(
            F.max(when(~col("is_new"), balances)).alias("old"),
            F.max(when(col("is_new"), balances)).alias("new"),
        )
    )
    is_affected = (col("account_rk") == col("affected_rk")) & (
        col("on_date") >= col("affected_from")
    )
    matched_df = paired_df.where(isnotnull("old") & isnotnull("new")).join(
        affected_df, is_affected, "left_semi"
    )
    old_cols = (col(f"old.{name}").alias(f"old_{name}") for name in BALANCE_MEASURES)
    return matched_df.select(*BALANCE_MART.key, *old_cols, "new.*")


def replace_turnover_period(
    warehouse: Warehouse, feed: DataFrame, period: Period
) -> None:
    """Rebuild the turnover mart for ``period`` using only the redelivered postings.

    The entire period is overwritten, including days with no rows in the feed. Stored postings and
    balances are left unchanged, and the next build of both marts uses the stored postings.
    """
    with RunLog(warehouse, TURNOVER_MART.name, period=period) as log:
        valid_df, staged_rejects = validate_and_quarantine_feed(
            warehouse, log, feed, POSTING_FEED
        )
        warehouse.publish(
            stage_turnover(warehouse, log, valid_df, period), staged_rejects
        )


def reprice_after_rate_files(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load the rate files under ``folder`` and restate the affected rouble turnovers.

    Only days with a changed rate are rewritten. They are recomputed from the mart itself, so no
    postings are read. The rates and the mart are published together. Rebuilding stored balances from
    the first such day onward, and any days that were already stale, is left to ``resume_daily_marts``.
    Returns the changed turnovers with their old and new rates.
    """
    with RunLog(warehouse, RATES.name, folder=folder) as log:
        old_rates_df = warehouse.read(RATES)
        incoming_df = CsvFolder.read(warehouse.spark, folder, [RATES]).table_rows(RATES)
        valid_df, staged_rejects = quarantine_invalid_rows(
            warehouse, log, incoming_df, RATES
        )
        staged_rates = stage_upsert(warehouse, RATES, valid_df)
        new_rates_df = warehouse.read_after(staged_rates)
        changed_days = _find_rate_change_days(
            old_rates_df, new_rates_df, get_fresh_turnover_days(warehouse)
        )

        stored_df = warehouse.read(TURNOVER_MART, changed_days)
        stored_df = stored_df.withColumns(
            dict(zip(_old_column_names(_ROUBLE_TURNOVERS), map(col, _ROUBLE_TURNOVERS)))
        )
        repriced_df = convert_turnover_to_roubles(
            stored_df, warehouse.read(ACCOUNTS), new_rates_df
        )
        staged_turnover = warehouse.stage(TURNOVER_MART, repriced_df, changed_days)
        warehouse.publish(staged_rates, staged_rejects, staged_turnover)
        log.info(
            "write",
            mart=TURNOVER_MART.name,
            days=len(changed_days),
            rows=staged_turnover.metrics["rows"],
        )

    changed_df = _filter_changed_rows(repriced_df, _ROUBLE_TURNOVERS).withColumn(
        "old_currency_rk", col("currency_rk")
    )
    return join_exchange_rate(
        changed_df, old_rates_df, "on_date", prefix="old_"
    ).select(
        *TURNOVER_MART.key,
        "old_rate",
        "rate",
        *_old_column_names(_ROUBLE_TURNOVERS),
        *_ROUBLE_TURNOVERS,
    )


def _find_rate_change_days(
    old_rates_df: DataFrame, new_rates_df: DataFrame, days: Collection[date]
) -> list[date]:
    """Return the subset of ``days`` on which the old and new rates differ for any currency."""
    if not days:
        return []
    date_array = split(lit(",".join(day.isoformat() for day in days)), ",").cast(
        "array<date>"
    )
    currencies_df = new_rates_df.select(
        "currency_rk", col("currency_rk").alias("old_currency_rk")
    ).distinct()
    daily_rates_df = join_exchange_rate(
        currencies_df.withColumn("on_date", explode(date_array)),
        new_rates_df,
        "on_date",
    )
    comparison_df = join_exchange_rate(
        daily_rates_df, old_rates_df, "on_date", prefix="old_"
    )
    return collect_distinct_days(
        comparison_df.where(col("rate") != col("old_rate")), "on_date"
    )
