"""Build the two daily marts: turnover and closing balances per account."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull

from ledgermill.errors import CheckFailed
from ledgermill.functions import ASSET, LIABILITY, is_rouble
from ledgermill.operators.balances import (
    daily_balance,
    running_balances,
    with_rouble_balance,
)
from ledgermill.operators.skew import prepare_for_skew_join
from ledgermill.operators.turnover import (
    aggregate_daily_turnover,
    convert_turnover_to_roubles,
)
from ledgermill.periods import Period
from ledgermill.plans.writes import run_concurrently
from ledgermill.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    BALANCES,
    CURRENCIES,
    POSTINGS,
    RATES,
    TURNOVER_MART,
)
from ledgermill.sources.etl_log import RunLog
from ledgermill.sources.scratch import cached
from ledgermill.sources.warehouse import ALL_ROWS, Change, Warehouse

# Data quality checks, counted in mart rows. Each logs a warning, or fails the job if listed in ``fail_on``.
CHECKS = ("unknown_accounts", "missing_rates", "unknown_types")

# Metadata key for the days on which the balance mart holds supplied balances rather than computed ones.
_SEEDED_DAYS_KEY = "seeded_balance_days"
_ONE_DAY = timedelta(days=1)
# Rows per task: fewer would produce small files (one per task and day), and more would spill during the sort.
_LEAST_TASK_ROWS = 300_000
_MOST_TASK_ROWS = 2_500_000


def _get_seeded_days(warehouse: Warehouse) -> set[date]:
    return {date.fromisoformat(day) for day in warehouse.mark(_SEEDED_DAYS_KEY, [])}


def _report_checks(log: RunLog, change: Change, fail_on: Collection[str]) -> None:
    counts = {name: change.metrics[name] for name in CHECKS if name in change.metrics}
    log.warn_of(**counts)
    failures = [
        f"{count} rows with {name}"
        for name, count in counts.items()
        if count and name in fail_on
    ]
    if failures:
        raise CheckFailed(f"{change.spec.name} has " + " and ".join(failures))
    log.info("write", mart=change.spec.name, rows=change.metrics["rows"])


def estimate_account_partitions(warehouse: Warehouse, n_rows: int) -> int:
    """Estimate the partition count for repartitioning ``n_rows`` by account. Each account has at most one row per day."""
    parallelism = min(
        n_rows // _LEAST_TASK_ROWS, warehouse.spark.sparkContext.defaultParallelism
    )
    return max(parallelism, n_rows // _MOST_TASK_ROWS + 1)


def is_small(n_rows: int) -> bool:
    """Return whether the output is small enough to rebalance by day. Larger outputs are written without a shuffle."""
    return n_rows <= _MOST_TASK_ROWS


def estimate_mart_rows(warehouse: Warehouse, period: Period) -> int:
    """Return an upper estimate of the row count of both marts in ``period``."""
    return (
        warehouse.read(ACCOUNTS).count() * len(period)
        + warehouse.read(POSTINGS, period).count()
    )


def sort_for_compression(mart: DataFrame) -> DataFrame:
    """Sort each partition by date and account to improve compression."""
    return mart.sortWithinPartitions("on_date", "account_rk")


def stage_turnover(
    warehouse: Warehouse,
    log: RunLog,
    postings: DataFrame,
    period: Period | None,
    fail_on: Collection[str] = (),
) -> Change:
    """Compute turnover from ``postings`` and stage it to overwrite ``period``, or the whole mart if it is None."""
    return _stage_converted_turnover(
        warehouse,
        log,
        _convert_to_roubles(
            warehouse, aggregate_daily_turnover(postings, period), period
        ),
        period,
        fail_on,
    )


def _convert_to_roubles(
    warehouse: Warehouse, daily_turnover: DataFrame, period: Period | None
) -> DataFrame:
    return convert_turnover_to_roubles(
        daily_turnover,
        warehouse.read(ACCOUNTS),
        warehouse.read(RATES),
        period,
        ["currency_code"],
    )


def _stage_converted_turnover(
    warehouse: Warehouse,
    log: RunLog,
    turnover: DataFrame,
    period: Period | None,
    fail_on: Collection[str],
    rebalance: bool = True,
) -> Change:
    change = warehouse.stage(
        TURNOVER_MART,
        turnover,
        period or ALL_ROWS,
        rebalance=rebalance,
        unknown_accounts=count_if(isnull("currency_rk")),
        missing_rates=count_if(col("rate_missing") & ~is_rouble(col("currency_code"))),
    )
    _report_checks(log, change, fail_on)
    return change


def build_turnover_mart(
    warehouse: Warehouse,
    period_or_day: Period | date | None = None,
    fail_on: Collection[str] = (),
) -> None:
    """Write daily turnover per account for a date, a period or (by default) all dates."""
    period = (
        Period.day(period_or_day) if isinstance(period_or_day, date) else period_or_day
    )
    with RunLog(warehouse, TURNOVER_MART.name, period=period or "all") as log:
        warehouse.publish(
            stage_turnover(
                warehouse, log, warehouse.read(POSTINGS, period), period, fail_on
            )
        )


def build_daily_marts(
    warehouse: Warehouse,
    period: Period,
    allow_empty: bool = False,
    fail_on: Collection[str] = (),
) -> None:
    """Write turnover and closing balances for every day of ``period``.

    Balances roll forward from the mart's previous day. If that day is stale, the build starts at the
    first stale day; all other days are unchanged. If the previous day has not been computed, the mart
    is seeded with the balances supplied for it. The build fails if there are none, unless
    ``allow_empty`` is set, in which case all accounts start from zero.
    """
    with RunLog(warehouse, BALANCE_MART.name, period=period) as log:
        first_stale_day = find_first_stale_day(warehouse, period)
        if first_stale_day and first_stale_day < period.start:
            period = Period(first_stale_day, period.end)
            log.warning("extend", outdated_from=first_stale_day)
        _build_daily_marts(warehouse, log, period, allow_empty, fail_on)


def close_one_day(
    warehouse: Warehouse,
    day: date,
    allow_empty: bool = False,
    fail_on: Collection[str] = (),
) -> None:
    """Run the nightly incremental build, reading only this day's postings and the previous day's balances."""
    build_daily_marts(warehouse, Period.day(day), allow_empty, fail_on)


def resume_daily_marts(
    warehouse: Warehouse,
    period: Period,
    allow_empty: bool = False,
    fail_on: Collection[str] = (),
) -> Period | None:
    """Build both marts from the first missing or stale day. Return the period built, or None if up to date."""
    first_stale_day = find_first_stale_day(warehouse, period)
    if first_stale_day is None:
        return None
    remaining_period = Period(first_stale_day, period.end)
    with RunLog(warehouse, BALANCE_MART.name, period=period) as log:
        log.info("resume", period=remaining_period, days=len(remaining_period))
        _build_daily_marts(warehouse, log, remaining_period, allow_empty, fail_on)
    return remaining_period


def find_first_stale_day(warehouse: Warehouse, period: Period) -> date | None:
    """Return the first day that is missing from the marts or was built before one of its inputs last changed.

    The day may precede ``period``, whose opening balances depend on earlier days. Only metadata is read.
    """
    tables = (BALANCES, ACCOUNTS, RATES, TURNOVER_MART, BALANCE_MART)
    (
        supplied_version,
        accounts_version,
        rates_version,
        turnover_version,
        balances_version,
    ) = map(warehouse.changed_at, tables)
    seeded_days = _get_seeded_days(warehouse)
    fresh_turnover_days = get_fresh_turnover_days(warehouse)
    computed_days = (
        warehouse.days(TURNOVER_MART) & warehouse.days(BALANCE_MART)
    ) - seeded_days

    def is_fresh(day: date) -> bool:
        prev_day = day - _ONE_DAY
        input_versions = [
            turnover_version(day),
            accounts_version(day),
            rates_version(day),
            balances_version(prev_day),
            supplied_version(prev_day) if prev_day in seeded_days else 0,
        ]
        return (
            day in computed_days
            and day in fresh_turnover_days
            and max(input_versions) <= balances_version(day)
        )

    start = period.start
    while start - _ONE_DAY in computed_days:
        start -= _ONE_DAY
    return next((day for day in Period(start, period.end) if not is_fresh(day)), None)


def get_fresh_turnover_days(warehouse: Warehouse) -> set[date]:
    """Return the turnover mart days that were built after their postings, accounts and rates last changed."""
    mart_version, *input_versions = map(
        warehouse.changed_at, (TURNOVER_MART, POSTINGS, ACCOUNTS, RATES)
    )
    return {
        day
        for day in warehouse.days(TURNOVER_MART)
        if all(version(day) <= mart_version(day) for version in input_versions)
    }


def _build_daily_marts(
    warehouse: Warehouse,
    log: RunLog,
    period: Period,
    allow_empty: bool,
    fail_on: Collection[str],
) -> None:
    """Repartition daily turnover by account once, then convert it and compute balances without another shuffle."""
    seeded_days = _get_seeded_days(warehouse)
    n_rows = estimate_mart_rows(warehouse, period)
    n_partitions = estimate_account_partitions(warehouse, n_rows)
    rebalance_by_day = is_small(n_rows)
    with cached(
        aggregate_daily_turnover(warehouse.read(POSTINGS, period), period).repartition(
            n_partitions, "account_rk"
        )
    ) as daily_turnover:
        # Spark only reuses the partitioning of a cached DataFrame once it has been materialized.
        daily_turnover.count()
        converted_turnover = _convert_to_roubles(warehouse, daily_turnover, period)
        writes = [
            partial(
                _stage_converted_turnover,
                warehouse,
                log,
                sort_for_compression(converted_turnover),
                period,
                fail_on,
                rebalance_by_day,
            )
        ]
        if period.opening_date not in warehouse.days(BALANCE_MART) - seeded_days:
            writes.append(
                partial(
                    _stage_seed,
                    warehouse,
                    log,
                    period.opening_date,
                    allow_empty,
                    fail_on,
                )
            )
            seeded_days.add(period.opening_date)
        turnover_change, *seed_changes = run_concurrently(warehouse, *writes)
        warehouse.publish(turnover_change)

        opening = (
            warehouse.read_staged(seed_changes[0])
            if seed_changes
            else warehouse.read(BALANCE_MART, [period.opening_date])
        )
        inputs = (opening, converted_turnover, warehouse.read(ACCOUNTS))
        is_one_day = len(period) == 1
        balances = (
            daily_balance(*inputs, period.start)
            if is_one_day
            else running_balances(*inputs, period, n_partitions)
        )
        balance_change = warehouse.stage(
            BALANCE_MART,
            balances if is_one_day else sort_for_compression(balances),
            period,
            rebalance=rebalance_by_day or is_one_day,
            unknown_types=count_if(~col("char_type").isin(ASSET, LIABILITY)),
        )
    _report_checks(log, balance_change, fail_on)
    warehouse.publish(
        *seed_changes,
        balance_change,
        marks={
            _SEEDED_DAYS_KEY: sorted(
                day.isoformat() for day in seeded_days - set(period)
            )
        },
    )


def _stage_seed(
    warehouse: Warehouse,
    log: RunLog,
    day: date,
    allow_empty: bool,
    fail_on: Collection[str],
) -> Change:
    """Stage the balances supplied for ``day`` as the mart's opening balances.

    An opening balance may predate its account's first version, so an account with any version counts as known.
    """
    period = Period.day(day)
    accounts = warehouse.read(ACCOUNTS)
    currency_codes = accounts.unionByName(
        warehouse.read(CURRENCIES), allowMissingColumns=True
    )
    rouble_keys = (
        currency_codes.where(is_rouble(col("currency_code")))
        .selectExpr("currency_rk", "true AS in_roubles")
        .distinct()
    )
    known_accounts = accounts.selectExpr("account_rk", "true AS is_known").distinct()
    supplied_balances = with_rouble_balance(
        warehouse.read(BALANCES, period), warehouse.read(RATES), period
    )
    seed_change = warehouse.stage(
        BALANCE_MART,
        supplied_balances.join(known_accounts, "account_rk", "left").join(
            prepare_for_skew_join(rouble_keys, "currency_rk"), "currency_rk", "left"
        ),
        period,
        unknown_accounts=count_if(isnull("is_known")),
        missing_rates=count_if(col("rate_missing") & isnull("in_roubles")),
    )
    if not seed_change.metrics["rows"] and not allow_empty:
        raise CheckFailed(
            f"there are no balances for {day}, neither computed nor supplied"
        )
    log.info("seed", day=day)
    _report_checks(log, seed_change, fail_on)
    return seed_change
