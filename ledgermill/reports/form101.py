"""Form 101 and its supporting schedules, computed directly from the detail tables.

Nothing is persisted, and daily balance rows are generated only for period boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    date_add,
    date_sub,
    get,
    grouping_id,
    inline,
    lit,
    struct,
)

from ledgermill.functions import in_period, signed_by_type, sum_money, to_money
from ledgermill.operators.balances import (
    balance_spans,
    seed_balances,
    expand_spans_to_days,
)
from ledgermill.operators.form101 import (
    balance_days,
    f101_accounts,
    f101_report,
    join_chart_hierarchy,
)
from ledgermill.operators.lookups import CHART_HIERARCHY
from ledgermill.operators.merge import upsert_by_key
from ledgermill.operators.turnover import (
    add_turnovers,
    aggregate_daily_turnover,
    convert_turnover_to_roubles,
)
from ledgermill.operators.validation import filter_valid_rows, validate_feed
from ledgermill.periods import Period
from ledgermill.schemas import (
    ACCOUNTS,
    BALANCE_FEED,
    BALANCE_MART,
    BALANCES,
    CHART,
    F101_FIGURES,
    F101_MEASURES,
    POSTING_FEED,
    POSTINGS,
    RATES,
)
from ledgermill.sources.books import DataSource, Extract, open_data_source

_TOTAL_COLUMNS = [f"{figure}_total" for figure in F101_FIGURES]


def compute_report_marts(
    data_source: DataSource,
    periods: Sequence[Period],
    daily: DataFrame | None = None,
    supplied: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Compute the balance and turnover mart rows required for ``periods``.

    If given, ``daily`` overrides the daily turnover and ``supplied`` overrides the opening balances.
    """
    date_range = Period.covering(periods)
    accounts = data_source.read(ACCOUNTS)
    rates = data_source.read(RATES)
    daily = (
        aggregate_daily_turnover(data_source.read(POSTINGS, date_range))
        if daily is None
        else daily
    )
    supplied = (
        data_source.read(BALANCES, [date_range.opening_date])
        if supplied is None
        else supplied
    )
    turnover = convert_turnover_to_roubles(daily, accounts, rates, date_range)
    opening = seed_balances(supplied, rates, date_range.opening_date)
    rolled_forward = expand_spans_to_days(
        balance_spans(opening, turnover, accounts, date_range), balance_days(periods)
    )
    return opening.unionByName(rolled_forward.select(*BALANCE_MART.columns)), turnover


def _build_report(
    data_source: DataSource, periods: Sequence[Period], **overrides: DataFrame
) -> DataFrame:
    return f101_report(
        *compute_report_marts(data_source, periods, **overrides),
        data_source.read(ACCOUNTS),
        data_source.read(CHART),
        periods,
    )


def form_101(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Return the opening balance, turnovers and closing balance by chapter, ledger account and type."""
    return _build_report(open_data_source(spark, path), [period])


def f101_account_detail(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Return Form 101 figures per account. ``unexplained`` is the balance change minus net turnover."""
    data_source = open_data_source(spark, path)
    detail = f101_accounts(
        *compute_report_marts(data_source, [period]),
        data_source.read(ACCOUNTS),
        [period],
    )
    net_turnover = signed_by_type(
        col("characteristic"), col("turn_deb") - col("turn_cre")
    )
    return join_chart_hierarchy(detail, data_source.read(CHART), [period]).select(
        "account_rk",
        "account_number",
        "chapter",
        "ledger_account",
        "characteristic",
        "is_rouble",
        *F101_FIGURES,
        to_money(col("balance_out") - col("balance_in") - net_turnover).alias(
            "unexplained"
        ),
    )


def f101_hierarchy_totals(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Roll up subtotals per characteristic at four levels: three-digit account, section, chapter and bank."""
    data_source = open_data_source(spark, path)
    report = join_chart_hierarchy(
        _build_report(data_source, [period]).drop("chapter"),
        data_source.read(CHART),
        [period],
    )
    levels = ("bank", "chapter", "section", "ledger1")
    grouping_sets = [
        ["characteristic", *CHART_HIERARCHY[:depth]] for depth in range(len(levels))
    ]
    level = get(lit(list(levels)), len(CHART_HIERARCHY) - bit_count(grouping_id()))
    totals = report.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        level.alias("level"),
        count(lit(1)).alias("n_ledger_accounts"),
        *(sum_money(col(name)).alias(name) for name in _TOTAL_COLUMNS),
    )
    return totals.select(
        "level", *grouping_sets[-1], "n_ledger_accounts", *_TOTAL_COLUMNS
    )


def f101_control_breaks(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Return the failed reconciliation checks for the monthly reports.

    ``equation``: a row's opening balance plus net turnover must equal its closing balance.
    ``continuity``: each month's opening balance must equal the previous month's closing balance,
    with missing rows treated as zero.
    """
    opening, debit, credit, closing = (col(name) for name in _TOTAL_COLUMNS)
    expected_closing = to_money(
        opening + signed_by_type(col("characteristic"), debit - credit)
    )

    def build_entry(
        month: Column,
        control: str,
        expected: Column | None = None,
        actual: Column | None = None,
    ) -> Column:
        values = {
            "from_date": month,
            "control": control,
            "expected": expected,
            "actual": actual,
        }
        return struct(*(lit(value).alias(name) for name, value in values.items()))

    control_entries = array(
        build_entry(col("from_date"), "equation", expected_closing, closing),
        build_entry(col("from_date"), "continuity", actual=opening),
        build_entry(date_add("to_date", 1), "continuity", expected=closing),
    )
    has_both_months = in_period(col("from_date"), period) & in_period(
        date_sub("from_date", 1), period
    )
    controls = (
        _build_report(open_data_source(spark, path), period.months())
        .select("ledger_account", "characteristic", inline(control_entries))
        .where((col("control") == "equation") | has_both_months)
        .groupBy("from_date", "ledger_account", "characteristic", "control")
        .agg(*(sum_money(col(name)).alias(name) for name in ("expected", "actual")))
    )
    difference = col("actual") - col("expected")
    return controls.where(difference != 0).withColumn(
        "difference", to_money(difference)
    )


def f101_restatement(
    spark: SparkSession, path: str, period: Period, feeds: str | None = None
) -> DataFrame:
    """Return the Form 101 figures that change when the posting and balance feeds are applied.

    ``feeds`` is the folder containing both feeds and defaults to ``path``.
    """
    data_source = open_data_source(spark, path)
    feed_source = Extract(spark, feeds or path)
    late_postings, corrected_balances = (
        filter_valid_rows(validate_feed(feed_source.read(feed), feed))
        for feed in (POSTING_FEED, BALANCE_FEED)
    )
    restated = _build_report(
        data_source,
        [period],
        daily=add_turnovers(
            aggregate_daily_turnover(data_source.read(POSTINGS, period)),
            aggregate_daily_turnover(late_postings, period),
        ),
        supplied=upsert_by_key(
            data_source.read(BALANCES, [period.opening_date]),
            corrected_balances,
            BALANCES,
        ),
    )
    key_columns = ["ledger_account", "characteristic"]
    old = _build_report(data_source, [period]).unpivot(
        key_columns, list(F101_MEASURES), "measure", "old_value"
    )
    new = restated.unpivot(key_columns, list(F101_MEASURES), "measure", "new_value")
    difference = col("new_value") - col("old_value")
    return (
        old.join(new, [*key_columns, "measure"])
        .where(difference != 0)
        .withColumn("difference", to_money(difference))
    )
