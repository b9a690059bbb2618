from datetime import date
from random import Random

import pytest

from ledgermill import Period
from ledgermill.operators.lookups import join_account_version, join_exchange_rate
from ledgermill.operators.versions import (
    compact_history,
    resolve_validity_spans,
    explode_spans_to_days,
    find_version_issues,
    versions_on_date,
)
from ledgermill.schemas import ACCOUNTS, RATES
from tests import odd_books
from tests.helpers import make_df, jan, collect_sorted_rows

DAYS = Period(jan(-50), jan(150))


@pytest.fixture(scope="module")
def rates():
    """Return rate histories of 1 to 90 versions per currency, with a distinct rate for each version in a history."""
    rng = Random(7)
    return [
        (start, end, currency, float(version_index + 2), None)
        for currency, n_versions in enumerate([1, 2, 3, 5, 8, 20, 90])
        for version_index, (start, end) in enumerate(
            odd_books.random_validity_intervals(rng, n_versions)
        )
    ]


def rate_on(rates, currency, day):
    effective_versions = [
        row
        for row in rates
        if row[2] == currency and row[0] <= day <= (row[1] or date.max)
    ]
    return max(effective_versions)[3] if effective_versions else None


def test_validity_spans_match_effective_version_for_each_day(spark, rates):
    spans = resolve_validity_spans(
        make_df(spark, RATES, rates), RATES, ["reduced_cource"], DAYS
    )
    expected = [
        (day, currency, rate_on(rates, currency, day))
        for day in DAYS
        for currency in range(7)
    ]
    assert collect_sorted_rows(explode_spans_to_days(spans)) == [
        row for row in expected if row[2]
    ]


@pytest.mark.parametrize("period", [DAYS, None])
def test_rate_lookup_does_not_drop_or_duplicate_facts(spark, rates, period):
    days = list(period or [*DAYS, date.min, date(2100, 1, 1), date.max])
    fact_rows = [(day, currency) for day in days for currency in [*range(8), None]] * 2
    facts_df = make_df(spark, "day date, currency_rk bigint", fact_rows)
    joined_rows = join_exchange_rate(
        facts_df, make_df(spark, RATES, rates), "day", period
    ).collect()
    assert len(joined_rows) == len(fact_rows)
    for day, currency, rate, is_rate_missing in joined_rows:
        expected = rate_on(rates, currency, day)
        assert (rate, is_rate_missing) == (expected or 1, expected is None)


def test_older_version_applies_again_after_nested_version_expires(spark):
    versions = make_df(
        spark,
        RATES,
        [(jan(1), None, 1, 1.0), (jan(5), jan(20), 1, 2.0), (jan(8), jan(9), 1, 3.0)],
    )
    assert collect_sorted_rows(
        resolve_validity_spans(versions, RATES, ["reduced_cource"]).drop("currency_rk")
    ) == [
        (jan(1), jan(4), 1.0),
        (jan(5), jan(7), 2.0),
        (jan(8), jan(9), 3.0),
        (jan(10), jan(20), 2.0),
        (jan(21), date.max, 1.0),
    ]
    assert collect_sorted_rows(
        versions_on_date(versions, RATES, jan(10)), "reduced_cource"
    ) == [(2.0,)]


def test_anti_join_returns_facts_without_effective_account_version(spark):
    accounts = make_df(spark, ACCOUNTS, [(jan(2), jan(3), 1, "30102", "А", 34, "643")])
    facts = make_df(
        spark,
        "day date, account_rk bigint",
        [*((jan(day), 1) for day in range(1, 5)), (jan(2), 2)],
    )
    unmatched_df = join_account_version(facts, accounts, "day", how="left_anti")
    assert collect_sorted_rows(unmatched_df) == [(jan(1), 1), (jan(2), 2), (jan(4), 1)]
    assert collect_sorted_rows(
        join_account_version(facts, accounts, "day", how="inner"), "day"
    ) == [(jan(2),), (jan(3),)]


def test_compact_history_removes_overlaps_and_is_idempotent(spark):
    compacted_df = compact_history(
        make_df(spark, ACCOUNTS, odd_books.generate_tables(seed=4)[ACCOUNTS]), ACCOUNTS
    )
    assert set(
        collect_sorted_rows(find_version_issues(compacted_df, ACCOUNTS), "issue")
    ) == {("gap",)}
    assert collect_sorted_rows(
        compact_history(compacted_df, ACCOUNTS)
    ) == collect_sorted_rows(compacted_df)


def test_resolve_validity_spans_scales_to_deeply_nested_history(spark):
    n = 20_000
    nested_versions = spark.range(n).selectExpr(
        "date_add(DATE '1900-01-01', int(id)) AS data_actual_date",
        f"date_add(DATE '1900-01-01', {2 * n - 2} - int(id)) AS data_actual_end_date",
        "1L AS currency_rk",
        "double(id) AS reduced_cource",
    )
    spans = collect_sorted_rows(
        resolve_validity_spans(nested_versions, RATES, ["reduced_cource"]),
        "valid_from",
        "reduced_cource",
    )
    assert [rate for _, rate in spans] == [*range(n), *reversed(range(n - 1))]


def test_rate_overflow_raises_only_when_rate_is_used(spark):
    rates = make_df(
        spark, RATES, [(jan(1), None, 1, 2.0, None), (jan(1), None, 2, 1e6, None)]
    )
    facts = make_df(spark, "day date, currency_rk bigint", [(jan(1), 1), (jan(1), 2)])
    assert collect_sorted_rows(
        join_exchange_rate(facts.where("currency_rk = 1"), rates, "day")
    ) == [(jan(1), 1, 2, False)]
    with pytest.raises(Exception, match="OUT_OF_RANGE|does not fit"):
        join_exchange_rate(facts, rates, "day").collect()
