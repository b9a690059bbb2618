from datetime import datetime

import pytest

from ledgermill import Period, plans
from ledgermill.operators.balances import daily_balance, running_balances
from ledgermill.plans import CheckFailed
from ledgermill.plans.marts import find_first_stale_day
from ledgermill.plans.writes import stage_upsert
from ledgermill.queries import steps
from ledgermill.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    BALANCES,
    F101,
    POSTING_FEED,
    POSTINGS,
    RATES,
    TURNOVER_MART,
)
from ledgermill.sources.books import Extract
from ledgermill.sources.scratch import materialize
from tests import small_bank
from tests.helpers import (
    SimulatedCrash,
    CrashingWarehouse,
    make_df,
    jan,
    read_log_messages,
    collect_sorted_rows,
    write_files,
)
from tests.small_bank import JANUARY


def read_closing_balances(warehouse):
    return collect_sorted_rows(warehouse.read(BALANCE_MART, [jan(31)]))


def test_build_daily_marts_matches_expected_rows_and_is_idempotent(bank):
    for _ in range(2):
        plans.build_daily_marts(bank, JANUARY)
        assert collect_sorted_rows(bank.read(TURNOVER_MART)) == small_bank.TURNOVERS
        assert read_closing_balances(bank) == small_bank.CLOSING_BALANCES
        assert bank.read(BALANCE_MART).count() == 4 + 4 * 31


def test_running_balances_match_day_by_day_calculation(spark, untidy_books):
    period = Period(jan(1), jan(10))
    accounts = Extract(spark, untidy_books).read(ACCOUNTS)
    opening = materialize(steps.opening_balances(spark, untidy_books), "opening")
    turnover = materialize(
        steps.rouble_turnovers(spark, untidy_books, period), "turnover"
    )
    expected, previous = [], opening
    for day in period:
        previous = materialize(daily_balance(previous, turnover, accounts, day), "day")
        expected += collect_sorted_rows(previous)
    assert (
        collect_sorted_rows(running_balances(opening, turnover, accounts, period))
        == expected
    )


def test_balance_resets_after_version_gap_and_carries_forward_for_unknown_account_type(
    spark,
):
    accounts = [
        (jan(1), jan(2), 1, "1", "А"),
        (jan(4), jan(4), 1, "1", "П"),
        (jan(5), jan(9), 1, "1", "A"),
    ]
    turnover = make_df(
        spark, TURNOVER_MART, [(jan(day), 1, 0, 0, 5, 5) for day in (1, 3, 4, 5)]
    )
    opening = make_df(spark, BALANCE_MART, [(jan(0), 1, 100, 100)])
    balances = running_balances(
        opening, turnover, make_df(spark, ACCOUNTS, accounts), Period(jan(1), jan(5))
    )
    assert collect_sorted_rows(balances, "on_date", "balance_out") == [
        (jan(1), 105),
        (jan(2), 105),
        (jan(4), -5),
        (jan(5), -5),
    ]


def test_resume_starts_from_first_incomplete_day(bank):
    plans.build_daily_marts(bank, Period(jan(1), jan(8)))
    plans.close_one_day(bank, jan(9))
    completed_partitions = set(bank.folders(BALANCE_MART))
    with pytest.raises(SimulatedCrash):
        plans.close_one_day(CrashingWarehouse(bank, BALANCE_MART), jan(10))

    assert plans.resume_daily_marts(bank, JANUARY) == Period(jan(10), jan(31))
    assert read_closing_balances(bank) == small_bank.CLOSING_BALANCES
    assert completed_partitions < set(bank.folders(BALANCE_MART))
    assert "step=failed" in read_log_messages(
        bank
    ) and "step=resume" in read_log_messages(bank)
    assert plans.resume_daily_marts(bank, JANUARY) is None


def test_rebuilding_day_invalidates_later_days(bank):
    plans.build_daily_marts(bank, JANUARY)
    plans.close_one_day(bank, jan(20))
    assert plans.resume_daily_marts(bank, Period(jan(25), jan(31))) == Period(
        jan(21), jan(31)
    )


def test_rebuild_uses_corrected_opening_balances(spark, bank):
    plans.build_daily_marts(bank, JANUARY)
    plans.truncate_reload(
        bank, BALANCES, make_df(spark, BALANCES, [(jan(0), 1, 34, 1.0)])
    )
    plans.build_daily_marts(bank, JANUARY)
    assert read_closing_balances(bank)[0] == (jan(31), 1, 401, 401)


def test_late_postings_and_opening_balances_invalidate_marts_but_compaction_does_not(
    bank, tmp_path
):
    plans.build_daily_marts(bank, JANUARY)
    late_postings_csv = "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT\n20.01.2018;2;1;5;5"
    for subdir in "ab":
        plans.load_csv_folder(
            bank,
            write_files(tmp_path, {f"{subdir}/ft_posting_f.csv": late_postings_csv}),
        )
    assert plans.resume_daily_marts(bank, JANUARY) == Period(jan(20), jan(31))
    assert read_closing_balances(bank)[0] == (jan(31), 1, 1410, 1410)

    plans.compact_table(bank, POSTINGS)
    assert len(bank.folders(POSTINGS)) == 1
    assert find_first_stale_day(bank, JANUARY) is None

    plans.load_csv_folder(
        bank,
        write_files(tmp_path, {"ft_balance_f.csv": "ON_DATE;ACCOUNT_RK\n31.12.2017;4"}),
    )
    assert find_first_stale_day(bank, Period.day(jan(31))) == jan(1)


def test_verify_marts_detects_stale_days_after_account_changes(spark, bank):
    plans.build_daily_marts(bank, JANUARY)
    assert plans.verify_marts(bank, JANUARY).count() == 0

    first, *others = small_bank.TABLES[ACCOUNTS]
    versions_with_gap = [(jan(1), jan(29), *first[2:]), (jan(31), jan(31), *first[2:])]
    new_account = (jan(31), jan(31), 5, *first[3:])
    plans.truncate_reload(
        bank,
        ACCOUNTS,
        make_df(spark, ACCOUNTS, [*versions_with_gap, *others, new_account]),
    )
    assert collect_sorted_rows(plans.verify_marts(bank, JANUARY)) == [
        ("dm_account_balance_f", jan(30), 0, 1, 0),
        ("dm_account_balance_f", jan(31), 1, 0, 1),
    ]


def test_missing_opening_balances_require_allow_empty(bank):
    with pytest.raises(CheckFailed, match="no balances for 2018-01-08"):
        plans.close_one_day(bank, jan(9))
    plans.close_one_day(bank, jan(9), allow_empty=True)
    assert collect_sorted_rows(bank.read(BALANCE_MART))[0] == (jan(9), 1, 400, 400)


def test_data_quality_checks_only_warn_unless_listed_in_fail_on(spark, bank):
    valid_accounts = small_bank.TABLES[ACCOUNTS][1:3]
    unknown_type_account = (jan(1), jan(31), 4, "30110", "A", 34, "643")
    plans.truncate_reload(
        bank,
        ACCOUNTS,
        make_df(spark, ACCOUNTS, [*valid_accounts, unknown_type_account]),
    )
    plans.truncate_reload(bank, RATES, make_df(spark, RATES, []))
    with pytest.raises(CheckFailed, match="2 rows with missing_rates"):
        plans.build_daily_marts(bank, JANUARY, fail_on=["missing_rates"])
    assert bank.read(TURNOVER_MART).count() == 0

    plans.build_daily_marts(bank, JANUARY)
    for warning in ("unknown_accounts=1", "missing_rates=2", "unknown_types=31"):
        assert warning in read_log_messages(bank, "WARNING")


def test_resume_applies_late_postings_after_crash_before_mart_rebuild(spark, bank):
    plans.build_daily_marts(bank, JANUARY)
    late_postings = make_df(
        spark,
        POSTING_FEED,
        [(1, datetime(2018, 2, 3), "30.01.2018", "2", "1", "10", "10")],
    )
    with pytest.raises(SimulatedCrash):
        plans.rerun_backdated_postings(
            CrashingWarehouse(bank, POSTINGS, after=True), late_postings, JANUARY
        )
    assert plans.resume_daily_marts(bank, JANUARY) == Period(jan(30), jan(31))
    assert read_closing_balances(bank)[:2] == [
        (jan(31), 1, 1410, 1410),
        (jan(31), 2, 2094, 2094),
    ]


def test_rate_correction_rewrites_only_affected_partitions(bank, tmp_path):
    plans.build_daily_marts(bank, JANUARY)
    original_partitions = set(bank.folders(TURNOVER_MART))
    correction = "DATA_ACTUAL_DATE;CURRENCY_RK;REDUCED_COURCE\n10.01.2018;35;60"
    folder = write_files(tmp_path, {"md_exchange_rate_d.csv": correction})
    assert collect_sorted_rows(plans.reprice_after_rate_files(bank, folder)) == [
        (jan(10), 3, 58.5, 60, 234, 0, 240, 0)
    ]
    assert collect_sorted_rows(bank.read(TURNOVER_MART))[3] == (
        jan(10),
        3,
        4,
        240,
        0,
        0,
    )
    assert [
        folder[-10:]
        for folder in original_partitions & set(bank.folders(TURNOVER_MART))
    ] == ["2018-01-09"]
    plans.resume_daily_marts(bank, JANUARY)
    assert read_closing_balances(bank)[2] == (jan(31), 3, 8, 444)


def test_retrying_late_postings_does_not_create_duplicates(spark, bank):
    plans.build_daily_marts(bank, JANUARY)
    late_postings = make_df(
        spark,
        POSTING_FEED,
        [(1, datetime(2018, 2, 3), "31.01.2018", "2", "1", "10", "10")],
    )
    with pytest.raises(SimulatedCrash):
        plans.rerun_backdated_postings(
            CrashingWarehouse(bank, BALANCE_MART), late_postings, JANUARY
        )
    changed_balances = plans.rerun_backdated_postings(bank, late_postings, JANUARY)
    assert collect_sorted_rows(changed_balances) == [
        (jan(31), 1, 1400, 1400, 1410, 1410),
        (jan(31), 2, 2084, 2084, 2094, 2094),
    ]
    assert bank.read(POSTINGS).count() == 5


def test_data_quality_checks_apply_to_opening_balances(spark, bank):
    plans.truncate_reload(
        bank,
        RATES,
        make_df(spark, RATES, [(jan(1), None, small_bank.DOLLAR, 57.0, "840")]),
    )
    with pytest.raises(
        CheckFailed, match="1 rows with unknown_accounts and 1 rows with missing_rates"
    ):
        plans.build_daily_marts(
            bank, JANUARY, fail_on=["missing_rates", "unknown_accounts"]
        )
    assert "missing_rates=1" in read_log_messages(bank, "WARNING")
    assert bank.read(BALANCE_MART).count() == 0


@pytest.mark.parametrize(
    "table, row, first_day, openings",
    [
        (POSTINGS, (5, jan(15), 2, 1, 10.0, 10.0), jan(15), [1410, 684, 2094]),
        (
            RATES,
            (jan(10), None, small_bank.DOLLAR, 60.0, "840"),
            jan(10),
            [1400, 678, 2084],
        ),
        (
            ACCOUNTS,
            (jan(5), jan(31), 1, "30102810000000000001", "П", 34, "643"),
            jan(5),
            [600, 684, 2084],
        ),
    ],
    ids=["posting", "rate", "account"],
)
def test_f101_does_not_use_stale_opening_balances(
    spark, bank, table, row, first_day, openings
):
    plans.build_daily_marts(bank, Period(jan(1), jan(20)))
    bank.publish(
        stage_upsert(
            bank, table, make_df(spark, table, [row]).selectExpr("*", "1 AS seq")
        )
    )
    assert find_first_stale_day(bank, JANUARY) == first_day
    plans.build_f101(bank, Period(jan(21), jan(31)))
    assert [
        total
        for _, total in collect_sorted_rows(
            bank.read(F101), "ledger_account", "balance_in_total"
        )
    ] == openings
