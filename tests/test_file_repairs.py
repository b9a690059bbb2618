"""Tests for delivery rollback and quarantine release. All data is synthetic, and some is intentionally malformed."""

from datetime import datetime

import pytest

from ledgermill import plans
from ledgermill.plans.file_repairs import REPAIRS_SCHEMA
from ledgermill.schemas import BALANCE_FEED, BALANCES, POSTINGS, QUARANTINE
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

POSTING_HEADER = "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK"
FILES = {
    "mon/ft_balance_f.csv": "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n"
    "31.12.2017;1;35;11\n31.12.2017;2;35;22\n31.12.2017;5;35;55\n31.12.2017;3;35;x\n31.12.2017;6",
    "mon/ft_posting_f.csv": f"{POSTING_HEADER}\n20.01.2018;1;2\nsome day;1;2",
    "mon/fixes/ft_posting_f.csv": f"ID;{POSTING_HEADER}\n4;21.01.2018;1;2",
    "month/ft_balance_f.csv": "ON_DATE;ACCOUNT_RK;BALANCE_OUT\n31.12.2017;1;111\n31.12.2017;3;333\nbad",
    "month/ft_posting_f.csv": f"{POSTING_HEADER}\n20.01.2018;1;2",
}


@pytest.fixture
def load(bank, tmp_path):
    folder = write_files(tmp_path / "in", FILES)

    def run_load():
        plans.load_csv_folder(bank, folder, on_error="quarantine")

    run_load()
    return run_load


def test_rollback_restores_overwritten_values_and_preserves_later_changes(
    spark, bank, load
):
    plans.upsert_balances(
        bank,
        make_df(
            spark,
            BALANCE_FEED,
            [(1, datetime(2018, 2, 1), "31.12.2017", "2", "36", "9")],
        ),
    )
    later_posting = collect_sorted_rows(bank.read(POSTINGS))[-1]
    for _ in range(2):
        plans.back_out_delivery(bank, "mon")
    load()
    later_balances = [
        (jan(0), 1, 34, 111.0),
        (jan(0), 2, 36, 9.0),
        (jan(0), 3, 35, 333.0),
    ]
    assert collect_sorted_rows(bank.read(BALANCES)) == [
        *later_balances,
        *small_bank.TABLES[BALANCES][3:],
    ]
    assert collect_sorted_rows(bank.read(POSTINGS)) == [
        *small_bank.TABLES[POSTINGS],
        later_posting,
    ]
    assert collect_sorted_rows(bank.read(QUARANTINE), "source", "position") == [
        ("month/ft_balance_f.csv", 4)
    ]
    assert "of=ft_posting_f removed=1 restored=1" in read_log_messages(bank)


def test_valid_repairs_keep_original_precedence_and_apply_once_on_retry(
    spark, bank, load
):
    repairs = [
        (1, "mon/ft_balance_f.csv", 5, None, "31.12.2017;3;99;1"),
        (2, "mon/ft_balance_f.csv", 5, None, "31.12.2017;3;36;33"),
        (3, "mon/ft_balance_f.csv", 6, "ON_DATE; account_rk", "31.12.2017;six"),
        (4, "mon/ft_balance_f.csv", 2, None, "31.12.2017;1;99;1"),
        (
            5,
            "mon/ft_posting_f.csv",
            3,
            f"DEBET_AMOUNT;{POSTING_HEADER}",
            "7;22.01.2018;1;2",
        ),
    ]
    repairs = make_df(spark, REPAIRS_SCHEMA, repairs)
    with pytest.raises(SimulatedCrash):
        plans.release_quarantine(CrashingWarehouse(bank, QUARANTINE), repairs)
    assert collect_sorted_rows(
        plans.release_quarantine(bank, repairs).drop("table_name")
    ) == [
        ("mon/ft_balance_f.csv", 5, 2, True, None, None),
        ("mon/ft_balance_f.csv", 6, 3, False, "unreadable", "account_rk"),
        ("mon/ft_posting_f.csv", 3, 5, True, None, None),
        ("month/ft_balance_f.csv", 4, None, False, "field_count", None),
    ]
    assert collect_sorted_rows(
        plans.release_quarantine(bank, repairs), "line_no", "released"
    ) == [(4, False), (6, False)]
    balances_df = bank.read(BALANCES).where("account_rk IN (1, 3)")
    assert collect_sorted_rows(balances_df) == [
        (jan(0), 1, 35, 111.0),
        (jan(0), 3, 36, 333.0),
    ]
    assert collect_sorted_rows(plans.posting_control_totals(bank))[-1] == (
        jan(22),
        1,
        1,
        0,
        7,
    )
    assert "released=2 held=2" in read_log_messages(
        bank
    ) and "power cut" in read_log_messages(bank, "ERROR")
