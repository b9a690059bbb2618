"""Tests for CSV loading. All file contents are synthetic, and some are intentionally malformed."""

import pytest
from pyspark.errors import AnalysisException

from ledgermill import plans
from ledgermill.reports.runs import etl_run_summary
from ledgermill.schemas import BALANCES, CURRENCIES, POSTINGS, QUARANTINE
from tests import small_bank
from tests.helpers import (
    SimulatedCrash,
    CrashingWarehouse,
    jan,
    read_log_messages,
    collect_sorted_rows,
    write_files,
)

POSTING_HEADER = "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;DEBET_AMOUNT"
BALANCE_FILES = {
    "1/ft_balance_f.csv": "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n01.01.2018;1;34;1\n2018-01-01;01;35;2",
    "2/ft_balance_f.csv": "ON_DATE;ACCOUNT_RK;BALANCE_OUT\n01.01.2018;2;5\n31.02.2018;3;6",
    "3/FT_BALANCE_F.CSV": "balance_out;account_rk;on_date\n;1;01.01.2018",
    "4/ft_balance_f.csv": "ON_DATE;ACCOUNT_RK;OPERATOR",
    "notes.txt": "not a table",
}


def test_invalid_row_fails_only_its_own_file(warehouse, tmp_path):
    load = plans.load_csv_folder(
        warehouse, write_files(tmp_path / "in", BALANCE_FILES), [BALANCES, CURRENCIES]
    )
    assert collect_sorted_rows(load.summary()) == [
        ("ft_balance_f", 2, 2, 5, 2, 1),
        ("md_currency_d", 0, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(warehouse.read(BALANCES)) == [(jan(1), 1, 35, None)]
    assert (
        "file=2/ft_balance_f.csv first=line_3:on_date:unreadable"
        in read_log_messages(warehouse, "ERROR")
    )
    assert "file=4/ft_balance_f.csv first=bad_header" in read_log_messages(
        warehouse, "ERROR"
    )
    assert "repeated_keys=1 most_repeated=2018-01-01,1" in read_log_messages(
        warehouse, "WARNING"
    )
    assert "step=skip file=notes.txt" in read_log_messages(warehouse, "WARNING")
    assert set(
        collect_sorted_rows(etl_run_summary(warehouse.spark, warehouse.root), "status")
    ) == {("done",)}


def test_quarantine_mode_rejects_only_invalid_rows(warehouse, tmp_path):
    folder = write_files(
        tmp_path / "in", BALANCE_FILES | {"5/ft_balance_f.csv": b"DAY\n\xe9"}
    )
    for _ in range(2):
        plans.load_csv_folder(warehouse, folder, [BALANCES], on_error="quarantine")
    assert collect_sorted_rows(warehouse.read(BALANCES)) == [
        (jan(1), 1, 35, None),
        (jan(1), 2, None, 5.0),
    ]
    assert collect_sorted_rows(warehouse.read(QUARANTINE).drop("table_name")) == [
        ("2/ft_balance_f.csv", 3, "31.02.2018;3;6", "unreadable", "on_date"),
        ("5/ft_balance_f.csv", 2, "é", "bad_header", None),
    ]
    assert "file=5/ft_balance_f.csv encoding=ISO-8859-1" in read_log_messages(
        warehouse, "WARNING"
    )


def test_correction_updates_posting_and_generated_ids_avoid_source_ids(bank, tmp_path):
    files = {
        "1/ft_posting_f.csv": f"{POSTING_HEADER}\n10.01.2018;1;2;7\n10.01.2018;1;2;7",
        "2/ft_posting_f.csv": f"ID;{POSTING_HEADER}\n4;11.01.2018;3;4;\n6;09.01.2018;1;2;8\n;09.01.2018;1;2;9",
    }
    plans.load_csv_folder(
        bank, write_files(tmp_path, files), [POSTINGS], on_error="quarantine"
    )
    *corrected, first_new, second_new = collect_sorted_rows(bank.read(POSTINGS))
    assert corrected == [
        *small_bank.TABLES[POSTINGS][:3],
        (4, jan(11), 3, 4, 4.0, None),
        (6, jan(9), 1, 2, None, 8.0),
    ]
    assert 6 < first_new[0] < second_new[0]
    assert first_new[1:] == second_new[1:] == (jan(10), 1, 2, None, 7.0)
    assert collect_sorted_rows(bank.read(QUARANTINE), "column_name", "reason") == [
        ("id", "missing")
    ]
    assert "inserted=1 updated=1" in read_log_messages(bank)


@pytest.mark.parametrize("nth, after", [(1, False), (1, True), (2, True)])
def test_restart_after_crash_loads_each_posting_exactly_once(
    warehouse, tmp_path, nth, after
):
    files = {
        f"{day}/ft_posting_f.csv": f"{POSTING_HEADER}\n0{day}.01.2018;1;2;7\nbad"
        for day in (1, 2, 3)
    }
    options = {"tables": [POSTINGS], "on_error": "quarantine", "files_per_step": 2}
    folder = write_files(tmp_path / "in", files)
    with pytest.raises(SimulatedCrash):
        plans.load_csv_folder(
            CrashingWarehouse(warehouse, POSTINGS, nth, after), folder, **options
        )
    plans.load_csv_folder(warehouse, folder, **options)
    assert collect_sorted_rows(plans.posting_control_totals(warehouse)) == [
        (jan(day), 1, 1, 0, 7) for day in (1, 2, 3)
    ]
    assert warehouse.read(QUARANTINE).count() == 3
    assert "power cut" in read_log_messages(warehouse, "ERROR")


def test_files_are_identified_by_content_not_timestamp_or_folder(warehouse, tmp_path):
    ids = []
    for folder_name, amount in (("in", 7), ("in", 7), ("moved", 7), ("next day", 8)):
        folder = write_files(
            tmp_path / folder_name,
            {"ft_posting_f.csv": f"{POSTING_HEADER}\n01.01.2018;1;2;{amount}"},
        )
        plans.load_csv_folder(warehouse, folder, [POSTINGS])
        ids.append(collect_sorted_rows(warehouse.read(POSTINGS), "id"))
    assert ids[0] == ids[1] == ids[2] == ids[3][:1]
    assert collect_sorted_rows(warehouse.read(POSTINGS), "debet_amount") == [(7,), (8,)]


def test_repaired_posting_file_replaces_previously_loaded_rows(warehouse, tmp_path):
    for second_amount in ("six", "6"):
        files = {
            "ft_posting_f.csv": f"{POSTING_HEADER}\n01.01.2018;1;2;5\n01.01.2018;1;2;{second_amount}"
        }
        plans.load_csv_folder(
            warehouse,
            write_files(tmp_path / "in", files),
            [POSTINGS],
            on_error="quarantine",
        )
    assert collect_sorted_rows(warehouse.read(POSTINGS), "debet_amount") == [(5,), (6,)]
    assert warehouse.read(QUARANTINE).count() == 0
    assert "step=replace deleted=1" in read_log_messages(warehouse, "WARNING")


def test_file_with_reordered_lines_is_reloaded(warehouse, tmp_path):
    for first, last in ((1, 2), (2, 1)):
        files = {
            "ft_balance_f.csv": f"ON_DATE;ACCOUNT_RK;BALANCE_OUT\n01.01.2018;1;{first}\n01.01.2018;1;{last}\n"
        }
        plans.load_csv_folder(
            warehouse, write_files(tmp_path / "in", files), [BALANCES]
        )
        assert collect_sorted_rows(warehouse.read(BALANCES), "balance_out") == [(last,)]


def test_later_file_takes_precedence_over_repaired_earlier_file(warehouse, tmp_path):
    write_files(
        tmp_path / "in",
        {"b/ft_balance_f.csv": "ON_DATE;ACCOUNT_RK;BALANCE_OUT\n01.01.2018;1;2"},
    )
    for amount in ("one", "1"):
        files = {
            "a/ft_balance_f.csv": f"ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n01.01.2018;1;34;{amount}"
        }
        plans.load_csv_folder(
            warehouse, write_files(tmp_path / "in", files), [BALANCES]
        )
    assert collect_sorted_rows(warehouse.read(BALANCES)) == [(jan(1), 1, 34, 2.0)]


@pytest.mark.parametrize("day", ["01.01.2018", "no date"])
def test_max_source_id_does_not_overflow_generated_ids(warehouse, tmp_path, day):
    files = {
        "a/ft_posting_f.csv": f"ID;{POSTING_HEADER}\n{2**63 - 1};{day};1;2;3",
        "b/ft_posting_f.csv": f"{POSTING_HEADER}\n02.01.2018;1;2;4\n02.01.2018;1;2;4",
    }
    plans.load_csv_folder(warehouse, write_files(tmp_path / "in", files), [POSTINGS])
    assert collect_sorted_rows(plans.posting_control_totals(warehouse))[-1] == (
        jan(2),
        2,
        2,
        0,
        8,
    )


def test_hidden_and_empty_files_are_not_silently_skipped(warehouse, tmp_path):
    files = {
        "_late/ft_balance_f.csv": "ON_DATE;ACCOUNT_RK\n01.01.2018;1",
        ".old/x/ft_balance_f.csv": "ON_DATE;ACCOUNT_RK\n01.01.2018;2",
        "ft_balance_f.csv": "",
        "_ft_balance_f.csv": "ON_DATE;ACCOUNT_RK\n01.01.2018;3",
    }
    load = plans.load_csv_folder(
        warehouse, write_files(tmp_path / "in", files), [BALANCES]
    )
    assert collect_sorted_rows(load.summary()) == [("ft_balance_f", 2, 1, 2, 0, 2)]
    assert "file=ft_balance_f.csv first=empty_file" in read_log_messages(
        warehouse, "ERROR"
    )
    assert "step=skip file=_ft_balance_f.csv" in read_log_messages(warehouse, "WARNING")


def test_file_reverted_to_previous_content_is_reloaded(warehouse, tmp_path):
    for amount in (7, 8, 7):
        files = {
            "ft_balance_f.csv": f"ON_DATE;ACCOUNT_RK;BALANCE_OUT\n01.01.2018;1;{amount}"
        }
        plans.load_csv_folder(
            warehouse, write_files(tmp_path / "in", files), [BALANCES]
        )
        assert collect_sorted_rows(warehouse.read(BALANCES), "balance_out") == [
            (amount,)
        ]


def test_missing_folder_logs_error_and_empty_folder_loads_nothing(warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        plans.load_csv_folder(warehouse, str(tmp_path / "in"), [BALANCES])
    assert "step=failed" in read_log_messages(warehouse, "ERROR")
    (tmp_path / "in").mkdir()
    load = plans.load_csv_folder(warehouse, str(tmp_path / "in"), [BALANCES])
    assert collect_sorted_rows(load.summary()) == [("ft_balance_f", 0, 0, 0, 0, 0)]
