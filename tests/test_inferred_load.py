"""Tests for loading with schema inference. All file contents are synthetic, and some are intentionally malformed."""

from ledgermill import plans
from ledgermill.schemas import BALANCES, QUARANTINE
from tests import small_bank
from tests.helpers import jan, read_log_messages, collect_sorted_rows, write_files

FILES = {
    "a/Price List.csv": "CODE; Unit.Price ;DAY\n036;1.50;01.01.2018\n643 ;1.5;2018-01-01\ntorn",
    "b/price list.CSV": "write;code;unit.price\n7;x;-0\n  ;y;0.0",
    "c/price list.csv": "code;code\n1;2",
    "ft_balance_f.csv": "N",
}


def test_infers_table_names_and_schemas_from_files(bank, tmp_path):
    for _ in range(2):
        plans.load_inferred_tables(bank, write_files(tmp_path, FILES))
    assert collect_sorted_rows(
        bank.read(plans.inferred_tables(bank)["price list"])
    ) == [
        ("036", 1.5, jan(1), None),
        ("643 ", 1.5, jan(1), None),
        ("x", 0.0, None, 7),
        ("y", 0.0, None, None),
    ]
    assert collect_sorted_rows(plans.profile_inferred_tables(bank)) == [
        ("ft_balance_f", "n", "string", 0, 0, 0, False),
        ("price list", "code", "string", 4, 4, 4, True),
        ("price list", "day", "date", 4, 2, 1, False),
        ("price list", "unit.price", "double", 4, 4, 2, False),
        ("price list", "write", "bigint", 4, 1, 1, False),
    ]
    assert collect_sorted_rows(bank.read(QUARANTINE), "line", "reason") == [
        ("1;2", "bad_header"),
        ("torn", "field_count"),
    ]
    assert collect_sorted_rows(bank.read(BALANCES)) == small_bank.TABLES[BALANCES]
    assert "step=reject file=c/price list.csv" in read_log_messages(bank, "ERROR")


def test_folder_without_csv_files_creates_no_tables(warehouse, tmp_path):
    plans.load_inferred_tables(
        warehouse, write_files(tmp_path / "in", {"notes.txt": "nothing to load"})
    )
    assert plans.profile_inferred_tables(warehouse).count() == 0
