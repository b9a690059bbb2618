"""Tests for reading and writing CSV files. All file contents are synthetic, and some are deliberately malformed."""

from decimal import Decimal

import pytest

from ledgermill.reports.files import (
    csv_column_types,
    csv_date_columns,
    route_csv_files,
    scan_csv_files,
)
from ledgermill.schemas import QUARANTINE
from ledgermill.sources.csv_files import (
    CsvFolder,
    csv_scan,
    csv_scan_any_encoding,
    route_files,
    write_csv,
)
from tests.helpers import make_df, jan, collect_sorted_rows, settings, write_files


def test_csv_scan_preserves_raw_text(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": 'A;B\n036;one, two \n"x;', "header_only.csv": "A;B\n"}
    )
    assert collect_sorted_rows(csv_scan(spark, folder)) == [
        ('"x', None),
        ("036", "one, two "),
    ]


def test_csv_scan_fails_on_malformed_row(spark, tmp_path):
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        csv_scan(spark, write_files(tmp_path, {"a.csv": "A;B\n1;2;3"})).collect()


def test_file_name_routing_is_case_insensitive(spark, tmp_path):
    file_paths = [
        "x y+%/FT_BALANCE_F.CSV",
        "ft_balance_f.csv.bak",
        "old_ft_balance_f.csv",
        "notes.txt",
    ]
    folder = write_files(tmp_path, dict.fromkeys(file_paths, "A"))
    table_by_path = dict(
        collect_sorted_rows(route_files(spark, folder), "file_path", "table_name")
    )
    assert table_by_path == dict.fromkeys(file_paths) | {file_paths[0]: "ft_balance_f"}


def test_invalid_utf8_byte_triggers_latin1_fallback_for_whole_file(spark, tmp_path):
    files = {
        "utf8.csv": "\ufeffNAME;N\r\nП;1\r\n",
        "latin.csv": b"n;name\n2;\xe9\n3;" + "П".encode(),
    }
    assert collect_sorted_rows(
        csv_scan_any_encoding(spark, write_files(tmp_path, files)), "n", "name"
    ) == [
        ("1", "П"),
        ("2", "é"),
        ("3", "П".encode().decode("latin-1")),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        b"LINE;TEXT",
        *(
            b"" if line_no % 7 == 0 else b"%d;ok\r" % line_no
            for line_no in range(2, 400)
        ),
        b"400;\xe9",
    ]
    folder = write_files(
        tmp_path, {"large.csv": b"\n".join(lines), "small.csv": "LINE;TEXT\n2;ok"}
    )
    unsplit_scan = CsvFolder.read(spark, folder)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        split_scan = CsvFolder.read(spark, folder)
    assert split_scan.splits.count() > 10

    rows = split_scan.rows().where("file_path = 'large.csv'").collect()
    assert sorted(row.line_no for row in rows) == [
        line_no for line_no in range(2, 401) if line_no % 7
    ]
    assert all(
        row.fields[0] == str(row.line_no) and row.encoding == "ISO-8859-1"
        for row in rows
    )
    assert collect_sorted_rows(split_scan.files()) == collect_sorted_rows(
        unsplit_scan.files()
    )


def test_headers_are_validated_against_table_schema(spark, tmp_path):
    headers = [
        " On_Date ;ACCOUNT_RK",
        "on_date;account_rk;x;x",
        "on_date;account_rk;on_date",
        "on_date;balance_out",
    ]
    folder = write_files(
        tmp_path,
        {f"{index}/ft_balance_f.csv": header for index, header in enumerate(headers)},
    )
    actual = collect_sorted_rows(
        route_csv_files(spark, folder),
        "file_path",
        "omitted_columns",
        "unknown_columns",
        "header_ok",
    )
    assert [row[1:] for row in actual] == [
        ("currency_rk;balance_out", "", True),
        ("currency_rk;balance_out", "x;x", False),
        ("currency_rk;balance_out", "", False),
        ("account_rk;currency_rk", "", False),
    ]


def test_malformed_rows_are_quarantined(spark, warehouse, tmp_path):
    fields = scan_csv_files(
        spark,
        write_files(tmp_path / "in", {"a.csv": "A;B\n1\n a\rb;\n"}),
        quarantine_in=warehouse,
    )
    assert collect_sorted_rows(fields) == [
        ("a.csv", 3, 1, "a", " a\rb"),
        ("a.csv", 3, 2, "b", None),
    ]
    assert collect_sorted_rows(warehouse.read(QUARANTINE)) == [
        ("a", "a.csv", 2, "1", "field_count", None)
    ]


def test_decimals_are_written_in_plain_notation_at_full_precision(spark, tmp_path):
    amounts = ["0.00000000", "-0.00000001", "-12.50000000", "999999999999999.99999999"]
    rows = [(' a"b ', Decimal(text)) for text in amounts] + [("c", None)]
    write_csv(
        make_df(spark, "name string, amount decimal(23,8)", rows), str(tmp_path / "out")
    )
    lines = {
        line
        for file in (tmp_path / "out").glob("*.csv")
        for line in file.read_text().splitlines()
    }
    assert lines == {"NAME;AMOUNT", "c;", *(f' a"b ;{text}' for text in amounts)}


def test_hidden_files_are_listed_and_read(spark, tmp_path):
    files = {"_a.csv": "N\n1", "x/.b.csv": "N\n2", "_y/c.csv": "N\n3", "empty.csv": ""}
    folder = write_files(tmp_path, files)
    assert dict(
        collect_sorted_rows(route_files(spark, folder), "file_path", "n_bytes")
    ) == {k: len(v) for k, v in files.items()}
    assert collect_sorted_rows(
        scan_csv_files(spark, folder), "value", "file_path"
    ) == list(zip("123", files))


def test_types_and_date_formats_are_inferred_from_all_values(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": "CODE;N;X;DAY;NONE\n643;1;1;01.01.2018;\n036; -2 ;1.5;2018-01-03; "},
    )
    assert collect_sorted_rows(
        csv_column_types(spark, folder), "field_no", "n_values", "inferred_type"
    ) == [
        (1, 2, "string"),
        (2, 2, "bigint"),
        (3, 2, "double"),
        (4, 2, "date"),
        (5, 0, "string"),
    ]
    assert collect_sorted_rows(
        csv_date_columns(spark, folder), "column_name", "date_format", "max_date"
    ) == [
        ("day", "dd.MM.yyyy", jan(1)),
        ("day", "yyyy-MM-dd", jan(3)),
    ]
