import inspect
from datetime import date, datetime

import pytest

from ledgermill import Period
from ledgermill.cli import REPORTS, main
from ledgermill.schemas import POSTING_FEED, POSTINGS, TURNOVER_MART
from tests import small_bank
from tests.helpers import collect_sorted_rows, write_files, write_table


def test_csv_to_report_end_to_end(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    input_dir = write_files(tmp_path / "in", small_bank.csv_files())
    main(["init", root])
    main(["load-csv", root, input_dir])
    main(["marts", root, "2018-01-01..2018-01-09"])
    main(["f101", root, "2018-01", "--keep-marts", "--out", str(tmp_path / "stored")])
    main(
        [
            "report",
            root,
            "form_101",
            "--period",
            "2018-01",
            "--out",
            str(tmp_path / "computed"),
        ]
    )
    for output_dir in ("stored", "computed"):
        assert (
            collect_sorted_rows(spark.read.parquet(str(tmp_path / output_dir)))
            == small_bank.REPORT
        )

    capsys.readouterr()
    main(
        [
            "sql",
            root,
            "SELECT sum(balance_out_total) FROM mv_101_report WHERE characteristic = 'А'",
        ]
    )
    assert "2084.00000000" in capsys.readouterr().out


def test_feed_and_stream_commands(bank, tmp_path):
    write_table(
        tmp_path / "feed.parquet",
        POSTING_FEED,
        [(1, datetime(2018, 2, 1), "12.01.2018", "1", "2", "5", "5")],
    )
    main(["feed", bank.root, "append-postings", str(tmp_path / "feed.parquet")])
    assert bank.last_id(POSTINGS) == 5

    write_table(tmp_path / "inbox" / "1.parquet", POSTINGS, small_bank.TABLES[POSTINGS])
    main(["stream", bank.root, "turnover-mart", str(tmp_path / "inbox")])
    assert collect_sorted_rows(bank.read(TURNOVER_MART)) == small_bank.TURNOVERS


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["report", "orphan_facts", "--period", "2018-01"], "period"),
        (["report", "form_101"], "needs --period"),
        (["marts", "2018-03"], "no balances for 2018-02-28"),
        (["export-f101", "2018-05", "never-written"], "no report is stored"),
        (["load-csv", "no-such-folder"], "does not exist"),
    ],
)
def test_invalid_usage_exits_with_error_message(bank, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main([arguments[0], bank.root, *arguments[1:]])


def test_only_init_creates_a_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse at"):
        main(["marts", str(tmp_path / "mistyped"), "2018-01"])
    assert not (tmp_path / "mistyped").exists()


def test_reports_have_no_default_period_or_date():
    for name, report in REPORTS.items():
        defaults = [
            parameter.default
            for parameter in inspect.signature(report).parameters.values()
        ]
        assert not any(
            isinstance(default, (Period, date)) for default in defaults
        ), name
