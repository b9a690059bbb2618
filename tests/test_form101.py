import pytest
from pyspark.sql.functions import lit

from ledgermill import Period, plans
from ledgermill.plans import CheckFailed
from ledgermill.reports.form101 import f101_account_detail, form_101
from ledgermill.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    F101,
    F101_REJECTED_ROWS,
    F101_VIEW,
    POSTINGS,
    QUARANTINE,
)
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
from tests.small_bank import JANUARY, REPORT

KEY_HEADER = "FROM_DATE;TO_DATE;CHAPTER;LEDGER_ACCOUNT;CHARACTERISTIC"
# Synthetic restatement whose last row is missing its chapter.
RESTATEMENT = {"dm_f101_round_f.csv": f"""{KEY_HEADER};TURN_DEB_RUB;TURN_DEB_VAL
01.01.2018;31.01.2018;А;30102;А;7;
01.01.2018;31.01.2018;;1;А;1;1"""}


@pytest.fixture
def reported(spark, warehouse):
    plans.load_f101(warehouse, make_df(spark, F101, REPORT))
    return warehouse


def test_report_matches_worked_example(spark, small_books, bank):
    assert collect_sorted_rows(form_101(spark, small_books, JANUARY)) == REPORT
    assert set(
        collect_sorted_rows(
            f101_account_detail(spark, bank.root, JANUARY), "unexplained"
        )
    ) == {(0,)}


def test_build_overwrites_only_requested_period(bank):
    partial_month = Period(jan(1), jan(9))
    plans.build_f101(bank, [JANUARY, partial_month])
    plans.build_f101(bank, JANUARY, rebuild_marts=False)
    stored_rows = collect_sorted_rows(bank.read(F101))
    assert [row[1] for row in stored_rows[:3]] == [partial_month.end] * 3
    assert stored_rows[3:] == REPORT


def test_rows_violating_table_constraints_are_rejected(spark, bank):
    invalid_accounts = [
        (jan(1), jan(31), 5, "30102", "П", 34, "643"),
        (jan(1), jan(31), 6, "99999", "А", 34, "643"),
    ]
    plans.truncate_reload(
        bank,
        ACCOUNTS,
        make_df(spark, ACCOUNTS, small_bank.TABLES[ACCOUNTS] + invalid_accounts),
    )
    plans.build_f101(bank, JANUARY)
    assert collect_sorted_rows(bank.read(F101)) == REPORT[1:]
    assert collect_sorted_rows(
        bank.read(F101_REJECTED_ROWS), "ledger_account", "characteristic", "reason"
    ) == [
        ("30102", "А", "repeated_key"),
        ("30102", "П", "repeated_key"),
        ("99999", "А", "missing_chapter"),
    ]
    assert "rejected=3" in read_log_messages(bank, "WARNING")


def test_upsert_preserves_omitted_measures_and_replace_resets_them(
    spark, reported, tmp_path
):
    folder = write_files(tmp_path / "in", RESTATEMENT)
    measures = ("turn_deb_rub", "turn_deb_val", "balance_in_rub")
    plans.load_f101(reported, folder, "upsert")
    assert collect_sorted_rows(spark.table("mv_101_report"), *measures) == [
        (0, 0, 1570),
        (7, None, 1000),
        (234, 114, 0),
    ]
    plans.load_f101(reported, folder, "replace")
    assert (
        collect_sorted_rows(reported.read(F101), *measures)
        == collect_sorted_rows(spark.table("mv_101_report"), *measures)
        == [(7, None, 0)]
    )
    assert collect_sorted_rows(reported.read(QUARANTINE), "column_name", "reason") == [
        ("chapter", "missing")
    ]


def test_failed_load_preserves_existing_rows(spark, reported, tmp_path):
    with pytest.raises(SimulatedCrash):
        plans.load_f101(
            CrashingWarehouse(reported, F101), write_files(tmp_path / "in", RESTATEMENT)
        )
    with pytest.raises(CheckFailed, match="no column remark"):
        plans.load_f101(
            reported, make_df(spark, F101, REPORT[:1]).withColumn("remark", lit("x"))
        )
    with pytest.raises(CheckFailed, match="would empty"):
        plans.load_f101(
            reported,
            write_files(tmp_path / "elsewhere", {"notes.txt": "no report here"}),
        )
    assert collect_sorted_rows(reported.read(F101)) == REPORT
    assert read_log_messages(reported, "ERROR").count("step=failed") == 3


def test_view_changes_only_after_successful_refresh(spark, reported):
    plans.truncate_reload(reported, F101, make_df(spark, F101, REPORT[:1]))
    with pytest.raises(SimulatedCrash):
        plans.refresh_report_view(CrashingWarehouse(reported, F101_VIEW))
    assert (
        collect_sorted_rows(reported.read(F101_VIEW))
        == collect_sorted_rows(spark.table("mv_101_report"))
        == REPORT
    )
    assert collect_sorted_rows(plans.refresh_report_view(reported)) == REPORT[:1]


def test_csv_export_round_trips(reported, tmp_path):
    plans.export_f101_csv(reported, JANUARY, str(tmp_path / "out"))
    plans.init_tables(reported, reset=True)
    plans.load_f101(reported, str(tmp_path / "out"), any_name=True)
    assert collect_sorted_rows(reported.read(F101)) == REPORT


@pytest.mark.parametrize(
    "text, complaint", [(";", "holds the separator"), ("", "rows differ")]
)
def test_csv_export_raises_if_rows_cannot_round_trip(
    spark, warehouse, tmp_path, text, complaint
):
    plans.truncate_reload(
        warehouse,
        F101,
        make_df(spark, F101, REPORT).withColumn("characteristic", lit(text)),
    )
    with pytest.raises(Exception, match=complaint):
        plans.export_f101_csv(warehouse, JANUARY, str(tmp_path / "out"))


def test_month_close_resumes_after_last_completed_stage_and_is_idempotent(
    warehouse, tmp_path
):
    folder = write_files(tmp_path / "in", small_bank.csv_files())
    with pytest.raises(SimulatedCrash):
        plans.close_month(CrashingWarehouse(warehouse, F101), folder, jan(15))
    mart_folders = warehouse.folders(BALANCE_MART)

    plans.close_month(warehouse, folder, jan(15))
    assert collect_sorted_rows(warehouse.read(F101_VIEW)) == REPORT
    assert warehouse.folders(BALANCE_MART) == mart_folders
    assert "step=resume after=marts" in read_log_messages(warehouse)

    plans.close_month(warehouse, folder, jan(15))
    assert collect_sorted_rows(warehouse.read(F101_VIEW)) == REPORT
    assert warehouse.read(POSTINGS).count() == 4


def test_file_arriving_after_crash_invalidates_completed_stages(warehouse, tmp_path):
    files = small_bank.csv_files()
    late_file = {"md_exchange_rate_d.csv": files.pop("md_exchange_rate_d.csv")}
    with pytest.raises(SimulatedCrash):
        plans.close_month(
            CrashingWarehouse(warehouse, F101),
            write_files(tmp_path / "in", files),
            jan(15),
        )
    plans.close_month(warehouse, write_files(tmp_path / "in", late_file), jan(15))
    assert collect_sorted_rows(warehouse.read(F101_VIEW)) == REPORT
