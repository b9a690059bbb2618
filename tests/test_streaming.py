"""Streaming job tests. Most batches arrive after a restart. Rows are synthetic, and some are deliberately malformed."""

import os
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ledgermill import Warehouse, plans, streaming
from ledgermill.operators import reversals
from ledgermill.schemas import (
    ACCOUNT_FEED,
    ACCOUNTS,
    BALANCE_FEED,
    BALANCES,
    ETL_LOG,
    F101,
    POSTING_FEED,
    POSTINGS,
    QUARANTINE,
    RATES,
    TURNOVER_MART,
)
from ledgermill.streaming import tables
from ledgermill.streaming.ingest import balances_with_seq, ingested_postings
from tests import small_bank
from tests.helpers import (
    SimulatedCrash,
    CrashingWarehouse,
    make_df,
    jan,
    read_log_messages,
    collect_sorted_rows,
    write_files,
    write_table,
)

NOON = datetime(2018, 2, 1, 12)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
FIRST, SECOND, THIRD, FOURTH = small_bank.TABLES[POSTINGS]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes each batch to the input directory, restarts the job and waits for it to finish."""
    input_dir = tmp_path / "inbox"

    def run_batches(job, warehouse, table, *batches, **options):
        for rows in batches:
            write_table(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows
            )
            job(
                warehouse,
                streaming.read_stream(spark, str(input_dir), table),
                **options,
            ).awaitTermination()

    return run_batches


def make_posting(
    seq, received_at=NOON, day="01.02.2018", credit="1", debit="2", amount="5"
):
    return seq, received_at, day, credit, debit, amount, amount


@pytest.mark.parametrize("after", [False, True])
def test_batch_is_applied_exactly_once_after_crash(spark, deliver, bank, after):
    plans.truncate_reload(bank, POSTINGS, make_df(spark, POSTINGS, []))
    job = streaming.stream_turnover_mart
    options = {"f101_turnovers": True}
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(
            job,
            CrashingWarehouse(bank, TURNOVER_MART, after=after),
            POSTINGS,
            [FOURTH, FIRST],
            **options,
        )
    deliver(
        job, Warehouse(bank.spark, bank.root), POSTINGS, [SECOND, THIRD], [], **options
    )
    assert collect_sorted_rows(bank.read(TURNOVER_MART)) == small_bank.TURNOVERS
    assert collect_sorted_rows(bank.read(tables.F101_TURNOVERS)) == [
        (row[0], *row[3:5], *row[8:14]) for row in small_bank.REPORT
    ]
    assert "table=turnover_mart step=failed" in read_log_messages(bank, "ERROR")


def test_large_batches_round_daily_totals_once_and_aggregate_by_month(
    spark, deliver, warehouse, monkeypatch
):
    def set_rate(rate):
        plans.truncate_reload(
            warehouse, RATES, make_df(spark, RATES, [(jan(0), None, 7, rate, "840")])
        )

    def run_and_collect_debits(*batches):
        deliver(
            streaming.stream_turnover_mart,
            warehouse,
            POSTINGS,
            *batches,
            f101_turnovers=True,
        )
        columns = "from_date", "ledger_account", "turn_deb_rub", "turn_deb_val"
        return collect_sorted_rows(warehouse.read(tables.F101_TURNOVERS), *columns)

    monkeypatch.setattr(streaming.marts, "BROADCAST_ROWS", 0)
    versions = [
        (jan(0), jan(31), 1, "30102", "А", 1, "643"),
        (jan(32), jan(99), 1, "30114", "А", 7, "840"),
    ]
    plans.truncate_reload(warehouse, ACCOUNTS, make_df(spark, ACCOUNTS, versions))
    first, second, third = (
        [(100 * n + day, jan(day), 2, 1, 1e-8, 1e-8) for day in (31, 32)]
        for n in range(3)
    )
    unit = Decimal("1e-8")
    set_rate(0.5)
    assert run_and_collect_debits(first, second) == [
        (jan(1), "30102", 2 * unit, 0),
        (jan(32), "30114", 0, unit),
    ]
    set_rate(2.0)
    assert run_and_collect_debits(third) == [
        (jan(1), "30102", 3 * unit, 0),
        (jan(32), "30114", 0, 6 * unit),
    ]


def test_batch_f101_build_includes_streamed_postings(spark, bank, tmp_path):
    def run_stream(job, table, rows):
        write_table(tmp_path / table.name / f"{rows[0][0]}.parquet", table, rows)
        job(
            bank, streaming.read_stream(spark, str(tmp_path / table.name), table)
        ).awaitTermination()

    plans.truncate_reload(bank, POSTINGS, make_df(spark, POSTINGS, []))
    run_stream(streaming.stream_turnover_mart, POSTINGS, [FIRST, FOURTH])
    run_stream(
        streaming.stream_posting_ingest,
        POSTING_FEED,
        [make_posting(1, NOON, "09.01.2018", "2", "1", "200")],
    )
    run_stream(streaming.stream_turnover_mart, POSTINGS, [THIRD, FOURTH])
    assert collect_sorted_rows(bank.read(TURNOVER_MART)) == small_bank.TURNOVERS
    plans.build_f101(bank, small_bank.JANUARY, rebuild_marts=False)
    assert collect_sorted_rows(bank.read(F101)) == small_bank.REPORT


@pytest.mark.parametrize(
    "job, table, options",
    [
        (streaming.stream_turnover_mart, TURNOVER_MART, {}),
        (
            streaming.stream_account_balances,
            tables.CURRENT_BALANCES,
            {"opening_date": jan(0)},
        ),
    ],
    ids=["turnovers", "balances"],
)
def test_micro_batch_writes_only_affected_rows(deliver, warehouse, job, table, options):
    large_batch = [(i, jan(9), i, i + 1, 1.0, 1.0) for i in range(999)]
    deliver(
        job,
        warehouse,
        POSTINGS,
        large_batch,
        [(1000, jan(9), 1, 2, 5.0, 5.0)],
        **options,
    )
    assert "rows=1000 batch=0" in read_log_messages(
        warehouse
    ) and "rows=2 batch=1" in read_log_messages(warehouse)
    rows = collect_sorted_rows(warehouse.read(table))
    plans.compact_table(warehouse, table)
    assert len(rows) == 1000
    assert (
        collect_sorted_rows(warehouse.read(table, with_file=True), *table.columns)
        == rows
    )


def test_load_feeds_logs_each_step_and_skips_loaded_feeds_on_restart(
    spark, bank, tmp_path
):
    accounts = make_df(
        spark,
        ACCOUNT_FEED,
        [(1, NOON, "01.02.2018", "28.02.2018", "5", "40817", "П", "34", "643")],
    )
    balances = make_df(
        spark,
        BALANCE_FEED,
        [(seq, NOON, "31.12.2017", "1", "", text) for seq, text in enumerate("12x")],
    )
    write_table(
        tmp_path / "inbox" / "1.parquet",
        POSTING_FEED,
        [make_posting(1), make_posting(1), make_posting(2, day="")],
    )
    feeds = (
        accounts,
        balances,
        streaming.read_stream(spark, str(tmp_path / "inbox"), POSTING_FEED),
    )
    with pytest.raises(SimulatedCrash):
        streaming.load_feeds(CrashingWarehouse(bank, BALANCES), *feeds)
    streaming.load_feeds(bank, *feeds)
    assert re.findall(
        r"(\w+)_feed step=(read|check|write) rows=(\d+)", read_log_messages(bank)
    ) == [
        (feed, step, n)
        for feed, counts in (
            ("account", "101"),
            ("balance", "31"),
            ("balance", "311"),
            ("posting", "211"),
        )
        for step, n in zip(("read", "check", "write"), counts)
    ]
    assert (
        bank.read(POSTINGS).count(),
        collect_sorted_rows(bank.read(BALANCES))[0],
    ) == (5, (jan(0), 1, None, 2.0))


def test_current_balances_ignore_old_postings_and_count_unapplied_legs(deliver, bank):
    on_opening_date = (5, jan(0), 2, 1, 9.0, 9.0)
    after_closure = (6, jan(32), 8, 1, 9.0, 9.0)
    batches = [FOURTH, on_opening_date], [FIRST, SECOND, THIRD, after_closure]
    deliver(
        streaming.stream_account_balances, bank, POSTINGS, *batches, opening_date=jan(0)
    )
    assert collect_sorted_rows(bank.read(tables.CURRENT_BALANCES)) == [
        (1, 1400, 3, 1, jan(32)),
        (2, 2084, 3, 0, jan(9)),
        (3, 8, 2, 0, jan(10)),
        (4, 234, 1, 0, jan(10)),
        (8, 0, 1, 1, jan(32)),
        (9, 77, 0, 0, None),
    ]
    with pytest.raises(ValueError, match="opened on 2017-12-31"):
        deliver(
            streaming.stream_account_balances, bank, POSTINGS, [], opening_date=jan(31)
        )


def test_concurrent_streams_can_share_warehouse(spark, bank, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    postings = streaming.read_stream(spark, str(input_dir), POSTINGS)
    queries = [
        streaming.stream_turnover_mart(bank, postings, every="100 milliseconds"),
        streaming.stream_account_balances(
            bank, postings, jan(0), every="100 milliseconds"
        ),
    ]
    try:
        for batch_index, rows in enumerate([[FIRST, FOURTH], [SECOND, THIRD]]):
            write_table(input_dir / "_uploading", POSTINGS, rows)
            (input_dir / "_uploading").rename(input_dir / f"{batch_index}.parquet")
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(bank.read(TURNOVER_MART)) == small_bank.TURNOVERS
    assert collect_sorted_rows(bank.read(tables.CURRENT_BALANCES), "balance_out") == [
        (8,),
        (77,),
        (234,),
        (1400,),
        (2084,),
    ]


def test_posting_ingest_deduplicates_by_seq_regardless_of_lateness(deliver, warehouse):
    valid = make_posting(1)
    invalid = make_posting(2, day="", amount="5,0")
    much_later = make_posting(3, NOON + 9999 * HOUR)
    deliver(
        streaming.stream_posting_ingest,
        warehouse,
        POSTING_FEED,
        [valid, valid, invalid, much_later],
        [invalid, valid],
    )
    assert collect_sorted_rows(
        ingested_postings(warehouse), "seq", "accepted", "errors"
    ) == [
        (1, True, None),
        (
            2,
            False,
            "oper_date:missing,credit_amount:unreadable,debet_amount:unreadable",
        ),
        (3, True, None),
    ]
    assert (
        '"debet_amount":"5,0"' in warehouse.read(tables.REJECTED_POSTINGS).first().line
    )


def test_out_of_order_balance_does_not_overwrite_newer_record(deliver, bank):
    older, newer, invalid = (
        (seq, NOON, "31.12.2017", "1", "", text)
        for seq, text in enumerate(["1", "2", "x"])
    )
    deliver(
        streaming.stream_balance_upserts,
        bank,
        BALANCE_FEED,
        [newer, invalid],
        [older, invalid],
    )
    assert collect_sorted_rows(balances_with_seq(bank))[:2] == [
        (jan(0), 1, None, 2.0, 1),
        (*small_bank.TABLES[BALANCES][1], None),
    ]
    assert bank.read(QUARANTINE).count() == 1


def test_feed_lateness_is_aggregated_in_hourly_windows(deliver, warehouse):
    late = make_posting(1, day="29.01.2018")
    early = make_posting(2, NOON + HOUR - TICK, day="02.02.2018")
    invalid = make_posting(3, NOON + HOUR, debit="")
    deliver(
        streaming.stream_feed_lateness,
        warehouse,
        POSTING_FEED,
        [invalid, late],
        [late, early],
    )
    assert collect_sorted_rows(warehouse.read(tables.FEED_LATENESS)) == [
        (NOON, 2, 0, 1, 3),
        (NOON + HOUR, 1, 1, 0, None),
    ]


def test_reversals_match_across_batches_within_24_hours_inclusive(deliver, warehouse):
    def make_reversal(seq, offset, amount="5.000000001"):
        return make_posting(seq, NOON + offset, credit="2", debit="1", amount=amount)

    first_batch = [
        make_posting(5),
        make_reversal(6, 24 * HOUR),
        make_reversal(7, 24 * HOUR + TICK),
        make_reversal(8, HOUR, amount="6"),
    ]
    deliver(
        streaming.stream_reversal_alerts,
        warehouse,
        POSTING_FEED,
        first_batch,
        [make_reversal(1, -24 * HOUR), make_posting(5)],
    )
    assert collect_sorted_rows(warehouse.read(tables.REVERSAL_ALERTS)) == [
        (1, 5, 1, 2, 5),
        (5, 6, 2, 1, 5),
    ]


def test_splitting_skewed_join_key_preserves_all_reversal_pairs(
    deliver, warehouse, monkeypatch
):
    monkeypatch.setattr(reversals, "ROWS_PER_LOT", 4)
    skewed_batch = [
        make_posting(seq) if seq % 2 else make_posting(seq, credit="2", debit="1")
        for seq in range(60)
    ]
    deliver(streaming.stream_reversal_alerts, warehouse, POSTING_FEED, skewed_batch)
    expected = [
        (original_seq, reversal_seq)
        for original_seq in range(60)
        for reversal_seq in range(original_seq + 1, 60, 2)
    ]
    assert (
        collect_sorted_rows(
            warehouse.read(tables.REVERSAL_ALERTS), "seq", "reversal_seq"
        )
        == expected
    )


def test_late_error_merges_two_incidents(deliver, warehouse):
    def make_error(log_id, time, message="table=a"):
        return log_id, time, " error", message

    first_batch = [
        make_error(2, NOON),
        make_error(3, NOON + HOUR),
        make_error(4, NOON + 1.5 * HOUR + TICK),
    ]
    first_batch += [make_error(5, NOON, message=None), make_error(6, time=None)]
    deliver(
        streaming.stream_log_incidents,
        warehouse,
        ETL_LOG,
        first_batch,
        [make_error(1, NOON + HOUR / 2)],
    )
    assert collect_sorted_rows(warehouse.read(tables.LOG_INCIDENTS)) == [
        ("a", NOON, NOON + HOUR, 3, 1),
        ("a", NOON + 1.5 * HOUR + TICK, NOON + 1.5 * HOUR + TICK, 1, 4),
        ("unknown", NOON, NOON, 1, 5),
    ]


def test_csv_stream_loads_file_exactly_once_on_batch_replay(warehouse, tmp_path):
    content = "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK\n01.01.2018;1;2"
    folder = write_files(
        tmp_path / "in",
        {"[1]/ft_posting_f.csv": content, "ft_balance_f.csv": "not watched"},
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        streaming.stream_csv_folder(
            CrashingWarehouse(warehouse, POSTINGS, after=True), folder, [POSTINGS]
        ).awaitTermination()
    write_files(tmp_path / "in", {"2/FT_POSTING_F.csv": content})
    streaming.stream_csv_folder(warehouse, folder, [POSTINGS]).awaitTermination()
    assert warehouse.read(POSTINGS).count() == 2
    assert "step=loaded file=2/FT_POSTING_F.csv" in read_log_messages(warehouse)


def test_csv_stream_loads_file_regardless_of_modification_time(warehouse, tmp_path):
    content = "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK\n01.01.2018;1;2"
    folder = write_files(tmp_path / "in", {"new/ft_posting_f.csv": content})
    streaming.stream_csv_folder(warehouse, folder, [POSTINGS]).awaitTermination()
    write_files(tmp_path / "in", {"archived/ft_posting_f.csv": content})
    os.utime(
        tmp_path / "in/archived/ft_posting_f.csv", (NOON.timestamp(), NOON.timestamp())
    )
    streaming.stream_csv_folder(warehouse, folder, [POSTINGS]).awaitTermination()
    assert warehouse.read(POSTINGS).count() == 2
