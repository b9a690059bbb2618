"""Tests for the shuffle and write volume of large jobs, using synthetic data and task sizes scaled down to match."""

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgermill import Period, plans, streaming
from ledgermill.learning.anomalies import score_unusual_postings
from ledgermill.operators.turnover import compute_turnover_mart
from ledgermill.plans import marts
from ledgermill.queries.trial_runs import create_temp_warehouse
from ledgermill.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    POSTING_FEED,
    POSTINGS,
    RATES,
    TURNOVER_MART,
)
from ledgermill.sources.books import Extract
from ledgermill.streaming.tables import F101_TURNOVERS
from tests.helpers import (
    make_df,
    jan,
    collect_sorted_rows,
    settings,
    traffic,
    write_extract,
    write_table,
)

N_ACCOUNTS, PERIOD = 600, Period(jan(1), jan(20))
N_BALANCES = N_ACCOUNTS * len(PERIOD)
# Each account is debited 3 and credited 1 per day, at an exchange rate of 2 roubles per unit.
DAILY_POSTINGS = [
    (
        day_index * N_ACCOUNTS + account,
        day,
        (account + 1) % N_ACCOUNTS,
        account,
        1.0,
        3.0,
    )
    for day_index, day in enumerate(PERIOD)
    for account in range(N_ACCOUNTS)
]


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    tables = {
        POSTINGS: DAILY_POSTINGS,
        ACCOUNTS: [
            (jan(0), jan(99), account, f"30102{account}", "А", 7, "840")
            for account in range(N_ACCOUNTS)
        ],
        RATES: [(jan(0), None, 7, 2.0, "840")],
    }
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}
    ):
        patch.setattr(marts, "_MOST_TASK_ROWS", 10_000, raising=False)
        yield write_extract(tmp_path_factory.mktemp("books"), tables)


@pytest.fixture
def built(spark, books):
    warehouse = create_temp_warehouse(spark, books)
    plans.build_daily_marts(warehouse, PERIOD, allow_empty=True)
    return warehouse


def test_mart_build_shuffles_only_daily_aggregates(spark, books):
    warehouse = create_temp_warehouse(spark, books)
    with traffic(spark) as metrics:
        plans.build_daily_marts(warehouse, PERIOD, allow_empty=True)
    expected = [
        (day, account, 2 * day.day, 4 * day.day)
        for day in PERIOD
        for account in range(N_ACCOUNTS)
    ]
    assert collect_sorted_rows(warehouse.read(BALANCE_MART)) == expected
    assert metrics.shuffled_rows < 3 * N_BALANCES


def test_balance_diff_does_not_shuffle_unchanged_rows(spark, built):
    feed_df = make_df(
        spark,
        POSTING_FEED,
        [(1, datetime(2018, 2, 1), "2018-01-19", "5", "6", "10", "10")],
    )
    changed_df = plans.rerun_backdated_postings(
        built, feed_df, PERIOD, allow_empty=True
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), traffic(
        spark
    ) as metrics:
        rows = collect_sorted_rows(changed_df)
    deltas = [
        (day, account, delta)
        for day in (19, 20)
        for account, delta in ((5, -10), (6, 10))
    ]
    assert rows == [
        (jan(n), account, 2 * n, 4 * n, 2 * n + delta, 4 * n + 2 * delta)
        for n, account, delta in deltas
    ]
    assert metrics.shuffled_rows < N_ACCOUNTS


def test_restatement_writes_marts_with_zstd_compression(spark, books):
    warehouse = create_temp_warehouse(spark, books)
    plans.restate_f101(warehouse, Period(jan(1), jan(3)), allow_empty=True)
    files = [
        file
        for mart in (TURNOVER_MART, BALANCE_MART)
        for file in warehouse.read(mart).inputFiles()
    ]
    assert {
        pq.read_metadata(file).row_group(0).column(1).compression for file in files
    } == {"ZSTD"}


def test_verification_shuffles_only_daily_aggregates_and_stored_rows(spark, built):
    stored_df = built.read(BALANCE_MART, [jan(2)]).where("account_rk > 2")
    bad_rows = [
        (jan(2), account, Decimal(1), Decimal(1)) for account in (2, 3, N_ACCOUNTS)
    ]
    built.publish(
        built.stage(
            BALANCE_MART,
            stored_df.union(make_df(spark, BALANCE_MART, bad_rows)),
            [jan(2)],
        )
    )
    with traffic(spark) as metrics:
        assert collect_sorted_rows(plans.verify_marts(built, PERIOD)) == [
            (BALANCE_MART.name, jan(2), 2, 1, 2)
        ]
    assert metrics.shuffled_rows < 5 * N_BALANCES


def stream_postings(spark, books, input_dir, **options):
    """Stream the postings into a new warehouse in two batches with the same dates and a few duplicate IDs."""
    warehouse = create_temp_warehouse(spark, books, [ACCOUNTS, RATES])
    for batch_id, batch in enumerate(
        (DAILY_POSTINGS[::2], DAILY_POSTINGS[1::2] + DAILY_POSTINGS[:10:2])
    ):
        write_table(input_dir / f"{batch_id}.parquet", POSTINGS, batch)
        postings_df = streaming.read_stream(spark, str(input_dir), POSTINGS)
        streaming.stream_turnover_mart(
            warehouse, postings_df, **options
        ).awaitTermination()
    return warehouse


def test_large_batch_merges_with_stored_turnovers_in_one_shuffle(
    spark, books, tmp_path, monkeypatch
):
    monkeypatch.setattr(streaming.marts, "BROADCAST_ROWS", 100, raising=False)
    with traffic(spark) as metrics:
        warehouse = stream_postings(spark, books, tmp_path)
    expected_df = compute_turnover_mart(
        *map(Extract(spark, books).read, (POSTINGS, ACCOUNTS, RATES)), PERIOD
    )
    assert collect_sorted_rows(warehouse.read(TURNOVER_MART)) == collect_sorted_rows(
        expected_df
    )
    assert metrics.shuffled_rows < 8 * N_BALANCES


def test_monthly_turnovers_update_without_writing_batch_copies(spark, books, tmp_path):
    with traffic(spark) as metrics:
        warehouse = stream_postings(spark, books, tmp_path, f101_turnovers=True)
    debit, credit = 6 * N_BALANCES, 2 * N_BALANCES
    assert collect_sorted_rows(warehouse.read(F101_TURNOVERS)) == [
        (jan(1), "30102", "А", 0, debit, debit, 0, credit, credit)
    ]
    assert metrics.written_rows < 4 * N_BALANCES


def test_monthly_rouble_turnovers_shuffle_only_daily_aggregates(
    spark, books, tmp_path, monkeypatch
):
    monkeypatch.setattr(streaming.marts, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(marts, "_MOST_TASK_ROWS", 5_000)
    accounts = [
        (jan(0), jan(99), account, f"30102{account}", "А", 1, "643")
        for account in range(N_ACCOUNTS)
    ]
    rouble_extract = write_extract(
        tmp_path / "books", {ACCOUNTS: accounts, RATES: [(jan(0), None, 1, 1.0, "643")]}
    )
    with traffic(spark) as metrics:
        warehouse = stream_postings(
            spark, rouble_extract, tmp_path / "inbox", f101_turnovers=True
        )
    debit, credit = 3 * N_BALANCES, N_BALANCES
    assert collect_sorted_rows(warehouse.read(F101_TURNOVERS)) == [
        (jan(1), "30102", "А", debit, 0, debit, credit, 0, credit)
    ]
    assert metrics.shuffled_rows < 6.5 * N_BALANCES


def test_scored_posting_sides_are_shuffled_without_partial_aggregation(spark, books):
    plan = (
        score_unusual_postings(spark, books)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning(id", 1)
    assert "max_by" in after_shuffle and "max_by" not in before_shuffle
