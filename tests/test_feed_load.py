"""Tests for feed loading. All feed data is synthetic, and some values are intentionally malformed."""

import json
from datetime import datetime

import pytest

from ledgermill import plans
from ledgermill.schemas import (
    ACCOUNT_FEED,
    ACCOUNTS,
    BALANCE_FEED,
    BALANCES,
    POSTING_FEED,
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

NOON = datetime(2018, 2, 1, 12)
BALANCE_ROWS = [
    (1, NOON, "31.12.2017", "1", "34", "5"),
    (2, NOON, "31.12.2017", "1", None, "6,5"),
]
POSTING_ROWS = [
    (seq, NOON, day, "1", "2", "5", "")
    for seq, day in ((9, "12.01.2018"), (9, "12.01.2018"), (8, "x"), (3, "13.01.2018"))
]


def test_newer_invalid_row_does_not_overwrite_valid_row(spark, bank):
    result_df = plans.upsert_balances(bank, make_df(spark, BALANCE_FEED, BALANCE_ROWS))
    expected = [(jan(0), 1, 34, 5.0), *small_bank.TABLES[BALANCES][1:]]
    assert (
        collect_sorted_rows(result_df.drop("action"))
        == collect_sorted_rows(bank.read(BALANCES))
        == expected
    )
    assert "inserted=0 updated=1 unchanged=0 kept=3" in read_log_messages(bank)
    (rejected,) = bank.read(QUARANTINE).collect()
    assert (rejected.source, rejected.position, rejected.column_name) == (
        "balance_feed",
        2,
        "balance_out",
    )
    assert tuple(json.loads(rejected.line).values()) == BALANCE_ROWS[1][2:]


def test_new_account_version_closes_previous_version(spark, bank):
    new_version = (1, NOON, "15.01.2018", "28.02.2018", "1", "40817", "П ", "34", "643")
    plans.merge_account_history(bank, make_df(spark, ACCOUNT_FEED, [new_version]))
    history_df = bank.read(ACCOUNTS).where("account_rk = 1")
    assert collect_sorted_rows(history_df, "data_actual_end_date", "char_type") == [
        (jan(14), "А"),
        (jan(59), "П"),
    ]


def test_append_assigns_ids_in_seq_order_to_valid_postings_only(spark, bank):
    plans.append_postings(bank, make_df(spark, POSTING_FEED, POSTING_ROWS))
    assert collect_sorted_rows(bank.read(POSTINGS))[4:] == [
        (5, jan(13), 1, 2, 5.0, None),
        (6, jan(12), 1, 2, 5.0, None),
    ]
    assert "rows=3 rejected=1" in read_log_messages(
        bank
    ) and "appended=2" in read_log_messages(bank)


@pytest.mark.parametrize(
    "job, feed, rows",
    [
        (plans.reload_postings, POSTING_FEED, POSTING_ROWS),
        (plans.upsert_balances, BALANCE_FEED, BALANCE_ROWS),
    ],
)
def test_failed_job_leaves_target_and_quarantine_unchanged(
    spark, bank, job, feed, rows
):
    with pytest.raises(SimulatedCrash):
        job(CrashingWarehouse(bank, feed.target), make_df(spark, feed, rows))
    assert collect_sorted_rows(bank.read(feed.target)) == small_bank.TABLES[feed.target]
    assert bank.read(QUARANTINE).count() == 0
    assert "step=failed" in read_log_messages(bank, "ERROR")


def test_feed_checks_continue_after_failure(spark, warehouse, tmp_path):
    feed_dfs = {
        ACCOUNT_FEED: spark.read.schema(ACCOUNT_FEED.schema).parquet(
            write_files(tmp_path / "in", {"x": "no Parquet"})
        ),
        POSTING_FEED: make_df(spark, POSTING_FEED, POSTING_ROWS),
        BALANCE_FEED: make_df(spark, BALANCE_FEED, BALANCE_ROWS[:1]),
    }
    assert not plans.check_feeds(warehouse, feed_dfs)
    assert read_log_messages(warehouse).startswith("account_feed unreadable")
    assert read_log_messages(warehouse).split("\n")[-4:] == [
        "posting_feed read 3",
        "posting_feed rejected 1",
        "balance_feed read 1",
        "balance_feed ok",
    ]
