from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from ledgermill import Period, Warehouse, plans
from ledgermill.plans.writes import stage_upsert
from ledgermill.reports.runs import etl_run_summary
from ledgermill.schemas import BALANCES, ETL_LOG, F101, POSTINGS
from ledgermill.sources.books import Extract
from ledgermill.sources.etl_log import RunLog, append_messages
from ledgermill.sources.scratch import materialize, scratch_path, short_lived_scratch
from tests import small_bank
from tests.helpers import (
    make_df,
    jan,
    read_log_messages,
    collect_sorted_rows,
    settings,
    write_extract,
)

STORED_ROWS = [(jan(day), 1, 34, float(day)) for day in (1, 2, 3)]


@pytest.fixture
def filled(spark, warehouse):
    plans.truncate_reload(warehouse, BALANCES, make_df(spark, BALANCES, STORED_ROWS))
    return warehouse


def test_init_tables_preserves_rows_unless_reset(spark, warehouse, small_books):
    plans.init_tables(warehouse)
    assert warehouse.read(F101).schema == F101.schema
    plans.adopt_tables(warehouse, Extract(spark, small_books))
    warehouse.publish(marks={"progress": 1})
    plans.init_tables(warehouse)
    assert (
        collect_sorted_rows(Warehouse(spark, warehouse.root).read(POSTINGS))
        == small_bank.TABLES[POSTINGS]
    )
    assert (warehouse.last_id(POSTINGS), warehouse.mark("progress")) == (4, 1)

    plans.init_tables(warehouse, reset=True)
    assert (
        collect_sorted_rows(plans.describe_tables(warehouse), "n_rows") == [(0,)] * 10
    )
    assert (warehouse.last_id(POSTINGS), warehouse.mark("progress")) == (0, None)


def test_replace_period_clears_days_without_new_rows_and_preserves_other_partitions(
    spark, filled
):
    original_folders = filled.folders(BALANCES)
    snapshot_df = filled.read(BALANCES)
    plans.replace_period(
        filled,
        BALANCES,
        make_df(spark, BALANCES, [(jan(3), 2, 34, 9.0)]),
        Period(jan(2), jan(3)),
    )
    assert collect_sorted_rows(filled.read(BALANCES)) == [
        STORED_ROWS[0],
        (jan(3), 2, 34, 9.0),
    ]
    assert len(set(original_folders) & set(filled.folders(BALANCES))) == 1
    assert collect_sorted_rows(snapshot_df) == STORED_ROWS


def test_stage_rejects_rows_outside_replaced_partitions(spark, filled):
    with pytest.raises(ValueError, match="outside the days"):
        filled.stage(BALANCES, make_df(spark, BALANCES, STORED_ROWS), [jan(1)])


def test_truncate_reload_can_read_from_target_table(filled):
    plans.truncate_reload(
        filled, BALANCES, filled.read(BALANCES).where("balance_out > 2")
    )
    assert collect_sorted_rows(filled.read(BALANCES)) == STORED_ROWS[2:]


@pytest.mark.parametrize(
    "rows, faults",
    [
        ([(jan(2), 5, 34, 1.0)] * 2, (0, 1)),
        (
            [(None, 5, 34, 1.0), (jan(2), None, 34, 1.0), (jan(2), None, 34, 2.0)],
            (3, 0),
        ),
    ],
    ids=["repeated key", "nulls"],
)
def test_all_write_modes_reject_constraint_violations(
    spark, filled, tmp_path, rows, faults
):
    extract = Extract(spark, write_extract(tmp_path / "extract", {BALANCES: rows}))
    writes = [
        lambda: plans.append_rows(filled, BALANCES, extract.read(BALANCES)),
        lambda: plans.truncate_reload(filled, BALANCES, extract.read(BALANCES)),
        lambda: plans.replace_period(
            filled, BALANCES, extract.read(BALANCES), Period.day(jan(2))
        ),
        lambda: plans.adopt_tables(filled, extract),
    ]
    for write in writes:
        with pytest.raises(plans.ConstraintViolated) as exc_info:
            write()
        assert (exc_info.value.null_rows, exc_info.value.repeated_keys) == faults
    assert collect_sorted_rows(filled.read(BALANCES)) == STORED_ROWS
    assert read_log_messages(filled, "ERROR").count("ft_balance_f would hold") == 4


def test_rejects_duplicate_keys_across_partitions(spark, bank):
    duplicate_key_df = make_df(spark, POSTINGS, [(4, jan(20), 1, 2, 1.0, 1.0)])
    with pytest.raises(plans.ConstraintViolated, match="1 repeated keys"):
        plans.append_rows(bank, POSTINGS, duplicate_key_df)
    with pytest.raises(plans.ConstraintViolated, match="1 repeated keys"):
        plans.replace_period(bank, POSTINGS, duplicate_key_df, Period.day(jan(20)))


def test_publish_rejects_conflicting_concurrent_writes(spark, filled):
    def stage_account_upsert(account_rk):
        batch_df = make_df(spark, BALANCES, [(jan(1), account_rk, 34, 9.0)]).selectExpr(
            "*", "1 AS seq"
        )
        return stage_upsert(filled, BALANCES, batch_df)

    first_upsert = stage_account_upsert(1)
    second_upsert = stage_account_upsert(2)
    same_day, other_day = (
        filled.stage(BALANCES, make_df(spark, BALANCES, []), [jan(day)])
        for day in (1, 3)
    )
    filled.publish(first_upsert)
    for stale_change in (second_upsert, same_day):
        with pytest.raises(plans.WriteConflict):
            Warehouse(spark, filled.root).publish(stale_change)
    filled.publish(other_day)
    filled.publish(stage_account_upsert(2))
    assert collect_sorted_rows(filled.read(BALANCES)) == [
        (jan(1), 1, 34, 9.0),
        (jan(1), 2, 34, 9.0),
        STORED_ROWS[1],
    ]


def test_small_upsert_rewrites_only_affected_files(spark, warehouse):
    def make_postings(rows):
        return make_df(
            spark,
            POSTINGS,
            [(posting_id, jan(day), 1, 2, 1.0, 1.0) for posting_id, day in rows],
        )

    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        plans.append_rows(
            warehouse,
            POSTINGS,
            make_postings((posting_id, 1) for posting_id in range(2000)),
        )
    change = stage_upsert(
        warehouse,
        POSTINGS,
        make_postings([(7, 2), (1500, 1), (5000, 1)]).selectExpr("*", "1 AS seq"),
    )
    warehouse.publish(change)
    assert change.metrics["rows"] == 101
    assert collect_sorted_rows(
        plans.posting_control_totals(warehouse), "n_postings", "n_ids"
    ) == [(1, 1), (2000, 2000)]
    assert len(plans.unused_folders(warehouse, [POSTINGS])) == 1


def test_failed_write_preserves_existing_rows(filled):
    failing_df = filled.read(BALANCES).withColumn(
        "currency_rk", assert_true(col("balance_out") < 3).cast("long")
    )
    with pytest.raises(PySparkException):
        plans.truncate_reload(filled, BALANCES, failing_df)
    assert collect_sorted_rows(filled.read(BALANCES)) == STORED_ROWS


def test_replace_period_does_not_modify_linked_files(spark, bank, small_books):
    linked_file = Path(small_books, "ft_posting_f.parquet")
    original_bytes = linked_file.read_bytes()
    plans.replace_period(
        bank,
        POSTINGS,
        make_df(spark, POSTINGS, [(9, jan(9), 1, 2, 1.0, 1.0)]),
        Period.day(jan(9)),
    )
    assert collect_sorted_rows(bank.read(POSTINGS), "id") == [(4,), (9,)]
    assert linked_file.read_bytes() == original_bytes


def test_compaction_merges_folders_and_reports_unused_ones(spark, filled):
    filled.publish(
        filled.stage(BALANCES, make_df(spark, BALANCES, [(jan(3), 2, 34, 9.0)]))
    )
    rows = collect_sorted_rows(filled.read(BALANCES))
    folders = filled.folders(BALANCES)
    plans.compact_table(filled, BALANCES)
    assert (
        collect_sorted_rows(filled.read(BALANCES)),
        len(filled.folders(BALANCES)),
    ) == (rows, 3)

    assert "files_before=4 files_after=3" in read_log_messages(filled)
    compacted_folders = filled.folders(BALANCES)
    plans.compact_table(filled, BALANCES)
    assert filled.folders(BALANCES) == compacted_folders

    unused = tuple(plans.unused_folders(filled, [BALANCES]))
    in_use = set(filled.folders(BALANCES))
    assert {folder for folder in folders if folder.startswith(unused)} == set(
        folders
    ) - in_use
    assert not any(folder.startswith(unused) for folder in in_use)


def test_log_compaction_preserves_all_messages(warehouse):
    append_messages(warehouse, [("INFO", "one"), ("INFO", "two")])
    plans.compact_table(warehouse, ETL_LOG)
    assert collect_sorted_rows(warehouse.read(ETL_LOG), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_run_summary_distinguishes_finished_failed_and_killed_runs(spark, warehouse):
    with RunLog(warehouse, "finishes") as log:
        log.info("read", rows=3)
    with pytest.raises(KeyError), RunLog(warehouse, "fails") as log:
        log.warn_of(orphans=2, nothing=0)
        raise KeyError("no such column")
    RunLog(warehouse, "killed").__enter__().info("read", rows=7)

    assert collect_sorted_rows(
        etl_run_summary(spark, warehouse.root),
        "table_name",
        "n_messages",
        "n_errors",
        "status",
    ) == [
        ("fails", 3, 1, "failed"),
        ("finishes", 3, 0, "done"),
        ("killed", 2, 0, "unfinished"),
    ]
    assert "no such column" in read_log_messages(warehouse, "ERROR")


def test_log_timestamps_are_utc_regardless_of_session_timezone(spark, warehouse):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Vladivostok"}), RunLog(
        warehouse, "table"
    ):
        append_messages(warehouse, [("INFO", "stamped by default")])
    timestamps = [
        ts for (ts,) in collect_sorted_rows(warehouse.read(ETL_LOG), "log_time")
    ]
    assert (timestamps[-1] - timestamps[0]).total_seconds() < 600


def test_scratch_path_uses_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_path(spark, "anything")


def test_short_lived_scratch_cleans_up_only_its_own_data(spark):
    retained_df = materialize(spark.range(3), "kept")
    with short_lived_scratch(spark):
        temp_file = Path(
            urlparse(materialize(spark.range(3), "brief").inputFiles()[0]).path
        )
        assert temp_file.exists()
    assert not temp_file.exists()
    assert retained_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_stub, "anything")
