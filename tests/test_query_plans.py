"""Check the physical plan properties that queries need to scale on a cluster."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql.functions import col, lit, when

from ledgermill import Period, plans
from ledgermill.operators.lookups import join_account_version
from ledgermill.queries import sample_reports, steps
from ledgermill.reports import turnover
from ledgermill.schemas import ACCOUNTS, POSTINGS
from ledgermill.sources.books import Extract
from ledgermill.sources.csv_files import CsvFolder
from ledgermill.sources.scratch import materialize
from tests import small_bank
from tests.helpers import jan, settings, write_files

NO_AUTO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_f101_pushes_down_date_filter_and_aggregates_before_shuffle(
    spark, sample_books
):
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        report = sample_reports.form_101(spark, sample_books)
        report.collect()
        plan = get_executed_plan(report).split("== Initial Plan ==")[0]
    (scan,) = [line for line in plan.splitlines() if "ft_posting_f" in line]
    assert (
        "GreaterThanOrEqual(oper_date,2018-01-01), LessThanOrEqual(oper_date,2018-01-31)"
        in scan
    )
    assert "id:bigint" not in scan
    assert "partial_sum" in plan.split(scan)[0].rsplit("Exchange", 1)[1]


def test_single_day_query_reads_only_its_partition(spark, warehouse, small_books):
    plans.adopt_tables(warehouse, Extract(spark, small_books), [POSTINGS])
    (file,) = steps.account_currency_turnovers(
        spark, warehouse.root, Period.day(jan(9))
    ).inputFiles()
    assert "oper_date=2018-01-09" in file


def test_posting_validation_codegen_stays_below_jit_method_size_limit(spark, tmp_path):
    files = CsvFolder.read(spark, write_files(tmp_path, small_bank.csv_files()))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), redirect_stdout(
        StringIO()
    ) as codegen_output:
        files.table_rows(POSTINGS).explain("codegen")
    assert (
        0
        < max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue()))
        )
        < 8000
    )


def test_upsert_shuffles_only_matched_target_rows(spark, sample_books):
    plan = get_executed_plan(steps.upserted_accounts(spark, sample_books))
    *before_scans, _ = plan.split("FileScan parquet [data_actual_date")
    pre_shuffle_fragments = [
        part.rsplit("Exchange hashpartitioning", 1)[-1] for part in before_scans
    ]
    assert "FullOuter" not in plan
    assert len(pre_shuffle_fragments) == 2
    assert all(
        re.search("BroadcastHashJoin.*Left(Semi|Anti)", part)
        for part in pre_shuffle_fragments
    )


def test_top_accounts_applies_window_group_limit_before_shuffle(spark, sample_books):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(turnover.top_accounts_by_turnover(spark, sample_books)),
    )


def test_account_lookup_uses_skew_join_for_hot_key(spark, untidy_books):
    skewed_key = when(col("id") % 3 == 0, 1).otherwise(col("id"))
    facts = spark.range(0, 90_000, numPartitions=8).withColumns(
        {"account_rk": skewed_key, "day": lit(jan(9))}
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS | skew_settings):
        joined_df = join_account_version(
            materialize(facts, "facts"),
            Extract(spark, untidy_books).read(ACCOUNTS),
            "day",
        )
        assert len(joined_df.collect()) == 90_000
        assert get_executed_plan(joined_df).count("SortMergeJoin(skew=true)") == 2
