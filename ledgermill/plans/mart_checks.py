"""Read-only reconciliation checks for the stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    first,
    isnull,
    lit,
    struct,
    when,
)

from ledgermill.functions import date_literal, sum_money
from ledgermill.operators.balances import running_balances
from ledgermill.operators.turnover import compute_turnover_mart
from ledgermill.periods import Period
from ledgermill.plans.marts import estimate_account_partitions, estimate_mart_rows
from ledgermill.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    POSTINGS,
    RATES,
    TURNOVER_MART,
    TableSpec,
)
from ledgermill.sources.warehouse import Warehouse


def mart_control_totals(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return row counts and rouble totals of both stored marts per day of ``period``, with 0 for empty days."""
    turnover_df = warehouse.read(TURNOVER_MART, period).withColumn(
        "turnover_row", lit(1)
    )
    balances_df = warehouse.read(BALANCE_MART, period).withColumn("balance_row", lit(1))
    day = date_add(date_literal(period.start), col("id").cast("int"))
    calendar_df = warehouse.spark.range(0, len(period), numPartitions=1).select(
        day.alias("on_date")
    )
    combined_df = calendar_df.unionByName(
        turnover_df, allowMissingColumns=True
    ).unionByName(balances_df, allowMissingColumns=True)
    return combined_df.groupBy("on_date").agg(
        count("turnover_row").alias("turnover_rows"),
        count("balance_row").alias("balance_rows"),
        *(
            sum_money(col(name)).alias(name)
            for name in ("debet_amount_rub", "credit_amount_rub", "balance_out_rub")
        ),
    )


def verify_marts(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compare the stored marts with marts recomputed from the detail tables and the stored opening balances.

    Detects days made stale by changes to accounts or rates. Returns one row per mart and day
    that differs, with counts of missing, unexpected and mismatched rows.
    """
    # Compute and compare both marts under one partitioning by account. A join would reshuffle if it had too few partitions.
    n_partitions = estimate_account_partitions(
        warehouse, 2 * estimate_mart_rows(warehouse, period)
    )
    n_partitions = max(
        n_partitions, int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    accounts_df = warehouse.read(ACCOUNTS)
    opening_df = warehouse.read(BALANCE_MART, [period.opening_date])
    turnover_df = compute_turnover_mart(
        warehouse.read(POSTINGS, period),
        accounts_df,
        warehouse.read(RATES),
        period,
        n_partitions,
    )
    balances_df = running_balances(
        opening_df, turnover_df, accounts_df, period, n_partitions
    )

    def count_differences(spec: TableSpec, computed_df: DataFrame) -> DataFrame:
        stored_df = (
            warehouse.read(spec, period)
            .repartition(n_partitions, "account_rk")
            .withColumn("is_stored", lit(True))
        )
        combined_df = stored_df.unionByName(
            computed_df.select(*spec.columns, lit(False).alias("is_stored"))
        )
        values = struct(*(field.name for field in spec.value_fields))
        is_stored = col("is_stored")
        key_window = Window.partitionBy("account_rk", "on_date")
        comparison_df = combined_df.select(
            "on_date",
            when(is_stored, values).alias("stored"),
            first(when(~is_stored, values), ignorenulls=True)
            .over(key_window)
            .alias("computed"),
            (is_stored == F.max(is_stored).over(key_window)).alias("counts"),
        )
        return (
            comparison_df.where(
                col("counts") & ~col("stored").eqNullSafe(col("computed"))
            )
            .groupBy(lit(spec.name).alias("mart"), "on_date")
            .agg(
                count_if(isnull("stored")).alias("n_missing"),
                count_if(isnull("computed")).alias("n_surplus"),
                count_if(col("stored") != col("computed")).alias("n_different"),
            )
        )

    return count_differences(TURNOVER_MART, turnover_df).unionByName(
        count_differences(BALANCE_MART, balances_df)
    )
