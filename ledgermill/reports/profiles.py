"""Approximate data profiling. Each task aggregates its rows into fixed-size sketches, so only those are shuffled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgermill.functions import month_start
from ledgermill.operators.lookups import join_account_version
from ledgermill.operators.turnover import explode_posting_legs
from ledgermill.schemas import ACCOUNTS, DETAIL_TABLES, POSTINGS, TEXT, TableSpec
from ledgermill.sources.books import open_data_source

# A HyperLogLog sketch with 2**14 registers estimates a distinct count with a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the number of distinct active accounts per day and over a trailing 30-day window."""
    daily_sketches = (
        explode_posting_legs(open_data_source(spark, path).read(POSTINGS))
        .groupBy("on_date")
        .agg(
            count_if("is_debit").alias("n_postings"),
            hll_sketch_agg("account_rk", DISTINCT_SKETCH_BITS).alias("accounts"),
        )
    )
    exploded = daily_sketches.withColumn("age", explode(sequence(lit(0), lit(29))))
    is_same_day = col("age") == 0
    estimates = exploded.groupBy(date_add("on_date", "age").alias("on_date")).agg(
        F.max(when(is_same_day, col("n_postings"))).alias("n_postings"),
        F.max(when(is_same_day, hll_sketch_estimate("accounts"))).alias("active_day"),
        hll_sketch_estimate(hll_union_agg("accounts")).alias("active_30_days"),
    )
    return estimates.where(isnotnull("n_postings"))


def approx_amount_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Return the min, max and approximate quantiles of debit amounts per month and currency, for setting thresholds."""
    data_source = open_data_source(spark, path)
    postings = data_source.read(POSTINGS).where(isnotnull("debet_amount"))
    accounts = data_source.read(ACCOUNTS)
    matched = join_account_version(
        postings, accounts, "oper_date", ["currency_rk"], prefix="debet_", how="inner"
    )
    quantiles = percentile_approx(
        "debet_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return matched.groupBy(
        month_start(col("oper_date")).alias("month_start"),
        col("debet_currency_rk").alias("currency_rk"),
    ).agg(
        count(lit(1)).alias("n_postings"),
        F.min("debet_amount").alias("min_amount"),
        F.max("debet_amount").alias("max_amount"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def profile_table(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute each column's null count, maximum string length and approximate distinct count in one pass."""
    column_stats = []
    for field in spec.fields:
        column = col(field.name)
        sketch = hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), DISTINCT_SKETCH_BITS
        )
        max_length = (
            F.max(char_length(column)) if field.type == TEXT else lit(None).cast("int")
        )
        column_stats.append(
            struct(
                lit(field.name).alias("column_name"),
                count(lit(1)).alias("n_rows"),
                count_if(column.isNull()).alias("n_nulls"),
                max_length.alias("max_length"),
                hll_sketch_estimate(sketch).alias("n_distinct"),
            )
        )
    profile = rows.agg(array(*column_stats).alias("columns"))
    return profile.select(lit(spec.name).alias("table_name"), inline("columns"))


def profile_detail_tables(spark: SparkSession, path: str) -> DataFrame:
    """Profile every column of the six detail tables as a post-load check."""
    data_source = open_data_source(spark, path)
    return reduce(
        DataFrame.unionByName,
        (profile_table(data_source.read(spec), spec) for spec in DETAIL_TABLES),
    )
