"""Pre-load data quality checks on feeds, which are read from a folder of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnotnull, lit, struct

from ledgermill.operators.validation import (
    fault_column,
    filter_valid_rows,
    validate_feed,
)
from ledgermill.schemas import ACCOUNT_FEED, BALANCE_FEED, BALANCES
from ledgermill.sources.books import Extract


def duplicate_balance_keys(spark: SparkSession, path: str) -> DataFrame:
    """Return duplicate keys among the valid balance feed rows. ``n_variants`` is 1 for exact duplicates."""
    valid_rows = filter_valid_rows(
        validate_feed(Extract(spark, path).read(BALANCE_FEED), BALANCE_FEED)
    )
    variants = valid_rows.groupBy(*BALANCES.columns).agg(
        count(lit(1)).alias("n_rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    key_counts = variants.groupBy(*BALANCES.key).agg(
        F.sum("n_rows").alias("n_rows"),
        count(lit(1)).alias("n_variants"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
    return key_counts.where(col("n_rows") > 1)


def validate_account_feed(spark: SparkSession, path: str) -> DataFrame:
    """Return every missing, unparseable or overlong value in the account feed, in its raw form."""
    validated = validate_feed(Extract(spark, path).read(ACCOUNT_FEED), ACCOUNT_FEED)
    column_results = (
        struct(
            lit(name).alias("column_name"),
            col(fault_column(name)).alias("fault"),
            col("delivered")[name].alias("value"),
        )
        for name in ACCOUNT_FEED.text_columns
    )
    return validated.select("seq", inline(array(*column_results))).where(
        isnotnull("fault")
    )
