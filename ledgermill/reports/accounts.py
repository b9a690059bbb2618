"""Reports on the account dimension and the other versioned tables."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from ledgermill.functions import (
    ASSET,
    LIABILITY,
    date_literal,
    is_rouble,
    money_or_zero,
    sum_money,
)
from ledgermill.operators.form101 import classify_accounts, join_chart_hierarchy
from ledgermill.operators.lookups import (
    CHART_HIERARCHY,
    join_account_version,
    join_currency,
    join_ledger_account,
)
from ledgermill.operators.skew import prepare_for_skew_join
from ledgermill.operators.turnover import explode_posting_legs
from ledgermill.operators.validation import check_unique_key
from ledgermill.operators.versions import (
    compact_history,
    find_version_issues,
    versions_on_date,
)
from ledgermill.periods import Period
from ledgermill.schemas import (
    ACCOUNTS,
    BALANCES,
    CHART,
    CURRENCIES,
    DETAIL_TABLES,
    POSTINGS,
)
from ledgermill.sources.books import open_data_source


def accounts_on_date(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Return the accounts as of ``day``, enriched with ISO currency code, chapter and ledger account name."""
    source = open_data_source(spark, path)
    period = Period.day(day)
    accounts = versions_on_date(source.read(ACCOUNTS), ACCOUNTS, day).withColumn(
        "on_date", date_literal(day)
    )
    with_currency = join_currency(accounts, source.read(CURRENCIES), "on_date", period)
    enriched = join_ledger_account(
        with_currency, source.read(CHART), period, ["chapter", "ledger_account_name"]
    )
    return enriched.drop("on_date", "ledger_account")


def classify_accounts_by_month(
    spark: SparkSession, path: str, period: Period
) -> DataFrame:
    """Map each account to the chart of accounts per month and flag reclassifications since the previous month."""
    source = open_data_source(spark, path)
    months = period.months()
    class_cols = ("ledger_account", "characteristic", "is_rouble")
    account_window = Window.partitionBy("account_rk").orderBy("from_date")
    is_consecutive = datediff("from_date", lag("to_date").over(account_window)) == 1
    is_reclassified = coalesce(
        is_consecutive
        & (struct(*class_cols) != lag(struct(*class_cols)).over(account_window)),
        lit(False),
    )
    classified = classify_accounts(source.read(ACCOUNTS), months).withColumn(
        "reclassified", is_reclassified
    )
    return join_chart_hierarchy(classified, source.read(CHART), months).select(
        "from_date",
        "to_date",
        date_sub("from_date", 1).alias("opening_date"),
        "account_rk",
        *class_cols,
        *CHART_HIERARCHY,
        "reclassified",
    )


def version_gaps_overlaps(spark: SparkSession, path: str) -> DataFrame:
    """Find gaps, overlaps and inverted validity intervals in all four versioned tables."""
    source = open_data_source(spark, path)
    issues = (
        find_version_issues(source.read(spec), spec).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in DETAIL_TABLES
        if spec.versioning
    )
    return reduce(DataFrame.unionByName, issues)


def compact_account_history(spark: SparkSession, path: str) -> DataFrame:
    """Compact the account history into the fewest non-overlapping versions that preserve each day's attributes."""
    return compact_history(open_data_source(spark, path).read(ACCOUNTS), ACCOUNTS)


def account_chart_audit(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Return one row per account effective on ``day`` and data quality issue that would distort or block Form 101."""
    source = open_data_source(spark, path)
    accounts = versions_on_date(source.read(ACCOUNTS), ACCOUNTS, day)
    duplicate_numbers = check_unique_key(accounts, ["account_number"])
    currencies = versions_on_date(source.read(CURRENCIES), CURRENCIES, day).select(
        "currency_rk", lit(True).alias("has_currency")
    )
    chart_cols = ["start_date", "chapter", "characteristic", "is_rub_only"]
    joined = (
        join_ledger_account(accounts, source.read(CHART), Period.day(day), chart_cols)
        .join(prepare_for_skew_join(currencies, "currency_rk"), "currency_rk", "left")
        .join(
            prepare_for_skew_join(duplicate_numbers, "account_number"),
            "account_number",
            "left",
        )
    )
    issue_conditions = {
        "bad_number": ~col("account_number").rlike(r"\A[0-9]{20}\z"),
        "shared_number": isnotnull("n_rows"),
        "bad_type": ~col("char_type").isin(ASSET, LIABILITY),
        "no_entry": isnull("start_date"),
        "no_chapter": isnotnull("start_date") & isnull("chapter"),
        "type_mismatch": col("characteristic") != col("char_type"),
        "rouble_only": (col("is_rub_only") == 1) & ~is_rouble(col("currency_code")),
        "no_currency": isnull("has_currency"),
    }
    issue = explode(
        array(*(when(condition, name) for name, condition in issue_conditions.items()))
    )
    return joined.select("account_rk", issue.alias("issue"), "account_number").where(
        isnotnull("issue")
    )


def dormant_accounts(
    spark: SparkSession, path: str, day: date, idle_days: int = 30
) -> DataFrame:
    """Find accounts effective on ``day`` that predate the trailing ``idle_days`` window and have no postings in it."""
    source = open_data_source(spark, path)
    as_of_date = date_literal(day)
    cutoff = date_literal(day - timedelta(days=idle_days))
    accounts = source.read(ACCOUNTS)
    opening_dates = accounts.groupBy("account_rk").agg(
        F.min("data_actual_date").alias("opened_on")
    )
    last_activity = (
        explode_posting_legs(
            source.read(POSTINGS).where(col("oper_date") <= as_of_date)
        )
        .groupBy("account_rk")
        .agg(F.max("on_date").alias("last_posting_date"))
    )
    joined = (
        versions_on_date(accounts, ACCOUNTS, day)
        .join(opening_dates, "account_rk")
        .join(last_activity, "account_rk", "left")
    )
    return joined.where(greatest("opened_on", "last_posting_date") <= cutoff).select(
        "account_rk",
        "account_number",
        "opened_on",
        "last_posting_date",
        datediff(as_of_date, coalesce("last_posting_date", "opened_on")).alias(
            "idle_days"
        ),
    )


def orphan_facts(spark: SparkSession, path: str) -> DataFrame:
    """Summarize, per account, the posting legs and supplied balances with no account version effective on their date."""
    source = open_data_source(spark, path)
    accounts = source.read(ACCOUNTS)
    legs = explode_posting_legs(source.read(POSTINGS)).select(
        col("side").alias("source"), "account_rk", "on_date", "amount"
    )
    balances = source.read(BALANCES).select(
        lit("balance").alias("source"),
        "account_rk",
        "on_date",
        money_or_zero(col("balance_out")).alias("amount"),
    )
    daily_facts = (
        legs.unionByName(balances)
        .groupBy("source", "account_rk", "on_date")
        .agg(count(lit(1)).alias("n_facts"), F.sum("amount").alias("amount"))
    )
    orphans = (
        join_account_version(
            daily_facts, accounts, "on_date", ["char_type"], how="left_anti"
        )
        .groupBy("source", "account_rk")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            F.min("on_date").alias("first_date"),
            F.max("on_date").alias("last_date"),
            sum_money(col("amount")).alias("amount"),
        )
    )
    known_accounts = accounts.select(
        "account_rk", lit("not_in_force").alias("reason")
    ).distinct()
    reason = coalesce("reason", lit("unknown")).alias("reason")
    return orphans.join(known_accounts, "account_rk", "left").select(
        "source", "account_rk", reason, *orphans.columns[2:]
    )
