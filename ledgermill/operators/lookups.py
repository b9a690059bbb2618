"""Point-in-time joins that enrich facts with the dimension values valid on their date, without duplicating facts.

Overlapping versions are resolved on the dimension side, so every lookup is a plain join with an
equality key. No broadcast hints are used: Spark broadcasts a dimension if it is small enough, and
otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    unix_date,
)

from ledgermill.functions import ledger_prefix, to_rate
from ledgermill.operators.skew import prepare_for_skew_join
from ledgermill.operators.versions import (
    resolve_validity_spans,
    get_attribute_columns,
    versions_in_period,
)
from ledgermill.periods import Period
from ledgermill.schemas import ACCOUNTS, CHART, CURRENCIES, RATE, RATES

CHART_HIERARCHY = ("chapter", "section_number", "ledger1_account")

_SPAN_COLUMNS = ("_entity", "_from", "_to")
# When an entity has more spans than this threshold, its short spans are joined by week.
_SPAN_COUNT_THRESHOLD = 16
_SHORT_SPAN_DAYS = 60


def _week(day: str) -> Column:
    return floor(unix_date(day) / 7)


def _within_a_year(period: Period | None) -> bool:
    return period is not None and len(period) <= 366


def join_spans(
    facts: DataFrame,
    spans: DataFrame,
    key: str,
    day: str,
    prefix: str = "",
    by_week: bool = False,
) -> DataFrame:
    """Left join ``facts`` to the output of ``resolve_validity_spans``, adding its attributes with ``prefix``.

    Each fact is compared with all spans of its entity. ``by_week`` limits that to at most seven by
    exploding each span into one row per week that it overlaps.
    """
    spans = spans.toDF(
        *_SPAN_COLUMNS, *(prefix + name for name in spans.columns[len(_SPAN_COLUMNS) :])
    )
    condition = (col(key) == col("_entity")) & col(day).between(
        col("_from"), col("_to")
    )
    if by_week:
        spans = spans.withColumn(
            "_week", explode(sequence(_week("_from"), _week("_to")))
        )
        condition &= _week(day) == col("_week")
    return facts.join(prepare_for_skew_join(spans, "_entity"), condition, "left").drop(
        *_SPAN_COLUMNS, "_week"
    )


def join_history(
    facts: DataFrame, spans: DataFrame, key: str, day: str, prefix: str = ""
) -> DataFrame:
    """Apply :func:`join_spans` to histories of any length, where spans may be both numerous and open-ended.

    Short spans of frequently changing entities are joined by week. The rest are few per entity and
    use a range join. This avoids comparing every posting of a hot account with its full history.
    """
    entity_key, _, _, *value_columns = spans.columns
    changes_often = (
        count(lit(1)).over(Window.partitionBy(entity_key)) > _SPAN_COUNT_THRESHOLD
    )
    spans = spans.withColumn(
        "_crowded",
        changes_often & (datediff("valid_to", "valid_from") < _SHORT_SPAN_DAYS),
    )
    sparse, dense = (
        spans.where(col("_crowded") == is_dense).drop("_crowded")
        for is_dense in (False, True)
    )
    joined = join_spans(
        join_spans(facts, sparse, key, day, "_few_"),
        dense,
        key,
        day,
        "_many_",
        by_week=True,
    )
    attributes = (
        coalesce(f"_few_{name}", f"_many_{name}").alias(prefix + name)
        for name in value_columns
    )
    return joined.select(*facts.columns, *attributes)


def join_account_version(
    facts: DataFrame,
    accounts: DataFrame,
    day: str,
    columns: Sequence[str] = tuple(get_attribute_columns(ACCOUNTS)),
    period: Period | None = None,
    prefix: str = "",
    how: Literal["left", "inner", "left_anti"] = "left",
) -> DataFrame:
    """Add ``columns`` from the version of ``<prefix>account_rk`` that is valid on ``day``.

    ``how="left_anti"`` returns the facts with no valid version. Pass the ``period`` of the facts,
    if known, to prune versions that cannot match.
    """
    join = join_spans if _within_a_year(period) else join_history
    joined = join(
        facts,
        resolve_validity_spans(accounts, ACCOUNTS, columns, period),
        f"{prefix}account_rk",
        day,
        prefix,
    )
    # All account columns are required, so a null check on any one of them shows whether the join matched.
    is_matched = isnotnull(prefix + columns[0])
    if how == "left_anti":
        return joined.where(~is_matched).select(*facts.columns)
    return joined.where(is_matched) if how == "inner" else joined


def join_currency(
    facts: DataFrame, currencies: DataFrame, day: str, period: Period | None = None
) -> DataFrame:
    """Add ``code_iso_char``, the alphabetic ISO code of ``currency_rk`` as of ``day``."""
    return join_spans(
        facts,
        resolve_validity_spans(currencies, CURRENCIES, ["code_iso_char"], period),
        "currency_rk",
        day,
    )


def join_exchange_rate(
    facts: DataFrame,
    rates: DataFrame,
    day: str,
    period: Period | None = None,
    prefix: str = "",
) -> DataFrame:
    """Add ``<prefix>rate``, in roubles per unit of ``<prefix>currency_rk`` as of ``day``.

    If no rate is valid on that day, or it is null, the rate defaults to 1 and ``<prefix>rate_missing`` is true.
    A rate that overflows the rate type raises an error only if a fact uses it.
    """
    spans = resolve_validity_spans(rates, RATES, ["reduced_cource"], period)
    spans = spans.withColumn("rate", col("reduced_cource").try_cast(RATE))
    key = f"{prefix}currency_rk"
    rate = col(f"{prefix}rate")
    raw_rate = f"{prefix}reduced_cource"
    if _within_a_year(period):
        joined = join_spans(facts, spans, key, day, prefix, by_week=True)
    else:
        joined = join_history(facts, spans, key, day, prefix)
    final_rate = coalesce(rate, to_rate(col(raw_rate)), lit(1).cast(RATE))
    return joined.withColumns(
        {f"{prefix}rate": final_rate, f"{prefix}rate_missing": isnull(raw_rate)}
    ).drop(raw_rate)


def chart_by_prefix(chart: DataFrame) -> DataFrame:
    """Cast the chart of accounts key to a string so that it can be joined to account number prefixes."""
    return chart.withColumn("ledger_account", col("ledger_account").cast("string"))


def join_ledger_account(
    accounts: DataFrame,
    chart: DataFrame,
    period: Period,
    columns: Sequence[str] = CHART_HIERARCHY,
) -> DataFrame:
    """Add ``ledger_account`` and the ``columns`` of its latest chart entry that overlaps ``period``."""
    entries = versions_in_period(chart_by_prefix(chart), CHART, period).select(
        "ledger_account", *columns
    )
    keyed_accounts = accounts.withColumn(
        "ledger_account", ledger_prefix(col("account_number"))
    )
    joined = keyed_accounts.join(
        prepare_for_skew_join(entries, "ledger_account"), "ledger_account", "left"
    )
    return joined.select(*keyed_accounts.columns, *columns)
