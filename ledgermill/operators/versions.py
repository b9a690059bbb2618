"""Operators for versioned (SCD Type 2) tables: accounts, currencies, rates and the chart of accounts.

A version is valid from its start date through its end date, inclusive. A null end is open-ended,
and an end before the start is an empty range. Of the versions valid on a given day, the one with
the latest start date is the *effective* version.

The start date is part of each table's key, so an entity has at most one version per calendar day.
This bounds the size of every window partition and array in this module, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ledgermill.functions import date_literal, in_period
from ledgermill.operators.merge import latest_per_key
from ledgermill.periods import Period
from ledgermill.schemas import ACCOUNTS, TableSpec


def _let(body: str, **bindings: str) -> str:
    """Build SQL for ``body`` that evaluates each of ``bindings`` once. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


# Sweep-line algorithm over one entity's ``_history``. Events are each version's start date and the day
# after its end date. At each event, a binary search finds the latest version that has started, and a
# second one skips back over expired versions. The second search uses a sparse table: ``reach[k][i]``
# is the maximum end date of the 2**k versions ending at index i.
_SWEEP_LINE_SQL = _let(
    versions="sort_array(_history)",
    levels="sequence(length(bin(size(versions))) - 1, 0, -1)",
    reach="""aggregate(reverse(levels), array(versions.last_day), (found, k) -> array_append(
        found, transform(found[k], (latest, i) -> greatest(latest, get(found[k], i - (1 << k))))))""",
    events="""transform(
        sort_array(array_union(versions.first_day, transform(versions, v -> date_add(v.last_day, 1)))),
        day -> named_struct('day', day, 'version', aggregate(
            levels,
            aggregate(levels, -1, (i, k) -> if(get(versions, i + (1 << k)).first_day <= day, i + (1 << k), i)),
            (i, k) -> if(get(reach[k], i) < day, i - (1 << k), i))))""",
    changes="filter(events, (event, i) -> NOT event.version <=> get(events, i - 1).version)",
    body="""transform(changes, (change, i) -> named_struct(
        'valid_from', change.day,
        'valid_to', date_sub(get(changes, i + 1).day, 1),
        'state', get(versions, change.version).state))""",
)


def _end_or_max_date(spec: TableSpec) -> Column:
    return coalesce(spec.versioning.end, date_literal(date.max))


def _overlaps_date_range(
    spec: TableSpec, range_start: Column, range_end: Column
) -> Column:
    start = col(spec.versioning.start)
    end = col(spec.versioning.end)
    return (start <= range_end) & (
        end.isNull() | ((end >= range_start) & (end >= start))
    )


def get_attribute_columns(spec: TableSpec) -> list[str]:
    """Return all column names except the entity key and the start and end dates."""
    versioning = spec.versioning
    return [
        name
        for name in spec.columns
        if name not in (versioning.entity, versioning.start, versioning.end)
    ]


def facts_in_period(facts_df: DataFrame, date_col: str, period: Period) -> DataFrame:
    """Return the rows whose ``date_col`` falls within ``period``. The predicate is pushed down to the scan."""
    return facts_df.where(in_period(col(date_col), period))


def cross_join_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Repeat each row once per distinct period, adding the period's ``from_date`` and ``to_date``."""
    bounds = (
        struct(
            date_literal(period.start).alias("from_date"),
            date_literal(period.end).alias("to_date"),
        )
        for period in sorted(set(periods))
    )
    return df.select("*", inline(array(*bounds)))


def versions_in_period(
    versions_df: DataFrame, spec: TableSpec, period: Period
) -> DataFrame:
    """Return each entity's latest version, by start date, among those that overlap ``period``."""
    overlapping_df = versions_df.where(
        _overlaps_date_range(spec, date_literal(period.start), date_literal(period.end))
    )
    return latest_per_key(
        overlapping_df, [spec.versioning.entity], [spec.versioning.start]
    )


def versions_on_date(
    versions_df: DataFrame, spec: TableSpec, as_of_date: date
) -> DataFrame:
    """Return each entity's effective version on ``as_of_date``."""
    return versions_in_period(versions_df, spec, Period.day(as_of_date))


def versions_by_period(
    versions_df: DataFrame, spec: TableSpec, periods: Sequence[Period]
) -> DataFrame:
    """Compute :func:`versions_in_period` for several periods in one pass, adding ``from_date`` and ``to_date``."""
    overlapping_df = cross_join_periods(versions_df, periods).where(
        _overlaps_date_range(spec, col("from_date"), col("to_date"))
    )
    return latest_per_key(
        overlapping_df,
        ["from_date", "to_date", spec.versioning.entity],
        [spec.versioning.start],
    )


def resolve_validity_spans(
    versions_df: DataFrame,
    spec: TableSpec,
    columns: Sequence[str],
    period: Period | None = None,
) -> DataFrame:
    """Resolve overlapping versions into validity spans.

    Returns the entity key, ``valid_from``, ``valid_to`` and the effective version's ``columns``.
    An entity's spans never overlap, so joining facts to them causes no fan-out. Spans are
    clipped to ``period`` if one is given.
    """
    entity_col = spec.versioning.entity
    start, end = (
        date_literal(day)
        for day in ((period.start, period.end) if period else (date.min, date.max))
    )
    version = struct(
        col(spec.versioning.start).alias("first_day"),
        least(_end_or_max_date(spec), end).alias("last_day"),
        struct(*columns).alias("state"),
    )
    overlapping_df = versions_df.where(_overlaps_date_range(spec, start, end))
    history_df = overlapping_df.groupBy(entity_col).agg(
        collect_list(version).alias("_history")
    )
    spans_df = history_df.select(entity_col, inline(expr(_SWEEP_LINE_SQL)))
    return spans_df.where(isnotnull("state") & (col("valid_to") >= start)).select(
        entity_col,
        greatest("valid_from", start).alias("valid_from"),
        "valid_to",
        "state.*",
    )


def explode_spans_to_days(spans_df: DataFrame, date_col: str = "on_date") -> DataFrame:
    """Explode each span into one row per day."""
    return spans_df.select(
        explode(sequence("valid_from", "valid_to")).alias(date_col), "*"
    ).drop("valid_from", "valid_to")


def explode_account_days(accounts_df: DataFrame, period: Period) -> DataFrame:
    """Return one row per active account per day of ``period``, with the attributes effective on that day."""
    return explode_spans_to_days(
        resolve_validity_spans(
            accounts_df, ACCOUNTS, get_attribute_columns(ACCOUNTS), period
        )
    )


def with_run_start(
    spans_df: DataFrame, entity_col: str, compare_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``run_from``, the start date of each run of contiguous spans with equal ``compare_cols``."""
    window = Window.partitionBy(entity_col).orderBy("valid_from")
    continues_run = datediff("valid_from", lag("valid_to").over(window)) == 1
    if compare_cols:
        continues_run &= struct(*compare_cols) == lag(struct(*compare_cols)).over(
            window
        )
    marked_df = spans_df.withColumn(
        "run_from", when(continues_run, None).otherwise(col("valid_from"))
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked_df.withColumn("run_from", F.max("run_from").over(cumulative_window))


def compact_history(versions_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the minimal set of non-overlapping versions that preserves each day's effective attributes.

    Open-ended versions get an end date of 9999-12-31.
    """
    versioning = spec.versioning
    attributes = get_attribute_columns(spec)
    runs_df = with_run_start(
        resolve_validity_spans(versions_df, spec, attributes),
        versioning.entity,
        attributes,
    )
    merged_df = runs_df.groupBy(versioning.entity, "run_from", *attributes).agg(
        F.max("valid_to").alias(versioning.end)
    )
    return merged_df.withColumnRenamed("run_from", versioning.start).select(
        *spec.columns
    )


def close_superseded_versions(versions_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cap each version's end date at the day before the entity's next version starts."""
    versioning = spec.versioning
    window = Window.partitionBy(versioning.entity).orderBy(versioning.start)
    day_before_next = date_sub(lead(versioning.start).over(window), 1)
    return versions_df.withColumn(
        versioning.end, least(versioning.end, day_before_next)
    )


def find_version_issues(versions_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find versions that have inverted dates, overlap earlier ones or follow a gap, with the affected date range."""
    versioning = spec.versioning
    start = col(versioning.start)
    end = col(versioning.end)
    is_inverted = coalesce(end < start, lit(False))
    preceding = (
        Window.partitionBy(versioning.entity)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage_df = versions_df.withColumns(
        {
            "_reach": F.max(when(~is_inverted, end)).over(preceding),
            "_open": bool_or(end.isNull()).over(preceding),
        }
    )

    def build_issue(issue_type: str, from_date: Column, to_date: Column) -> Column:
        return struct(
            lit(issue_type).alias("issue"),
            from_date.alias("from_date"),
            to_date.alias("to_date"),
        )

    max_prior_end = col("_reach")
    issue = (
        when(is_inverted, build_issue("inverted", start, end))
        .when(col("_open"), build_issue("overlap", start, end))
        .when(
            start <= max_prior_end,
            build_issue("overlap", start, least(end, max_prior_end)),
        )
        .when(
            datediff(start, max_prior_end) > 1,
            build_issue("gap", date_add(max_prior_end, 1), date_sub(start, 1)),
        )
    )
    issues_df = coverage_df.withColumn("found", issue).where(isnotnull("found"))
    return issues_df.select(
        col(versioning.entity).alias("entity_key"), start.alias("start_date"), "found.*"
    )
