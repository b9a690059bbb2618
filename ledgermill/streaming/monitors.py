"""Streaming monitors for feed lateness, posting reversals and log incidents."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ledgermill.operators.reversals import (
    find_reversal_pairs_within,
    filter_reversible_postings,
)
from ledgermill.operators.validation import filter_valid_rows, validate_feed
from ledgermill.plans.feed_load import filter_unseen_rows
from ledgermill.schemas import POSTING_FEED
from ledgermill.sources.etl_log import RunLog, is_error
from ledgermill.sources.warehouse import ALL_ROWS, Change, Warehouse
from ledgermill.streaming.runner import start_stream
from ledgermill.streaming.tables import (
    FEED_ARRIVALS,
    FEED_LATENESS,
    LOG_INCIDENTS,
    REVERSAL_ALERTS,
    REVERSAL_CANDIDATES,
)


def stream_feed_lateness(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``feed_lateness``: counts of received, invalid and back-dated postings per arrival hour."""

    def stage_batch(batch: DataFrame, _: RunLog) -> list[Change]:
        validated_df = validate_feed(
            filter_unseen_rows(warehouse, batch, [FEED_ARRIVALS]), POSTING_FEED
        )
        delay = when(isnull("reason"), datediff("received_on", "oper_date"))
        arrivals = warehouse.stage(
            FEED_ARRIVALS,
            validated_df.withColumns(
                {"is_bad": isnotnull("reason"), "delay_days": delay}
            ),
        )
        hourly_stats = (
            warehouse.read_staged(arrivals)
            .groupBy(window("received_at", "1 hour")["start"].alias("hour_start"))
            .agg(
                count(lit(1)).alias("n_rows"),
                count_if("is_bad").alias("n_bad"),
                count_if(col("delay_days") > 0).alias("n_late"),
                F.max("delay_days").alias("max_delay_days"),
            )
        )
        totals = (
            hourly_stats.unionByName(warehouse.read(FEED_LATENESS))
            .groupBy("hour_start")
            .agg(
                *(F.sum(name).alias(name) for name in ("n_rows", "n_bad", "n_late")),
                F.max("max_delay_days").alias("max_delay_days"),
            )
        )
        return [arrivals, warehouse.stage(FEED_LATENESS, totals, ALL_ROWS)]

    return start_stream(warehouse, "feed_lateness", feed, stage_batch, every)


def stream_reversal_alerts(
    warehouse: Warehouse,
    feed: DataFrame,
    within: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``reversal_alerts`` each posting and reversal pair that arrives at most ``within`` apart."""
    window_days = math.ceil(within / timedelta(days=1))

    def stage_batch(batch: DataFrame, _: RunLog) -> list[Change]:
        validated_df = validate_feed(
            filter_unseen_rows(warehouse, batch, [REVERSAL_CANDIDATES]), POSTING_FEED
        )
        candidates = warehouse.stage(
            REVERSAL_CANDIDATES,
            filter_reversible_postings(filter_valid_rows(validated_df)),
        )
        search_days = {
            day + timedelta(days=offset)
            for day in candidates.days
            for offset in range(-window_days, window_days + 1)
        }
        existing_df = warehouse.read(REVERSAL_CANDIDATES, search_days)
        alerts = find_reversal_pairs_within(
            warehouse.read_staged(candidates), existing_df, within
        )
        return [warehouse.stage(REVERSAL_ALERTS, alerts), candidates]

    return start_stream(warehouse, "reversal_alerts", feed, stage_batch, every)


def stream_log_incidents(
    warehouse: Warehouse,
    log: DataFrame,
    gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``log_incidents`` by sessionizing each table's errors, with at most ``gap`` between consecutive ones.

    Errors are pre-aggregated into tumbling windows of length ``gap``, within which they must belong to
    the same incident. A table's window partition therefore has only a few rows per hour, regardless of
    error volume. A late error can merge two stored incidents into one.
    """
    aggregates = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_errors").alias("n_errors"),
        F.min("first_id").alias("first_id"),
    )

    def stage_batch(batch: DataFrame, _: RunLog) -> list[Change]:
        table_name = nullif(regexp_extract("message", "table=([a-z0-9_]+)", 1), lit(""))
        errors = batch.where(is_error(col("severity")) & isnotnull("log_time")).select(
            coalesce(table_name, lit("unknown")).alias("table_name"),
            col("log_time").alias("started_at"),
            col("log_time").alias("ended_at"),
            lit(1).alias("n_errors"),
            col("id").alias("first_id"),
        )
        buckets = errors.groupBy(
            "table_name", window("started_at", f"{gap.total_seconds()} seconds")
        ).agg(*aggregates)
        intervals = buckets.drop("window").unionByName(warehouse.read(LOG_INCIDENTS))

        table_window = Window.partitionBy("table_name").orderBy(
            "started_at", "ended_at", "first_id"
        )
        session_end = F.max("ended_at").over(
            table_window.rowsBetween(Window.unboundedPreceding, -1)
        ) + lit(gap)
        flagged_df = intervals.withColumn(
            "is_new", coalesce(col("started_at") > session_end, lit(True))
        )
        sessionized_df = flagged_df.withColumn(
            "incident", count_if("is_new").over(table_window)
        )
        return [
            warehouse.stage(
                LOG_INCIDENTS,
                sessionized_df.groupBy("table_name", "incident").agg(*aggregates),
                ALL_ROWS,
            )
        ]

    return start_stream(warehouse, "log_incidents", log, stage_batch, every)
