"""Load feeds (raw text rows from upstream systems) into the detail tables.

Each load job deduplicates on ``seq``, quarantines invalid rows, and publishes the target table
and the quarantine atomically, so a failure leaves both unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgermill.operators.merge import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    assign_ids,
    upsert_by_key,
    with_unchanged_rows,
)
from ledgermill.operators.validation import row_counts, validate_feed
from ledgermill.operators.versions import close_superseded_versions
from ledgermill.plans.writes import (
    quarantine_invalid_rows,
    collect_distinct_days,
    run_concurrently,
    stage_reload,
    stage_upsert,
    stage_upsert_with_changes,
)
from ledgermill.schemas import (
    ACCEPTED_POSTINGS,
    ACCOUNT_FEED,
    ACCOUNTS,
    BALANCE_FEED,
    BALANCES,
    POSTING_FEED,
    POSTINGS,
    Feed,
    TableSpec,
)
from ledgermill.sources.etl_log import ERROR, INFO, RunLog, append_messages
from ledgermill.sources.scratch import materialize
from ledgermill.sources.warehouse import ALL_ROWS, Change, Warehouse


def filter_unseen_rows(
    warehouse: Warehouse, df: DataFrame, dedup_tables: Sequence[TableSpec]
) -> DataFrame:
    """Return the feed rows whose ``seq`` is not in any of ``dedup_tables``, adding ``received_on``.

    A duplicate carries the original row's arrival timestamp. However late it arrives, it only
    needs to be compared with the stored rows for that day.
    """
    unseen_df = df.withColumn("received_on", col("received_at").cast("date"))
    dedup_tables = [spec for spec in dedup_tables if warehouse.folders(spec)]
    days = collect_distinct_days(unseen_df, "received_on") if dedup_tables else []
    for spec in dedup_tables:
        unseen_df = unseen_df.join(warehouse.read(spec, days), "seq", "left_anti")
    return unseen_df


def validate_and_quarantine_feed(
    warehouse: Warehouse, log: RunLog, df: DataFrame, feed: Feed
) -> tuple[DataFrame, Change]:
    """Validate a feed batch and return the typed valid rows and the staged quarantine write."""
    return quarantine_invalid_rows(warehouse, log, validate_feed(df, feed), feed.target)


def upsert_balances(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the balance table, using the valid row with the highest ``seq`` per key.

    Returns the resulting table with each row's ``action``: inserted, updated, unchanged or kept.
    """
    existing_df = warehouse.read(BALANCES)
    with RunLog(warehouse, BALANCES.name) as log:
        valid_df, staged_rejects = validate_and_quarantine_feed(
            warehouse, log, feed, BALANCE_FEED
        )
        staged_balances, changed_df = stage_upsert_with_changes(
            warehouse, BALANCES, valid_df
        )
        warehouse.publish(staged_balances, staged_rejects)
        counts = {
            action: staged_balances.metrics[action]
            for action in (INSERTED, UPDATED, UNCHANGED)
        }
        log.info(
            "write",
            **counts,
            kept=existing_df.count() - counts[UPDATED] - counts[UNCHANGED],
        )
    return with_unchanged_rows(changed_df, existing_df, BALANCES).drop("n_delivered")


def merge_account_history(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert account versions, then end-date each version of the affected accounts before the next starts."""
    with RunLog(warehouse, ACCOUNTS.name) as log:
        valid_df, staged_rejects = validate_and_quarantine_feed(
            warehouse, log, feed, ACCOUNT_FEED
        )
        affected_df = warehouse.read(ACCOUNTS).join(
            valid_df.select("account_rk").distinct(), "account_rk", "left_semi"
        )
        closed_df = close_superseded_versions(
            upsert_by_key(affected_df, valid_df, ACCOUNTS), ACCOUNTS
        )
        versions_df = materialize(
            closed_df.select(*ACCOUNTS.columns, lit(0).alias("seq")), "closed-versions"
        )
        staged_history = stage_upsert(warehouse, ACCOUNTS, versions_df)
        warehouse.publish(staged_history, staged_rejects)
        log.info(
            "write",
            inserted=staged_history.metrics[INSERTED],
            updated=staged_history.metrics[UPDATED],
        )


def stage_new_postings(warehouse: Warehouse, unseen_df: DataFrame) -> list[Change]:
    """Stage the output of :func:`filter_unseen_rows`, assigning ids in ``seq`` order after the highest stored id.

    Returns the staged postings, followed by the staged record of the accepted feed rows.
    """
    read_version = warehouse.version()

    def stage_postings() -> Change:
        return warehouse.stage(
            POSTINGS,
            assign_ids(unseen_df, ["seq"], warehouse.last_id(POSTINGS)),
            read_at=read_version,
        )

    return run_concurrently(
        warehouse, stage_postings, lambda: warehouse.stage(ACCEPTED_POSTINGS, unseen_df)
    )


def append_postings(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Append the feed's postings with new consecutive ids, and return its valid rows.

    The append is idempotent: rows are deduplicated on ``seq`` and arrival date.
    """
    with RunLog(warehouse, POSTINGS.name) as log:
        valid_df, staged_rejects = validate_and_quarantine_feed(
            warehouse, log, feed, POSTING_FEED
        )
        staged_postings, staged_accepted = stage_new_postings(
            warehouse, filter_unseen_rows(warehouse, valid_df, [ACCEPTED_POSTINGS])
        )
        warehouse.publish(staged_postings, staged_accepted, staged_rejects)
        log.info("write", appended=staged_postings.metrics["rows"])
    return valid_df.select("seq", *POSTING_FEED.text_columns)


def reload_postings(
    warehouse: Warehouse, feed: DataFrame, allow_empty: bool = False
) -> None:
    """Overwrite the postings table with the feed, using each row's ``seq`` as its id.

    Fails if the feed has no valid rows, unless ``allow_empty`` is set.
    """
    with RunLog(warehouse, POSTINGS.name) as log:
        valid_df, staged_rejects = validate_and_quarantine_feed(
            warehouse, log, feed, POSTING_FEED
        )
        staged_postings, staged_accepted = run_concurrently(
            warehouse,
            lambda: stage_reload(
                warehouse, POSTINGS, valid_df.withColumn("id", col("seq")), allow_empty
            ),
            lambda: warehouse.stage(
                ACCEPTED_POSTINGS, filter_unseen_rows(warehouse, valid_df, []), ALL_ROWS
            ),
        )
        warehouse.publish(staged_postings, staged_accepted, staged_rejects)
        log.info("write", rows=staged_postings.metrics["rows"])


def check_feeds(warehouse: Warehouse, batches: Mapping[Feed, DataFrame]) -> bool:
    """Validate feed batches without loading them, logging each one's row count and result.

    A batch fails if it has invalid rows or cannot be read; the remaining batches are still checked.
    Returns True if all batches pass.
    """
    result_levels = []
    for feed, df in batches.items():
        messages = _check_feed(feed, df)
        append_messages(warehouse, messages)
        result_levels.append(messages[-1][0])
    return ERROR not in result_levels


def _check_feed(feed: Feed, df: DataFrame) -> list[tuple[str, str]]:
    try:
        n_rows, n_invalid = validate_feed(df, feed).agg(row_counts()).first()[0]
    except (PySparkException, Py4JJavaError) as error:
        return [(ERROR, f"{feed.name} unreadable {error}")]
    result_message = (
        (ERROR, f"{feed.name} rejected {n_invalid}")
        if n_invalid
        else (INFO, f"{feed.name} ok")
    )
    return [(INFO, f"{feed.name} read {n_rows}"), result_message]
