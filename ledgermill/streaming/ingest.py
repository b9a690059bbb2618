"""Streaming ingestion of feeds into the detail layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from ledgermill.operators.merge import INSERTED, UNCHANGED, UPDATED, latest_per_key
from ledgermill.operators.validation import (
    filter_invalid_rows,
    fault_column,
    filter_valid_rows,
    validate_feed,
)
from ledgermill.plans.feed_load import filter_unseen_rows, stage_new_postings
from ledgermill.plans.writes import (
    collect_distinct_days,
    materialize_checks,
    run_concurrently,
    stage_quarantine,
    stage_upsert,
)
from ledgermill.schemas import (
    ACCEPTED_POSTINGS,
    ACCOUNT_FEED,
    BALANCE_FEED,
    BALANCES,
    POSTING_FEED,
    Feed,
)
from ledgermill.sources.etl_log import RunLog
from ledgermill.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
    short_lived_scratch,
)
from ledgermill.sources.warehouse import Change, Warehouse
from ledgermill.streaming.runner import start_stream
from ledgermill.streaming.tables import BALANCE_SEQS, REJECTED_POSTINGS


def load_feeds(
    warehouse: Warehouse, accounts: DataFrame, balances: DataFrame, postings: DataFrame
) -> None:
    """Upsert the account and balance feeds, then append the available rows of the ``postings`` stream, in one run.

    Each feed, and each batch of postings, is read, validated and written, and each step is logged
    before the next begins. Invalid rows are quarantined. Rerunning after an interruption skips
    the feeds and batches that were already written.
    """
    with RunLog(
        warehouse, POSTING_FEED.name, ACCOUNT_FEED.name, BALANCE_FEED.name
    ) as log:
        for feed, df in ((ACCOUNT_FEED, accounts), (BALANCE_FEED, balances)):
            with short_lived_scratch(warehouse.spark):
                _upsert_once(warehouse, log, feed, df)
        stream_posting_ingest(warehouse, postings, log=log).awaitTermination()


def _upsert_once(warehouse: Warehouse, log: RunLog, feed: Feed, df: DataFrame) -> None:
    """Upsert a feed unless it matches the last load. Content hashes are compared so that new data is not skipped."""
    fingerprint = struct(count(lit(1)), bit_xor(xxhash64(to_json(struct(*df.columns)))))
    df, (n_rows, digest) = materialize_and_measure(
        df.dropDuplicates(["seq"]), "feed", fingerprint
    )
    marker_key = f"last_loaded:{feed.name}"
    if warehouse.mark(marker_key) == [n_rows, digest]:
        log.info("skip", feed.name)
        return
    log.info("read", feed.name, rows=n_rows)
    validated_df, _, n_invalid = materialize_checks(
        validate_feed(df, feed, has_copies=False), feed.target
    )
    log.info("check", feed.name, rows=n_invalid)
    upsert, quarantine = run_concurrently(
        warehouse,
        lambda: stage_upsert(warehouse, feed.target, filter_valid_rows(validated_df)),
        lambda: stage_quarantine(warehouse, validated_df, feed.target),
    )
    warehouse.publish(upsert, quarantine, marks={marker_key: [n_rows, digest]})
    log.info(
        "write",
        feed.name,
        rows=sum(upsert.metrics[action] for action in (INSERTED, UPDATED, UNCHANGED)),
    )


def stream_posting_ingest(
    warehouse: Warehouse,
    feed: DataFrame,
    every: str | None = None,
    log: RunLog | None = None,
) -> StreamingQuery:
    """Cast and validate incoming postings, and store each ``seq`` exactly once.

    Valid rows go to ``accepted_postings`` and, with newly generated ids, to the posting table. Invalid rows
    go to ``rejected_postings``, with their raw text and all their validation errors.
    """

    def stage_batch(batch: DataFrame, batch_log: RunLog) -> list[Change]:
        new_df = filter_unseen_rows(
            warehouse, batch, [ACCEPTED_POSTINGS, REJECTED_POSTINGS]
        )
        new_df, n_rows = materialize_and_count(new_df.dropDuplicates(["seq"]), "feed")
        batch_log.info("read", rows=n_rows)
        errors = (
            concat(lit(f"{name}:"), fault_column(name))
            for name in POSTING_FEED.text_columns
        )
        typed_df = validate_feed(new_df, POSTING_FEED, has_copies=False).withColumn(
            "errors", concat_ws(",", *errors)
        )
        typed_df = typed_df.select(*REJECTED_POSTINGS.columns, "reason")
        validated_df, n_invalid = materialize_and_measure(
            typed_df, "checked-rows", count("reason")
        )
        batch_log.info("check", rows=n_invalid)
        accepted, rejected = run_concurrently(
            warehouse,
            lambda: stage_new_postings(warehouse, filter_valid_rows(validated_df)),
            lambda: warehouse.stage(
                REJECTED_POSTINGS, filter_invalid_rows(validated_df)
            ),
        )
        return [*accepted, rejected]

    return start_stream(warehouse, "posting_ingest", feed, stage_batch, every, log)


def ingested_postings(warehouse: Warehouse) -> DataFrame:
    """Return all ingested postings, with an ``accepted`` flag and the ``errors`` of rejected rows."""
    df = warehouse.read(ACCEPTED_POSTINGS).unionByName(
        warehouse.read(REJECTED_POSTINGS), allowMissingColumns=True
    )
    return df.select(
        "seq", *POSTING_FEED.text_columns, isnull("errors").alias("accepted"), "errors"
    )


def stream_balance_upserts(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming balances. A row never overwrites one with a higher ``seq``, regardless of arrival order."""
    key = list(BALANCES.key)

    def stage_batch(batch: DataFrame, _: RunLog) -> list[Change]:
        validated_df = materialize(
            validate_feed(batch, BALANCE_FEED).drop("delivered"), "checked-rows"
        )
        valid_df = filter_valid_rows(validated_df).select(*BALANCES.columns, "seq")
        applied_seqs = warehouse.read(
            BALANCE_SEQS, collect_distinct_days(valid_df, "on_date")
        )
        joined_df = latest_per_key(valid_df, key, ["seq"]).join(
            applied_seqs, key, "left"
        )
        is_newer = isnull("last_seq") | (col("seq") > col("last_seq"))
        updates = materialize(
            joined_df.where(is_newer).withColumn("last_seq", col("seq")),
            "newer-balances",
        )
        return run_concurrently(
            warehouse,
            lambda: stage_upsert(warehouse, BALANCES, updates),
            lambda: stage_upsert(warehouse, BALANCE_SEQS, updates),
            lambda: stage_quarantine(warehouse, validated_df, BALANCES),
        )

    return start_stream(warehouse, "balance_upserts", feed, stage_batch, every)


def balances_with_seq(warehouse: Warehouse) -> DataFrame:
    """Return the balance table with ``last_seq``, the ``seq`` of each balance's source feed row, if any."""
    return warehouse.read(BALANCES).join(
        warehouse.read(BALANCE_SEQS), list(BALANCES.key), "left"
    )
