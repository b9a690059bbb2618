"""Table definitions for the streaming jobs."""

from __future__ import annotations

from dataclasses import replace

from ledgermill.schemas import (
    ACCEPTED_POSTINGS,
    ARRIVAL_FIELDS,
    BALANCES,
    BIGINT,
    BOOLEAN,
    DATE,
    F101_MEASURES,
    INT,
    MONEY,
    TEXT,
    TIME,
    TURNOVER_MART,
    Field,
    TableSpec,
)

REJECTED_POSTINGS = TableSpec(
    "logs",
    "rejected_postings",
    (*ACCEPTED_POSTINGS.fields, Field("errors", TEXT), Field("line", TEXT)),
    key=("seq",),
    day_column="received_on",
)

# Tracks the sequence number of the source record for each stored balance.
BALANCE_SEQS = TableSpec(
    "logs",
    "balance_seqs",
    (Field("on_date", DATE), Field("account_rk", BIGINT), Field("last_seq", BIGINT)),
    key=BALANCES.key,
    day_column="on_date",
)

CURRENT_BALANCES = TableSpec(
    "dm",
    "dm_current_balance",
    (
        Field("account_rk", BIGINT),
        Field("balance_out", MONEY),
        Field("n_sides", BIGINT),
        Field("n_unapplied", BIGINT),
        Field("last_oper_date", DATE, fold="max"),
    ),
    key=("account_rk",),
)

F101_TURNOVERS = TableSpec(
    "dm",
    "dm_f101_turnover",
    (
        Field("from_date", DATE),
        Field("ledger_account", TEXT),
        Field("characteristic", TEXT),
        *(Field(name, MONEY) for name in F101_MEASURES if name.startswith("turn_")),
    ),
    key=("from_date", "ledger_account", "characteristic"),
)

# Turnover mart increments with their Form 101 classification. Readers of the mart ignore the extra columns.
CLASSIFIED_TURNOVERS = replace(
    TURNOVER_MART,
    fields=(
        *TURNOVER_MART.fields,
        Field("from_date", DATE),
        Field("ledger_account", TEXT),
        Field("characteristic", TEXT),
        Field("is_rouble", BOOLEAN),
    ),
)

FEED_ARRIVALS = TableSpec(
    "logs",
    "feed_arrivals",
    (*ARRIVAL_FIELDS, Field("is_bad", BOOLEAN), Field("delay_days", INT)),
    key=("seq",),
    day_column="received_on",
)

FEED_LATENESS = TableSpec(
    "logs",
    "feed_lateness",
    (
        Field("hour_start", TIME),
        Field("n_rows", BIGINT),
        Field("n_bad", BIGINT),
        Field("n_late", BIGINT),
        Field("max_delay_days", INT),
    ),
    key=("hour_start",),
)

REVERSAL_CANDIDATES = TableSpec(
    "logs",
    "reversal_candidates",
    (
        *ARRIVAL_FIELDS,
        Field("debet_account_rk", BIGINT),
        Field("credit_account_rk", BIGINT),
        Field("debet_amount", MONEY),
        Field("credit_amount", MONEY),
    ),
    key=("seq",),
    day_column="received_on",
)

REVERSAL_ALERTS = TableSpec(
    "logs",
    "reversal_alerts",
    (
        Field("seq", BIGINT),
        Field("reversal_seq", BIGINT),
        Field("debet_account_rk", BIGINT),
        Field("credit_account_rk", BIGINT),
        Field("debet_amount", MONEY),
    ),
    key=("seq", "reversal_seq"),
)

LOG_INCIDENTS = TableSpec(
    "logs",
    "log_incidents",
    (
        Field("table_name", TEXT),
        Field("started_at", TIME),
        Field("ended_at", TIME),
        Field("n_errors", BIGINT),
        Field("first_id", BIGINT),
    ),
    key=("table_name", "started_at"),
)

STREAM_TABLES = (
    REJECTED_POSTINGS,
    BALANCE_SEQS,
    CURRENT_BALANCES,
    F101_TURNOVERS,
    FEED_ARRIVALS,
    FEED_LATENESS,
    REVERSAL_CANDIDATES,
    REVERSAL_ALERTS,
    LOG_INCIDENTS,
)
