"""Structured Streaming jobs that keep warehouse tables up to date.

A ledger must not drop late rows, so a watermark could never evict anything from a state store. These
jobs therefore keep their state in warehouse tables, and each batch reads only the day partitions
that it affects.
"""

from ledgermill.streaming.files import stream_csv_folder
from ledgermill.streaming.ingest import (
    load_feeds,
    stream_balance_upserts,
    stream_posting_ingest,
)
from ledgermill.streaming.marts import stream_account_balances, stream_turnover_mart
from ledgermill.streaming.monitors import (
    stream_feed_lateness,
    stream_log_incidents,
    stream_reversal_alerts,
)
from ledgermill.streaming.runner import read_stream

__all__ = [
    "load_feeds",
    "read_stream",
    "stream_account_balances",
    "stream_balance_upserts",
    "stream_csv_folder",
    "stream_feed_lateness",
    "stream_log_incidents",
    "stream_posting_ingest",
    "stream_reversal_alerts",
    "stream_turnover_mart",
]
