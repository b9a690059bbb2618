"""DuckDB reference queries for the feed data quality checks."""

from ledgermill.operators.rules_sql import feed_rows, build_query
from ledgermill.schemas import ACCOUNT_FEED, BALANCE_FEED

DUPLICATE_BALANCE_KEYS = build_query(
    feed_rows(BALANCE_FEED),
    """SELECT on_date, account_rk, count(*) AS n_rows, count(DISTINCT (currency_rk, balance_out)) AS n_variants,
           min(seq) AS first_seq, max(seq) AS last_seq
    FROM good_balance_feed GROUP BY ALL HAVING n_rows > 1""",
)

ACCOUNT_FEED_ERRORS = build_query(
    feed_rows(ACCOUNT_FEED),
    " UNION ALL ".join(
        f"""SELECT seq, '{name}' AS column_name, {name}_fault AS fault, {name}_raw AS value
        FROM checked_account_feed WHERE fault IS NOT NULL"""
        for name in ACCOUNT_FEED.text_columns
    ),
)
