"""DuckDB reference queries for the expected output of the dry runs."""

from ledgermill.operators.rules_sql import (
    IS_JANUARY,
    IN_QUARTER,
    REPORT,
    RUNNING_BALANCES,
    TURNOVER,
    feed_rows,
    with_table_overrides,
    build_query,
    upsert_action,
    upserted_feed,
)
from ledgermill.schemas import (
    ACCOUNT_FEED,
    BALANCE_FEED,
    BALANCES,
    F101,
    FEEDS,
    POSTING_FEED,
    TURNOVER_MEASURES,
)

WAREHOUSE_TABLES = """
FROM (VALUES
    ('ds', 'ft_posting_f', 6, 'id', (SELECT count(*) FROM ft_posting_f)),
    ('ds', 'ft_balance_f', 4, 'on_date,account_rk', (SELECT count(*) FROM ft_balance_f)),
    ('ds', 'md_account_d', 7, 'data_actual_date,account_rk', (SELECT count(*) FROM md_account_d)),
    ('ds', 'md_currency_d', 5, 'currency_rk,data_actual_date', (SELECT count(*) FROM md_currency_d)),
    ('ds', 'md_exchange_rate_d', 5, 'data_actual_date,currency_rk', (SELECT count(*) FROM md_exchange_rate_d)),
    ('ds', 'md_ledger_account_s', 28, 'ledger_account,start_date', (SELECT count(*) FROM md_ledger_account_s)),
    ('dm', 'dm_account_turnover_f', 6, 'on_date,account_rk', 0),
    ('dm', 'dm_account_balance_f', 4, 'on_date,account_rk', 0),
    ('dm', 'dm_f101_round_f', 17, 'from_date,to_date,ledger_account', 0),
    ('logs', 'etl_log', 4, 'id', (SELECT count(*) FROM etl_log))
) AS described(layer, table_name, n_columns, key_columns, n_rows)
"""

TURNOVER_MART = build_query(TURNOVER, "FROM turnover")

BALANCE_MART = build_query(RUNNING_BALANCES, "FROM balances")

CLOSED_DAY = build_query(
    RUNNING_BALANCES,
    f"""SELECT on_date, account_rk, char_type,
           {", ".join(f"coalesce({name}, 0)::DECIMAL(23,8) AS {name}" for name in TURNOVER_MEASURES)},
           balance_out, balance_out_rub
    FROM rolled LEFT JOIN turnover USING (on_date, account_rk) WHERE on_date = DATE '2018-01-09'""",
)

BALANCES_CHANGED_BY_LATE_POSTINGS = build_query(
    feed_rows(POSTING_FEED),
    "all_postings AS (FROM (FROM ft_posting_f UNION ALL BY NAME FROM good_posting_feed))",
    f"""SELECT on_date, account_rk, o.balance_out AS old_balance_out, o.balance_out_rub AS old_balance_out_rub,
           n.balance_out, n.balance_out_rub
    FROM ({BALANCE_MART}) o JOIN {with_table_overrides(BALANCE_MART, ft_posting_f="all_postings")} n
        USING (on_date, account_rk)
    WHERE o.balance_out <> n.balance_out OR o.balance_out_rub <> n.balance_out_rub""",
)

_IN_REPLACED_PERIOD = "BETWEEN DATE '2017-12-01' AND DATE '2018-01-31'"

TURNOVER_WITH_REPLACED_PERIOD = build_query(
    feed_rows(POSTING_FEED),
    "redelivered AS (SELECT seq AS id, * FROM good_posting_feed)",
    f"""FROM ({TURNOVER_MART}) WHERE on_date NOT {_IN_REPLACED_PERIOD}
    UNION ALL FROM {with_table_overrides(TURNOVER_MART, ft_posting_f="redelivered")} WHERE on_date {_IN_REPLACED_PERIOD}""",
)

CHECKED_F101 = build_query(REPORT, f"FROM checked_report WHERE {IS_JANUARY}")

F101_PERIOD_SERIES = build_query(REPORT, "FROM checked_report")

STORED_F101 = build_query(
    REPORT,
    f"""SELECT * EXCLUDE (stored) REPLACE (rpad(ledger_account, 5, ' ') AS ledger_account)
    FROM checked_report WHERE stored AND {IS_JANUARY}""",
)

F101_CSV_LINES = f"SELECT ledger_account, concat_ws(';', {', '.join(F101.columns)}) AS line FROM ({STORED_F101})"

UPSERTED_BALANCES = build_query(
    upserted_feed(BALANCE_FEED),
    f"""SELECT u.* EXCLUDE (seq), {upsert_action(BALANCES)} AS action
    FROM upserted u LEFT JOIN ft_balance_f s USING (on_date, account_rk)""",
)

MERGED_ACCOUNT_HISTORY = build_query(
    upserted_feed(ACCOUNT_FEED),
    """followed AS (
        SELECT *, lead(data_actual_date) OVER (PARTITION BY account_rk ORDER BY data_actual_date) AS next_start
        FROM upserted)""",
    """SELECT * EXCLUDE (seq, next_start) REPLACE (
        CASE WHEN data_actual_end_date >= next_start AND account_rk IN (SELECT account_rk FROM good_account_feed)
             THEN next_start - 1 ELSE data_actual_end_date END AS data_actual_end_date)
    FROM followed""",
)


def _build_stale_rows_query(mart: str, query: str) -> str:
    return f"""SELECT '{mart}' AS mart, on_date, count(*) FILTER (o.account_rk IS NULL) AS n_missing,
           count(*) FILTER (n.account_rk IS NULL) AS n_surplus, count(*) - n_missing - n_surplus AS n_different
    FROM ({query}) o FULL JOIN {with_table_overrides(query, md_account_d="merged")} n USING (on_date, account_rk)
    WHERE on_date {IN_QUARTER} AND o IS DISTINCT FROM n GROUP BY on_date"""


STALE_MARTS_AFTER_ACCOUNT_MERGE = build_query(
    f"merged AS ({MERGED_ACCOUNT_HISTORY})",
    _build_stale_rows_query("dm_account_turnover_f", TURNOVER_MART)
    + " UNION ALL "
    + _build_stale_rows_query("dm_account_balance_f", BALANCE_MART),
)


def build_append_postings_query(order_by: str) -> str:
    return build_query(
        feed_rows(POSTING_FEED),
        f"""FROM ft_posting_f UNION ALL
        SELECT (SELECT coalesce(max(id), 0) FROM ft_posting_f) + row_number() OVER (ORDER BY {order_by}), * EXCLUDE (seq)
        FROM good_posting_feed""",
    )


APPENDED_POSTINGS = build_append_postings_query("seq")

RELOADED_POSTINGS = build_query(
    feed_rows(POSTING_FEED), "SELECT seq AS id, * EXCLUDE (seq) FROM good_posting_feed"
)

_FEED_COUNTS = " UNION ALL ".join(
    f"""SELECT {feed_index} AS place, '{feed.name}' AS name, count(*) AS n,
               count(*) - (SELECT count(*) FROM good_{feed.name}) AS bad FROM checked_{feed.name}"""
    for feed_index, feed in enumerate(FEEDS)
)

LOG_AFTER_FEED_CHECKS = build_query(
    *map(feed_rows, FEEDS),
    f"counts AS (SELECT *, (SELECT coalesce(max(id), 0) FROM etl_log) + 2 * place AS last_id FROM ({_FEED_COUNTS}))",
    """SELECT id, severity, message, log_time IS NOT NULL AS has_time FROM etl_log
    UNION ALL SELECT last_id + 1, 'INFO', name || ' read ' || n, true FROM counts
    UNION ALL SELECT last_id + 2, if(bad > 0, 'ERROR', 'INFO'), name || if(bad > 0, ' rejected ' || bad, ' ok'), true
        FROM counts""",
)
