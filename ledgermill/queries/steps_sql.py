"""DuckDB SQL reference queries for the individual pipeline steps."""

from ledgermill.operators.rules_sql import (
    ACCOUNT_ON,
    CURRENCY_ON,
    DAILY_TURNOVER,
    LEGS,
    IS_MONTHLY,
    PERIOD_VERSIONS,
    IN_QUARTER,
    RATE_ON,
    REPORT,
    RUNNING_BALANCES,
    IN_ROUBLE_CODES,
    SEED_BALANCES,
    feed_rows,
    to_money,
    parse_amount_sql,
    parse_date_sql,
    parse_integer_sql,
    to_roubles,
    build_query,
    upsert_action,
    upserted_feed,
)
from ledgermill.queries.trial_runs_sql import build_append_postings_query
from ledgermill.schemas import (
    ACCOUNT_FEED,
    ACCOUNTS,
    BALANCE_FEED,
    BALANCES,
    F101_MEASURES,
)

_ACCOUNT_COLUMNS = ", ".join(ACCOUNTS.columns)
_IS_FULL_QUARTER = f"NOT {IS_MONTHLY}"
_COLUMN_WIDTHS = {"account_number": 20, "char_type": 1, "currency_code": 3}


def _build_report_query(prefix: str) -> str:
    measures = ", ".join(name for name in F101_MEASURES if name.startswith(prefix))
    return build_query(
        REPORT,
        f"SELECT from_date, to_date, chapter, ledger_account, characteristic, {measures} FROM report WHERE {IS_MONTHLY}",
    )


PARSED_FEED_DATES = (
    f"SELECT seq, oper_date, {parse_date_sql('oper_date')} AS parsed FROM posting_feed"
)

TYPED_BALANCE_FEED = build_query(
    f"""typed AS (
        SELECT {parse_date_sql("f.on_date")} AS on_date, {parse_integer_sql("f.account_rk")} AS account_rk,
               {parse_integer_sql("f.currency_rk")} AS currency_rk, {parse_amount_sql("f.balance_out")} AS balance_out, seq,
               f AS given
        FROM balance_feed f)""",
    "SELECT * EXCLUDE (given), "
    + ", ".join(
        f"CASE WHEN {name} IS NULL AND trim(given.{name}, ' ') <> '' THEN 'unreadable' END AS {name}_fault"
        for name in BALANCES.columns
    )
    + " FROM typed",
)

# Strings that exceed the column width are flagged and returned untruncated.
_ACCOUNT_VALUES = ", ".join(
    (
        f"if({name}_fault = 'too_long', {name}_raw, {name}) AS {name}"
        if name in _COLUMN_WIDTHS
        else name
    )
    for name in ACCOUNTS.columns
)

MISSING_ACCOUNT_VALUES = build_query(
    feed_rows(ACCOUNT_FEED),
    f"""SELECT seq, {_ACCOUNT_VALUES}, {", ".join(f"{name}_fault" for name in ACCOUNTS.columns)}
    FROM checked_account_feed JOIN (SELECT seq FROM account_feed) USING (seq)""",
)

TRUNCATED_ACCOUNT_TEXTS = build_query(
    "flagged AS (SELECT * EXCLUDE (received_at), "
    + ", ".join(
        f"CASE WHEN length(rtrim({name}, ' ')) > {width} THEN 'too_long' END AS {name}_fault"
        for name, width in _COLUMN_WIDTHS.items()
    )
    + " FROM account_feed)",
    "SELECT * REPLACE ("
    + ", ".join(
        f"if({name}_fault IS NULL, {name}[:{width}], {name}) AS {name}"
        for name, width in _COLUMN_WIDTHS.items()
    )
    + ") FROM flagged",
)

DUPLICATE_ACCOUNT_KEYS = build_query(
    feed_rows(ACCOUNT_FEED),
    "SELECT data_actual_date, account_rk, count(*) AS n_rows FROM good_account_feed GROUP BY ALL HAVING n_rows > 1",
)

LATEST_FEED_BALANCES = build_query(
    upserted_feed(BALANCE_FEED),
    "SELECT seq, * EXCLUDE (seq) FROM upserted WHERE seq IS NOT NULL",
)

UPSERTED_ACCOUNTS = build_query(
    upserted_feed(ACCOUNT_FEED),
    "delivered AS (SELECT data_actual_date, account_rk, count(*) AS n_delivered FROM good_account_feed GROUP BY ALL)",
    f"""SELECT u.* EXCLUDE (seq), {upsert_action(ACCOUNTS)} AS action, n_delivered
    FROM upserted u LEFT JOIN md_account_d s USING (data_actual_date, account_rk)
    LEFT JOIN delivered USING (data_actual_date, account_rk)""",
)

POSTINGS_WITH_FEED = build_append_postings_query("oper_date, seq")

ROUNDED_AMOUNTS = f"SELECT id, {to_money('credit_amount')} AS credit_amount, {to_money('debet_amount')} AS debet_amount FROM ft_posting_f"

POSTING_MONTHS = """
SELECT id, oper_date, date_trunc('month', oper_date)::DATE AS from_date, last_day(oper_date) AS to_date,
       from_date - 1 AS opening_date
FROM ft_posting_f
"""

POSTINGS_IN_PERIOD = f"FROM ft_posting_f WHERE oper_date {IN_QUARTER}"

POSTING_LEGS = build_query(LEGS, "FROM legs")

POSTINGS_WITH_DEBIT_ACCOUNT = build_query(
    ACCOUNT_ON,
    """SELECT p.*, account_number AS debet_account_number, char_type AS debet_char_type,
           currency_rk AS debet_currency_rk, currency_code AS debet_currency_code
    FROM ft_posting_f p LEFT JOIN account_on ON account_rk = debet_account_rk AND on_date = oper_date""",
)

ACCOUNT_LEDGER_NUMBERS = "SELECT data_actual_date, account_rk, account_number[:5] AS ledger_account FROM md_account_d"

ACCOUNT_ROUBLE_FLAGS = f"SELECT data_actual_date, account_rk, currency_code, currency_code {IN_ROUBLE_CODES} AS is_rouble FROM md_account_d"

ACCOUNTS_AS_OF = build_query(
    ACCOUNT_ON,
    f"SELECT {_ACCOUNT_COLUMNS} FROM account_on WHERE on_date = DATE '2018-03-31'",
)

ACCOUNTS_IN_PERIOD = build_query(
    PERIOD_VERSIONS,
    f"SELECT {_ACCOUNT_COLUMNS} FROM account_in WHERE {_IS_FULL_QUARTER}",
)

ACCOUNTS_IN_CHART = build_query(
    PERIOD_VERSIONS,
    f"""SELECT a.*, account_number[:5] AS ledger_account, chapter, section_number, ledger1_account
    FROM md_account_d a LEFT JOIN chart_in c ON c.ledger_account = account_number[:5] AND {_IS_FULL_QUARTER}""",
)

ACCOUNT_CALENDAR = build_query(
    ACCOUNT_ON,
    f"SELECT * EXCLUDE (data_actual_date, data_actual_end_date) FROM account_on WHERE on_date {IN_QUARTER}",
)

BALANCES_WITH_CURRENCY = build_query(
    CURRENCY_ON, "FROM ft_balance_f LEFT JOIN currency_on USING (on_date, currency_rk)"
)

BALANCES_WITH_RATE = build_query(
    RATE_ON,
    """SELECT b.*, coalesce(r.rate, 1)::DECIMAL(14,8) AS rate, r.rate IS NULL AS rate_missing
    FROM ft_balance_f b LEFT JOIN rate_on r USING (on_date, currency_rk)""",
)

BALANCES_IN_ROUBLES = build_query(
    RATE_ON,
    f"""SELECT on_date, account_rk, {to_roubles(to_money("balance_out"))} AS balance_out_rub
    FROM ft_balance_f LEFT JOIN rate_on USING (on_date, currency_rk)""",
)

ACCOUNT_CURRENCY_TURNOVERS = build_query(DAILY_TURNOVER, "FROM daily")

OPENING_BALANCES = build_query(SEED_BALANCES, "FROM seed")

ROLLED_BALANCES = build_query(
    RUNNING_BALANCES,
    "SELECT on_date, account_rk, balance_out, balance_out_rub, char_type FROM rolled",
)

FIRST_DAY_BALANCES = f"FROM ({ROLLED_BALANCES}) WHERE on_date = DATE '2018-01-01'"

REPORT_OPENINGS = _build_report_query("balance_in")

REPORT_TURNOVERS = _build_report_query("turn")

REPORT_CLOSINGS = _build_report_query("balance_out")

_ZERO_BALANCES = ", ".join(
    f"0::DECIMAL(23,8) AS {name}"
    for name in F101_MEASURES
    if name.startswith("balance")
)

TURNOVER_ONLY_REPORT = build_query(
    REPORT, f"SELECT * REPLACE ({_ZERO_BALANCES}) FROM report WHERE {IS_MONTHLY}"
)

BALANCES_AFTER_REDELIVERY = build_query(
    upserted_feed(BALANCE_FEED),
    f"""FROM ft_balance_f WHERE on_date NOT {IN_QUARTER}
    UNION ALL SELECT * EXCLUDE (seq) FROM upserted WHERE seq IS NOT NULL AND on_date {IN_QUARTER}""",
)
