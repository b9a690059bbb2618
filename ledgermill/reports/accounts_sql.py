"""DuckDB reference queries for the account reports."""

from ledgermill.operators.rules_sql import (
    ACCOUNT_ON,
    CHART_ON,
    CURRENCY_ON,
    LEGS,
    IS_MONTHLY,
    PERIOD_VERSIONS,
    IN_ROUBLE_CODES,
    to_money_or_zero,
    build_query,
    total,
)

ACCOUNTS_ON_DATE = build_query(
    ACCOUNT_ON,
    CURRENCY_ON,
    CHART_ON,
    """SELECT a.* EXCLUDE (on_date), code_iso_char, chapter, ledger_account_name
    FROM account_on a LEFT JOIN currency_on USING (on_date, currency_rk)
    LEFT JOIN chart_on c ON c.on_date = a.on_date AND ledger_account = account_number[:5]
    WHERE a.on_date = DATE '2018-02-15'""",
)

ACCOUNT_CLASSES_BY_MONTH = build_query(
    PERIOD_VERSIONS,
    f"monthly AS (FROM account_in WHERE {IS_MONTHLY})",
    """SELECT from_date, to_date, from_date - 1 AS opening_date, account_rk, ledger_account, characteristic, is_rouble,
           chapter, section_number, ledger1_account,
           EXISTS (FROM monthly p WHERE p.account_rk = m.account_rk AND p.to_date + 1 = m.from_date
                   AND (p.ledger_account <> m.ledger_account OR p.characteristic <> m.characteristic
                        OR p.is_rouble <> m.is_rouble)) AS reclassified
    FROM monthly m LEFT JOIN chart_in USING (from_date, to_date, ledger_account)""",
)

VERSION_GAPS_OVERLAPS = build_query(
    """versions(table_name, entity_key, start_date, end_date) AS (
        SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM md_account_d
        UNION ALL SELECT 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date FROM md_currency_d
        UNION ALL SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date
            FROM md_exchange_rate_d
        UNION ALL SELECT 'md_ledger_account_s', ledger_account, start_date, end_date FROM md_ledger_account_s)""",
    """reached AS (
        SELECT *, max(coalesce(end_date, 'infinity')) OVER (
            PARTITION BY table_name, entity_key ORDER BY start_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
        FROM versions WHERE end_date IS NULL OR end_date >= start_date)""",
    """SELECT table_name, entity_key, start_date, 'inverted' AS issue, start_date AS from_date, end_date AS to_date
    FROM versions WHERE end_date < start_date
    UNION ALL SELECT table_name, entity_key, start_date, 'overlap', start_date,
        nullif(least(end_date, reach), 'infinity')
    FROM reached WHERE start_date <= reach
    UNION ALL SELECT table_name, entity_key, start_date, 'gap', reach + 1, start_date - 1
    FROM reached WHERE start_date - 1 > reach""",
)

COMPACT_ACCOUNT_HISTORY = build_query(
    """cuts AS (
        SELECT account_rk, data_actual_date AS first_day FROM md_account_d
        UNION SELECT account_rk, data_actual_end_date + 1 FROM md_account_d)""",
    """stretches AS (SELECT *, lead(first_day) OVER (PARTITION BY account_rk ORDER BY first_day) - 1 AS last_day
        FROM cuts)""",
    """states AS (
        FROM stretches JOIN md_account_d USING (account_rk)
        WHERE first_day BETWEEN data_actual_date AND data_actual_end_date
        QUALIFY row_number() OVER (PARTITION BY account_rk, first_day ORDER BY data_actual_date DESC) = 1)""",
    """runs AS (
        SELECT *, last_day - sum(last_day - first_day + 1) OVER (
            PARTITION BY account_rk, account_number, char_type, currency_rk, currency_code
                ORDER BY first_day)::INT AS run
        FROM states)""",
    """SELECT min(first_day) AS data_actual_date, max(last_day) AS data_actual_end_date,
           account_rk, account_number, char_type, currency_rk, currency_code
    FROM runs GROUP BY account_rk, account_number, char_type, currency_rk, currency_code, run""",
)

ACCOUNT_CHART_ISSUES = build_query(
    ACCOUNT_ON,
    CURRENCY_ON,
    CHART_ON,
    """audited AS (
        SELECT a.*, c.* EXCLUDE (on_date), k.currency_rk IS NULL AS lacks_currency,
               count(*) OVER (PARTITION BY account_number) AS n_holders
        FROM account_on a LEFT JOIN currency_on k USING (on_date, currency_rk)
        LEFT JOIN chart_on c ON c.on_date = a.on_date AND ledger_account = account_number[:5]
        WHERE a.on_date = DATE '2018-03-31')""",
    f"""FROM (SELECT account_rk, unnest([
        CASE WHEN NOT regexp_full_match(account_number, '[0-9]{{20}}') THEN 'bad_number' END,
        CASE WHEN n_holders > 1 THEN 'shared_number' END,
        CASE WHEN char_type NOT IN ('А', 'П') THEN 'bad_type' END,
        CASE WHEN ledger_account IS NULL THEN 'no_entry' WHEN chapter IS NULL THEN 'no_chapter' END,
        CASE WHEN characteristic <> char_type THEN 'type_mismatch' END,
        CASE WHEN is_rub_only = 1 AND currency_code NOT {IN_ROUBLE_CODES} THEN 'rouble_only' END,
        CASE WHEN lacks_currency THEN 'no_currency' END]) AS issue, account_number FROM audited)
    WHERE issue IS NOT NULL""",
)

DORMANT_ACCOUNTS = build_query(
    ACCOUNT_ON,
    LEGS,
    """dated AS (
        SELECT account_rk, account_number,
               (SELECT min(data_actual_date) FROM md_account_d v WHERE v.account_rk = a.account_rk) AS opened_on,
               (SELECT max(l.on_date) FROM legs l
                WHERE l.account_rk = a.account_rk AND l.on_date <= DATE '2018-03-31') AS last_posting_date
        FROM account_on a WHERE on_date = DATE '2018-03-31')""",
    """SELECT *, (DATE '2018-03-31' - coalesce(last_posting_date, opened_on))::INT AS idle_days FROM dated
    WHERE opened_on < DATE '2018-03-02' AND (last_posting_date IS NULL OR last_posting_date < DATE '2018-03-02')""",
)

ORPHAN_FACTS = build_query(
    ACCOUNT_ON,
    LEGS,
    f"""facts AS (
        SELECT side AS source, account_rk, on_date, amount FROM legs
        UNION ALL SELECT 'balance', account_rk, on_date, {to_money_or_zero("balance_out")} FROM ft_balance_f)""",
    f"""SELECT source, account_rk,
           CASE WHEN account_rk IN (SELECT account_rk FROM md_account_d) THEN 'not_in_force'
               ELSE 'unknown' END AS reason,
           count(*) AS n_facts, min(on_date) AS first_date, max(on_date) AS last_date, {total("amount")} AS amount
    FROM facts ANTI JOIN account_on USING (on_date, account_rk) GROUP BY source, account_rk""",
)
