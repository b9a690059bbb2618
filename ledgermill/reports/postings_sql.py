"""DuckDB reference queries for the posting reports."""

from ledgermill.operators.rules_sql import (
    CURRENCY_ON,
    VALUED_LEGS,
    to_money,
    build_query,
    total,
)

_ROUNDED_POSTINGS_CTE = f"""rounded AS (
    SELECT * REPLACE ({to_money("credit_amount")} AS credit_amount, {to_money("debet_amount")} AS debet_amount)
    FROM ft_posting_f)"""
_DEBIT_CREDIT_JOIN = "valued_legs d JOIN valued_legs c ON d.id = c.id AND d.side = 'debit' AND c.side = 'credit'"

ENRICHED_POSTING_LEGS = build_query(
    VALUED_LEGS,
    CURRENCY_ON,
    """SELECT id, side, on_date AS oper_date, account_rk, amount, account_number, char_type, currency_rk, code_iso_char,
           coalesce(l.rate, 1)::DECIMAL(14,8) AS rate, l.rate IS NULL AS rate_missing, amount_rub
    FROM valued_legs l LEFT JOIN currency_on USING (on_date, currency_rk)""",
)

CORRESPONDENCE_MATRIX = build_query(
    VALUED_LEGS,
    f"""SELECT date_trunc('month', d.on_date)::DATE AS month_start,
           d.account_number[:5] AS debet_ledger, c.account_number[:5] AS credit_ledger, count(*) AS n_postings,
           {total("d.amount_rub")} AS debet_rub, {total("c.amount_rub")} AS credit_rub
    FROM {_DEBIT_CREDIT_JOIN} GROUP BY ALL""",
)

UNBALANCED_POSTINGS = build_query(
    VALUED_LEGS,
    _ROUNDED_POSTINGS_CTE,
    f"""compared AS (
        SELECT p.*, d.currency_rk = c.currency_rk AS one_currency,
               if(debet_amount IS NULL, NULL, d.amount_rub) AS debet_rub,
               if(credit_amount IS NULL, NULL, c.amount_rub) AS credit_rub
        FROM {_DEBIT_CREDIT_JOIN} JOIN rounded p ON p.id = d.id)""",
    """SELECT id, oper_date,
           CASE WHEN (debet_amount IS NULL) <> (credit_amount IS NULL) THEN 'one_sided'
                WHEN one_currency AND debet_amount <> credit_amount THEN 'same_currency'
                WHEN NOT one_currency AND abs(debet_rub - credit_rub) > greatest(1, 0.01 * abs(debet_rub),
                    0.01 * abs(credit_rub))
                THEN 'cross_currency' END AS reason,
           debet_rub, credit_rub
    FROM compared WHERE reason IS NOT NULL""",
)

DUPLICATE_POSTINGS = build_query(
    _ROUNDED_POSTINGS_CTE,
    """SELECT id, min(id) OVER copies AS original_id, row_number() OVER copies - 1 AS copy_no, * EXCLUDE (id)
    FROM rounded
    WINDOW copies AS (PARTITION BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
        ORDER BY id)
    QUALIFY copy_no > 0""",
)

REVERSAL_PAIRS = build_query(
    _ROUNDED_POSTINGS_CTE,
    """ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY credit_account_rk, debet_account_rk, credit_amount, debet_amount
                ORDER BY oper_date, id) AS place
        FROM rounded WHERE credit_account_rk <> debet_account_rk AND credit_amount > 0 AND debet_amount > 0)""",
    """SELECT a.id, b.id AS reversal_id, a.oper_date, a.debet_account_rk, a.credit_account_rk, a.debet_amount,
           (b.oper_date - a.oper_date)::INT AS days_between
    FROM ranked a JOIN ranked b ON a.place = b.place
     AND a.debet_account_rk = b.credit_account_rk AND a.credit_account_rk = b.debet_account_rk
     AND a.debet_amount = b.credit_amount AND a.credit_amount = b.debet_amount
    WHERE (a.oper_date, a.id) < (b.oper_date, b.id)""",
)

BACKDATED_POSTINGS = build_query(
    """entered AS (
        SELECT id, oper_date, max(oper_date) OVER (ORDER BY id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS book_date
        FROM ft_posting_f)""",
    """SELECT *, (book_date - oper_date)::INT AS days_late, last_day(book_date) <> last_day(oper_date) AS earlier_month
    FROM entered WHERE oper_date < book_date""",
)

MONETARY_UNIT_SAMPLE = build_query(
    VALUED_LEGS,
    """lined_up AS (
        SELECT id, on_date AS oper_date, abs(amount_rub) AS value_rub,
               (sum(abs(amount_rub)) OVER (ORDER BY id))::DECIMAL(23,8) AS running_rub
        FROM valued_legs WHERE side = 'debit')""",
    """SELECT *, (floor(running_rub)::BIGINT + 500000) // 1000000
              - (floor(running_rub - value_rub)::BIGINT + 500000) // 1000000 AS hits
    FROM lined_up WHERE hits > 0""",
)
