"""DuckDB reference queries for the turnover reports."""

from ledgermill.operators.rules_sql import (
    LEGS,
    IN_ROUBLE_CODES,
    TURNOVER,
    VALUED_LEGS,
    build_query,
    total,
)

MISSING_RATE_EXPOSURE = build_query(
    VALUED_LEGS,
    f"""exposure AS (
        SELECT on_date, currency_rk, count(*) AS n_sides, count(DISTINCT account_rk) AS n_accounts,
               {total("abs(amount)")} AS amount
        FROM valued_legs WHERE currency_code NOT {IN_ROUBLE_CODES} AND rate IS NULL GROUP BY ALL)""",
    """SELECT e.*, reduced_cource::VARCHAR::DECIMAL(14,8) AS last_rate, data_actual_date AS last_rate_date
    FROM exposure e ASOF LEFT JOIN (FROM md_exchange_rate_d WHERE reduced_cource IS NOT NULL) r
      ON e.currency_rk = r.currency_rk AND on_date >= data_actual_date""",
)

TOP_ACCOUNTS_BY_TURNOVER = build_query(
    TURNOVER,
    f"""monthly AS (
        SELECT date_trunc('month', on_date)::DATE AS month_start, account_number[:5] AS ledger_account, account_rk,
               {total("debet_amount_rub + credit_amount_rub")} AS turnover_rub
        FROM turnover JOIN account_on USING (on_date, account_rk) GROUP BY ALL)""",
    """SELECT month_start, ledger_account,
           (row_number() OVER (PARTITION BY month_start, ledger_account
               ORDER BY turnover_rub DESC, account_rk))::INT AS place,
           account_rk, turnover_rub,
           turnover_rub::DOUBLE / nullif(sum(turnover_rub) OVER (PARTITION BY month_start, ledger_account),
           0)::DOUBLE AS share
    FROM monthly QUALIFY place <= 10""",
)

TURNOVER_SPIKES = build_query(
    LEGS,
    f"""debits AS (SELECT account_rk, on_date, {total('amount')} AS debet_amount FROM legs WHERE side = 'debit'
        GROUP BY ALL)""",
    f"""SELECT d.account_rk, d.on_date, d.debet_amount, count(*)::INT AS prior_days,
           {total("h.debet_amount")} AS prior_amount
    FROM debits d JOIN debits h ON h.account_rk = d.account_rk AND h.on_date BETWEEN d.on_date - 30 AND d.on_date - 1
    GROUP BY ALL HAVING prior_days >= 5 AND prior_amount > 0 AND d.debet_amount * prior_days > 10 * prior_amount""",
)
