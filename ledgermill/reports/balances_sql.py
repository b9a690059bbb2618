"""DuckDB reference queries for the balance reports."""

from ledgermill.operators.rules_sql import (
    CHART_ON,
    CURRENCY_ON,
    IN_QUARTER,
    RATE_ON,
    RUNNING_BALANCES,
    IN_ROUBLE_CODES,
    SEED_BALANCES,
    VALUED_LEGS,
    to_money_or_zero,
    to_money,
    to_roubles,
    signed_amount,
    build_query,
    total,
)

SUPPLIED_BALANCES_IN_ROUBLES = build_query(
    RATE_ON,
    CURRENCY_ON,
    f"""SELECT on_date, account_rk, currency_rk, code_iso_char, {to_money_or_zero("b.balance_out")} AS balance_out,
           coalesce(r.rate, 1)::DECIMAL(14,8) AS rate, r.rate IS NULL AS rate_missing,
           {to_roubles(to_money_or_zero("b.balance_out"), "r.rate")} AS balance_out_rub
    FROM ft_balance_f b LEFT JOIN rate_on r USING (on_date, currency_rk)
    LEFT JOIN currency_on USING (on_date, currency_rk)""",
)

BALANCE_RECONCILIATION = build_query(
    RUNNING_BALANCES,
    f"""SELECT on_date, account_rk, {to_money("b.balance_out")} AS supplied, r.balance_out AS computed,
           (supplied - computed)::DECIMAL(23,8) AS difference,
           CASE WHEN computed IS NULL THEN 'no_account' WHEN supplied IS NULL THEN 'no_amount'
                WHEN b.currency_rk <> r.currency_rk THEN 'other_currency'
                WHEN abs(difference) < 0.01 THEN 'match' ELSE 'break' END AS status
    FROM ft_balance_f b LEFT JOIN rolled r USING (on_date, account_rk) WHERE on_date {IN_QUARTER}""",
)

FX_REVALUATION = build_query(
    RUNNING_BALANCES,
    f"""SELECT on_date, account_rk, currency_rk, balance_out, balance_out_rub AS booked_rub, rate,
           (balance_out * rate)::DECIMAL(23,8) AS market_rub, (market_rub - booked_rub)::DECIMAL(23,8) AS difference
    FROM rolled LEFT JOIN rate_on USING (on_date, currency_rk)
    WHERE on_date = last_day(on_date) AND currency_code NOT {IN_ROUBLE_CODES}""",
)

DAILY_TRIAL_BALANCE = build_query(
    RUNNING_BALANCES,
    CHART_ON,
    f"""SELECT r.on_date, chapter, count(*) AS n_accounts,
           {total("balance_out_rub", "char_type = 'А'")} AS assets_rub,
           {total("balance_out_rub", "char_type = 'П'")} AS liabilities_rub,
           (assets_rub - liabilities_rub)::DECIMAL(23,8) AS difference_rub,
           {total("debet_amount_rub")} AS debet_rub, {total("credit_amount_rub")} AS credit_rub
    FROM rolled r LEFT JOIN turnover USING (on_date, account_rk)
    LEFT JOIN chart_on c ON c.on_date = r.on_date AND ledger_account = account_number[:5]
    GROUP BY r.on_date, chapter""",
)

# Round the mean using integer units of 1e-8, because DuckDB divides decimals as doubles.
AVERAGE_DAILY_BALANCE = build_query(
    RUNNING_BALANCES,
    """monthly AS (
        SELECT account_rk, date_trunc('month', on_date)::DATE AS month_start, count(*)::INT AS n_days,
               sum((balance_out * 100000000)::HUGEINT) AS units, min(balance_out) AS min_balance,
               max(balance_out) AS max_balance, arg_max(balance_out, on_date) AS last_balance
        FROM rolled GROUP BY ALL)""",
    """SELECT account_rk, month_start, n_days,
           ((sign(units) * ((2 * abs(units) + n_days) // (2 * n_days)))::DECIMAL(23,0)
            * 0.00000001)::DECIMAL(23,8) AS avg_balance,
           min_balance, max_balance, last_balance
    FROM monthly""",
)

NEGATIVE_BALANCE_SPELLS = build_query(
    RUNNING_BALANCES,
    """negative AS (
        SELECT *, on_date - row_number() OVER (PARTITION BY account_rk ORDER BY on_date)::INT AS spell
        FROM rolled WHERE balance_out < 0)""",
    """SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, count(*)::INT AS n_days,
           min(balance_out) AS lowest_balance, first(on_date ORDER BY balance_out, on_date) AS lowest_date
    FROM negative GROUP BY account_rk, spell""",
)

CURRENCY_POSITION = build_query(
    RUNNING_BALANCES,
    CURRENCY_ON,
    f"""positions AS (
        SELECT on_date, currency_rk, count(*) AS n_accounts, {total("balance_out", "char_type = 'А'")} AS assets,
               {total("balance_out", "char_type = 'П'")} AS liabilities
        FROM rolled GROUP BY ALL)""",
    f"""SELECT on_date, currency_rk, code_iso_char, n_accounts, assets, liabilities,
           (assets - liabilities)::DECIMAL(23,8) AS net_position, {to_roubles("net_position")} AS net_position_rub
    FROM positions LEFT JOIN rate_on USING (on_date, currency_rk) LEFT JOIN currency_on USING (on_date, currency_rk)""",
)

OPEN_ITEM_AGEING = build_query(
    VALUED_LEGS,
    SEED_BALANCES,
    """covered AS (SELECT account_rk, char_type FROM account_on
        WHERE on_date = DATE '2018-03-31' AND char_type IN ('А', 'П'))""",
    f"""movements AS (
        SELECT account_rk, on_date, balance_out AS movement FROM seed JOIN covered USING (account_rk)
        UNION ALL SELECT account_rk, on_date, {signed_amount("char_type", "if(side = 'debit', amount, -amount)")}
        FROM legs JOIN covered USING (account_rk) WHERE on_date {IN_QUARTER})""",
    """items AS (
        SELECT *, DATE '2018-03-31' - on_date AS age, least(movement,
            sum(greatest(movement, 0)) OVER (PARTITION BY account_rk ORDER BY on_date ROWS UNBOUNDED PRECEDING)
            + sum(least(movement, 0)) OVER (PARTITION BY account_rk)) AS unsettled
        FROM movements)""",
    f"""SELECT account_rk, {total("unsettled")} AS open_amount, {total("unsettled", "age <= 7")} AS age_0_7,
           {total("unsettled", "age BETWEEN 8 AND 30")} AS age_8_30,
           {total("unsettled", "age BETWEEN 31 AND 60")} AS age_31_60,
           {total("unsettled", "age > 60")} AS age_61_plus, min(on_date) AS oldest_date
    FROM items WHERE unsettled > 0 GROUP BY account_rk""",
)

ACCOUNT_STATEMENTS = build_query(
    VALUED_LEGS,
    SEED_BALANCES,
    f"""SELECT account_rk, row_number() OVER in_order AS line_no, l.on_date AS oper_date, id, side, other_account_rk,
           amount,
           (coalesce(balance_out, 0) + sum({signed_amount("char_type", "if(side = 'debit', amount, -amount)")}) OVER in_order
           )::DECIMAL(23,8) AS balance_after
    FROM valued_legs l LEFT JOIN seed USING (account_rk) WHERE l.on_date {IN_QUARTER}
    WINDOW in_order AS (PARTITION BY account_rk ORDER BY l.on_date, id, side DESC)""",
)
