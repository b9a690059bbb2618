"""DuckDB reference queries for Form 101 and its supporting schedules."""

from ledgermill.operators.rules_sql import (
    IS_JANUARY,
    IS_MONTHLY,
    REPORT,
    feed_rows,
    with_table_overrides,
    signed_amount,
    build_query,
    total,
    upserted_feed,
)
from ledgermill.schemas import BALANCE_FEED, F101_FIGURES, F101_MEASURES, POSTING_FEED

FORM_101 = build_query(REPORT, f"FROM report WHERE {IS_JANUARY}")

F101_ACCOUNT_DETAIL = build_query(
    REPORT,
    f"""SELECT account_rk, account_number, chapter, ledger_account, characteristic, is_rouble,
           balance_in, turn_deb, turn_cre, balance_out,
           (balance_out - balance_in - {signed_amount("characteristic", "turn_deb - turn_cre")})::DECIMAL(23,8) AS unexplained
    FROM account_figures WHERE {IS_JANUARY}""",
)

F101_HIERARCHY_TOTALS = build_query(
    REPORT,
    f"""placed AS (
        SELECT r.*, section_number, ledger1_account, unnest(['bank', 'chapter', 'section', 'ledger1']) AS level
        FROM report r LEFT JOIN chart_in USING (from_date, to_date, ledger_account) WHERE {IS_JANUARY})""",
    f"""SELECT level, characteristic, if(level = 'bank', NULL, p.chapter) AS chapter,
           if(level IN ('section', 'ledger1'), p.section_number, NULL) AS section_number,
           if(level = 'ledger1', p.ledger1_account, NULL) AS ledger1_account, count(*) AS n_ledger_accounts,
           {", ".join(f"{total(figure + '_total')} AS {figure}_total" for figure in F101_FIGURES)}
    FROM placed p GROUP BY ALL""",
)

F101_CONTROL_BREAKS = build_query(
    REPORT,
    f"monthly AS (FROM report WHERE {IS_MONTHLY})",
    f"""controls AS (
        SELECT from_date, ledger_account, characteristic, 'equation' AS control,
               balance_in_total + {signed_amount("characteristic", "turn_deb_total - turn_cre_total")} AS expected,
               balance_out_total AS actual
        FROM monthly
        UNION ALL
        SELECT from_date, ledger_account, characteristic, 'continuity',
               coalesce(earlier.balance_out_total, 0), coalesce(later.balance_in_total, 0)
        FROM (SELECT * REPLACE (to_date + 1 AS from_date) FROM monthly) earlier
        FULL JOIN monthly later USING (from_date, ledger_account, characteristic)
        WHERE from_date IN (DATE '2018-02-01', DATE '2018-03-01'))""",
    """SELECT * REPLACE (expected::DECIMAL(23,8) AS expected, actual::DECIMAL(23,8) AS actual),
           (actual - expected)::DECIMAL(23,8) AS difference
    FROM controls WHERE actual <> expected""",
)

_MEASURES = ", ".join(F101_MEASURES)

F101_RESTATEMENT = build_query(
    feed_rows(POSTING_FEED),
    upserted_feed(BALANCE_FEED),
    "all_postings AS (FROM (FROM ft_posting_f UNION ALL BY NAME FROM good_posting_feed))",
    f"old AS (UNPIVOT ({FORM_101}) ON {_MEASURES} INTO NAME measure VALUE old_value)",
    f"""new AS (UNPIVOT {with_table_overrides(FORM_101, ft_posting_f="all_postings", ft_balance_f="upserted")}
        ON {_MEASURES} INTO NAME measure VALUE new_value)""",
    """SELECT ledger_account, characteristic, measure, old_value, new_value,
           (new_value - old_value)::DECIMAL(23,8) AS difference
    FROM old JOIN new USING (ledger_account, characteristic, measure) WHERE old_value <> new_value""",
)
