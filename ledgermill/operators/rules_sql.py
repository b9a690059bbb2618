"""Reference implementation of the ledger's business rules in DuckDB SQL, written for clarity rather than scale.

The ``*_sql`` modules use these building blocks to define each query's expected output, and the
tests compare the Spark results against it. A block is a tuple of common table expressions (CTEs)
with its dependencies first and its own CTEs last.
"""

from __future__ import annotations

from pyspark.sql.types import DateType, FractionalType, IntegralType

from ledgermill.schemas import F101_FIGURES, Feed, Field, TableSpec

CteBlock = tuple[str, ...]


def build_query(*parts: CteBlock | str) -> str:
    """Build a query from CTE blocks, individual CTEs and a final SELECT, deduplicating shared CTEs."""
    *blocks, select = parts
    ctes = dict.fromkeys(
        cte
        for block in blocks
        for cte in ((block,) if isinstance(block, str) else block)
    )
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select if ctes else select


def to_money(value: str) -> str:
    """Cast a double to money via VARCHAR, to round its shortest decimal form rather than its binary value."""
    return f"({value})::VARCHAR::DECIMAL(23,8)"


def to_money_or_zero(value: str) -> str:
    return to_money(f"coalesce({value}, 0)")


def total(value: str, condition: str = "true") -> str:
    return f"coalesce(sum({value}) FILTER ({condition}), 0)::DECIMAL(23,8)"


def to_roubles(value: str, rate: str = "rate") -> str:
    return f"(({value})::DECIMAL(23,8) * coalesce({rate}, 1)::DECIMAL(14,8))::DECIMAL(23,8)"


def signed_amount(char_type: str, net_debit: str) -> str:
    return f"(CASE {char_type} WHEN 'А' THEN {net_debit} WHEN 'П' THEN -({net_debit}) ELSE 0 END)"


IN_QUARTER = "BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'"
IN_ROUBLE_CODES = "IN ('643', '810')"

DAYS = (
    """days AS (
        SELECT oper_date AS on_date FROM ft_posting_f UNION SELECT on_date FROM ft_balance_f
        UNION SELECT range::DATE FROM range(DATE '2017-12-01', DATE '2018-04-01', INTERVAL 1 DAY))""",
)


def _build_as_of_ctes(
    name: str,
    table: str,
    entity_key: str,
    columns: str = "v.*",
    start_column: str = "data_actual_date",
) -> CteBlock:
    end_column = "end_date" if start_column == "start_date" else "data_actual_end_date"
    return (
        *DAYS,
        f"""{name} AS (
            SELECT on_date, {columns} FROM days
            JOIN {table} v ON on_date BETWEEN {start_column} AND coalesce({end_column}, 'infinity')
            QUALIFY row_number() OVER (PARTITION BY on_date, v.{entity_key} ORDER BY {start_column} DESC) = 1)""",
    )


ACCOUNT_ON = _build_as_of_ctes("account_on", "md_account_d", "account_rk")
CURRENCY_ON = _build_as_of_ctes(
    "currency_on", "md_currency_d", "currency_rk", "currency_rk, code_iso_char"
)
RATE_ON = _build_as_of_ctes(
    "rate_on",
    "md_exchange_rate_d",
    "currency_rk",
    "currency_rk, reduced_cource::VARCHAR::DECIMAL(14,8) AS rate",
)
CHART_ON = _build_as_of_ctes(
    "chart_on",
    "md_ledger_account_s",
    "ledger_account",
    "v.* REPLACE (v.ledger_account::VARCHAR AS ledger_account)",
    "start_date",
)

LEGS = (
    f"""legs AS (
        SELECT id, oper_date AS on_date, 'debit' AS side, debet_account_rk AS account_rk,
               credit_account_rk AS other_account_rk, {to_money_or_zero("debet_amount")} AS amount FROM ft_posting_f
        UNION ALL
        SELECT id, oper_date, 'credit', credit_account_rk, debet_account_rk, {to_money_or_zero("credit_amount")}
        FROM ft_posting_f)""",
)

VALUED_LEGS = (
    *LEGS,
    *ACCOUNT_ON,
    *RATE_ON,
    f"""valued_legs AS (
        SELECT legs.*, account_number, char_type, currency_rk, currency_code, rate, {to_roubles("amount")} AS amount_rub
        FROM legs LEFT JOIN account_on USING (on_date, account_rk) LEFT JOIN rate_on USING (on_date, currency_rk))""",
)

DAILY_TURNOVER = (
    *LEGS,
    f"""daily AS (
        SELECT on_date, account_rk, {total("amount", "side = 'credit'")} AS credit_amount,
               {total("amount", "side = 'debit'")} AS debet_amount, count(*) AS n_sides
        FROM legs GROUP BY ALL)""",
)

TURNOVER = (
    *DAILY_TURNOVER,
    *ACCOUNT_ON,
    *RATE_ON,
    f"""turnover AS (
        SELECT on_date, account_rk, credit_amount, {to_roubles("credit_amount")} AS credit_amount_rub,
               debet_amount, {to_roubles("debet_amount")} AS debet_amount_rub
        FROM daily LEFT JOIN account_on USING (on_date, account_rk) LEFT JOIN rate_on USING (on_date, currency_rk))""",
)

SEED_BALANCES = (
    *RATE_ON,
    f"""seed AS (
        SELECT on_date, account_rk, {to_money_or_zero("b.balance_out")} AS balance_out,
               {to_roubles(to_money_or_zero("b.balance_out"))} AS balance_out_rub
        FROM ft_balance_f b LEFT JOIN rate_on USING (on_date, currency_rk) WHERE on_date = DATE '2017-12-31')""",
)

# Gaps and islands: consecutive valid days share a `run` value. With no earlier gap, it is the day before the run began.
RUNNING_BALANCES = (
    *TURNOVER,
    *SEED_BALANCES,
    f"""moves AS (
        SELECT a.*, on_date - row_number() OVER (PARTITION BY account_rk ORDER BY on_date)::INT AS run,
               coalesce({signed_amount("char_type", "debet_amount - credit_amount")}, 0) AS move,
               coalesce({signed_amount("char_type", "debet_amount_rub - credit_amount_rub")}, 0) AS move_rub
        FROM account_on a LEFT JOIN turnover USING (on_date, account_rk) WHERE on_date {IN_QUARTER})""",
    """rolled AS (
        SELECT m.*, (coalesce(s.balance_out, 0) + sum(move) OVER so_far)::DECIMAL(23,8) AS balance_out,
               (coalesce(s.balance_out_rub, 0) + sum(move_rub) OVER so_far)::DECIMAL(23,8) AS balance_out_rub
        FROM moves m LEFT JOIN seed s ON s.account_rk = m.account_rk AND s.on_date = m.run
        WINDOW so_far AS (PARTITION BY m.account_rk, run ORDER BY m.on_date))""",
    "balances AS (FROM seed UNION ALL SELECT on_date, account_rk, balance_out, balance_out_rub FROM rolled)",
)

IS_JANUARY = "to_date = DATE '2018-01-31'"
IS_MONTHLY = "to_date = last_day(from_date)"

PERIOD_VERSIONS = (
    """periods(from_date, to_date) AS (
        VALUES (DATE '2018-01-01', DATE '2018-01-31'), (DATE '2018-02-01', DATE '2018-02-28'),
               (DATE '2018-03-01', DATE '2018-03-31'), (DATE '2018-01-01', DATE '2018-03-31'))""",
    f"""account_in AS (
        SELECT *, account_number[:5] AS ledger_account, char_type AS characteristic, currency_code {IN_ROUBLE_CODES} AS is_rouble
        FROM periods JOIN md_account_d ON greatest(data_actual_date, from_date) <= least(data_actual_end_date, to_date)
        QUALIFY row_number() OVER (PARTITION BY from_date, to_date, account_rk ORDER BY data_actual_date DESC) = 1)""",
    """chart_in AS (
        SELECT from_date, to_date, c.ledger_account::VARCHAR AS ledger_account, chapter, section_number, ledger1_account
        FROM periods JOIN md_ledger_account_s c ON greatest(start_date, from_date) <= least(end_date, to_date)
        QUALIFY row_number() OVER (PARTITION BY from_date, to_date, c.ledger_account ORDER BY start_date DESC) = 1)""",
)


def by_currency(figure: str) -> str:
    filters = {"rub": "is_rouble", "val": "NOT is_rouble", "total": "true"}
    return ", ".join(
        f"{total(figure, condition)} AS {figure}_{suffix}"
        for suffix, condition in filters.items()
    )


REPORT = (
    *RUNNING_BALANCES,
    *PERIOD_VERSIONS,
    """period_turnover AS (
        SELECT from_date, to_date, account_rk, sum(debet_amount_rub) AS debits, sum(credit_amount_rub) AS credits
        FROM periods JOIN turnover ON on_date BETWEEN from_date AND to_date GROUP BY ALL)""",
    """account_figures AS (
        SELECT a.*, chapter,
               coalesce(opening.balance_out_rub, 0)::DECIMAL(23,8) AS balance_in,
               coalesce(debits, 0)::DECIMAL(23,8) AS turn_deb, coalesce(credits, 0)::DECIMAL(23,8) AS turn_cre,
               coalesce(closing.balance_out_rub, 0)::DECIMAL(23,8) AS balance_out
        FROM account_in a
        LEFT JOIN chart_in USING (from_date, to_date, ledger_account)
        LEFT JOIN period_turnover USING (from_date, to_date, account_rk)
        LEFT JOIN balances opening ON opening.account_rk = a.account_rk AND opening.on_date = from_date - 1
        LEFT JOIN balances closing ON closing.account_rk = a.account_rk AND closing.on_date = to_date)""",
    f"""report AS (
        SELECT from_date, to_date, chapter, ledger_account, characteristic, {", ".join(map(by_currency, F101_FIGURES))}
        FROM account_figures GROUP BY ALL)""",
    """checked_report AS (
        SELECT *, chapter IS NOT NULL AND count(*) OVER (PARTITION BY from_date, to_date, ledger_account) = 1 AS stored
        FROM report)""",
)


def parse_date_sql(text: str) -> str:
    iso = f"regexp_replace(trim({text}, ' '), '^([0-9]{{2}})[.]([0-9]{{2}})[.]([0-9]{{4}})$', '\\3-\\2-\\1')"
    matches_format = f"regexp_full_match({iso}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {iso} NOT LIKE '0000%'"
    return f"CASE WHEN {matches_format} THEN try_cast({iso} AS DATE) END"


def parse_integer_sql(text: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast({text} AS {sql_type}) END"


def parse_amount_sql(text: str, sql_type: str = "DOUBLE") -> str:
    matches_format = (
        f"regexp_full_match({text}, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *')"
    )
    return f"""CASE WHEN {matches_format} AND try_cast({text} AS DECIMAL(23,8)) IS NOT NULL
        THEN try_cast({text} AS {sql_type}) END"""


def _field_value_sql(field: Field, text: str) -> str:
    if isinstance(field.type, DateType):
        return parse_date_sql(text)
    if isinstance(field.type, IntegralType):
        return parse_integer_sql(text, field.type.simpleString())
    if isinstance(field.type, FractionalType):
        return parse_amount_sql(text, field.type.simpleString())
    return (
        f"rpad(nullif({text}, ''), {field.width}, ' ')"
        if field.padded
        else f"nullif({text}[:{field.width}], '')"
    )


def _field_error_sql(field: Field, text: str) -> str:
    error_if_empty = "'missing'" if field.required else "NULL"
    if field.width:
        return f"""CASE WHEN {text} = '' THEN {error_if_empty}
            WHEN length(rtrim({text}, ' ')) > {field.width} THEN 'too_long' END"""
    is_malformed = f"{text} IS NOT NULL AND {_field_value_sql(field, text)} IS NULL"
    return f"CASE WHEN trim({text}, ' ') = '' THEN {error_if_empty} WHEN {is_malformed} THEN 'unreadable' END"


def typed_columns(fields: list[Field]) -> str:
    """Build parsed value and validation error columns from ``<column>_text`` inputs, which are null only if omitted."""
    return ",\n".join(
        f"""{_field_value_sql(field, field.name + '_text')} AS {field.name},
            {_field_error_sql(field, field.name + '_text')} AS {field.name}_fault"""
        for field in fields
    )


def feed_rows(feed: Feed) -> CteBlock:
    """Build the CTEs ``checked_<feed>`` (one row per seq, with values and errors) and ``good_<feed>`` (valid rows)."""
    fields = [field for field in feed.target.fields if field.name in feed.text_columns]
    text_exprs = ", ".join(
        f"{name} AS {name}_raw, coalesce({name}, '') AS {name}_text"
        for name in feed.text_columns
    )
    errors = ", ".join(f"{name}_fault" for name in feed.text_columns)
    return (
        f"""checked_{feed.name} AS (SELECT *, {typed_columns(fields)}
            FROM (SELECT DISTINCT seq, received_at, {text_exprs} FROM {feed.name}))""",
        f"""good_{feed.name} AS (
            SELECT seq, {", ".join(feed.text_columns)} FROM checked_{feed.name} WHERE coalesce({errors}) IS NULL)""",
    )


def upserted_feed(feed: Feed) -> CteBlock:
    """Build the ``upserted`` CTE: the target with the feed's valid rows upserted, and the latest ``seq`` if any."""
    spec = feed.target
    return (
        *feed_rows(feed),
        f"""upserted AS (
            SELECT {", ".join(spec.columns)}, seq FROM (FROM {spec.name} UNION ALL BY NAME FROM good_{feed.name})
            QUALIFY row_number() OVER (PARTITION BY {", ".join(spec.key)} ORDER BY seq DESC NULLS LAST) = 1)""",
    )


def upsert_action(spec: TableSpec) -> str:
    """Build the expression for a row's upsert action, given ``upserted u`` left joined to the target table as ``s``."""
    is_unchanged = " AND ".join(
        f"u.{field.name} IS NOT DISTINCT FROM s.{field.name}"
        for field in spec.value_fields
    )
    return f"""CASE WHEN seq IS NULL THEN 'kept' WHEN s.{spec.key[0]} IS NULL THEN 'inserted'
                    WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END"""


def with_table_overrides(query: str, **overrides: str) -> str:
    """Wrap ``query`` in a subquery where each table named in ``overrides`` is replaced by the given relation."""
    ctes = ", ".join(f"{name} AS (FROM {source})" for name, source in overrides.items())
    return f"(WITH {ctes} FROM ({query}))"
