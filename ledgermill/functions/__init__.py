"""Column expressions that use only Spark built-in functions and run in the JVM."""

from ledgermill.functions.accounts import (
    ASSET,
    LIABILITY,
    is_rouble,
    ledger_prefix,
    signed_by_type,
)
from ledgermill.functions.dates import (
    date_literal,
    in_period,
    month_start,
    period_bounds,
)
from ledgermill.functions.evaluation import compiled_apart, computed_once
from ledgermill.functions.money import (
    money_or_zero,
    sum_money,
    to_money,
    to_rate,
    to_roubles,
    zero_money,
)
from ledgermill.functions.text import (
    DATE_FORMATS,
    parse_amount,
    parse_date,
    parse_integer,
    parse_value,
)

__all__ = [
    "ASSET",
    "DATE_FORMATS",
    "LIABILITY",
    "compiled_apart",
    "computed_once",
    "date_literal",
    "in_period",
    "is_rouble",
    "ledger_prefix",
    "money_or_zero",
    "month_start",
    "parse_amount",
    "parse_date",
    "parse_integer",
    "parse_value",
    "period_bounds",
    "signed_by_type",
    "sum_money",
    "to_money",
    "to_rate",
    "to_roubles",
    "zero_money",
]
