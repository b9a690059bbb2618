"""Column expressions for account numbers, account types and currency codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring, when

# Account types are the Cyrillic capitals U+0410 and U+041F. A Latin "A" is not a valid type.
ASSET = "А"
LIABILITY = "П"
# Current and legacy numeric codes for the rouble. Both are still in use.
ROUBLE_CODES = ("643", "810")


def ledger_prefix(account_number: Column) -> Column:
    """Return the ledger account, which is the first five characters of the account number."""
    return substring(account_number, 1, 5)


def is_rouble(currency_code: Column) -> Column:
    """Return whether the currency code denotes roubles."""
    return currency_code.isin(*ROUBLE_CODES)


def signed_by_type(char_type: Column, net_debit: Column) -> Column:
    """Return the balance change: debits minus credits for assets, negated for liabilities, otherwise 0."""
    return (
        when(char_type == ASSET, net_debit)
        .when(char_type == LIABILITY, -net_debit)
        .otherwise(0)
    )
