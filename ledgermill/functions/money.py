"""Exact money arithmetic.

Amounts arrive as doubles, whose sums depend on row order, so they are rounded to decimals before
summing. Sums are cast back to a narrower decimal type before further arithmetic, because Spark
silently reduces the scale when a result needs more than 38 digits of precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, raise_error, when
from pyspark.sql.types import DecimalType

from ledgermill.schemas import MONEY, RATE


def _to_decimal(value: Column, decimal_type: DecimalType) -> Column:
    # Even in ANSI mode a cast turns NaN and infinity into null, which a sum would then skip.
    cast_error = raise_error(
        f"value is not finite or does not fit {decimal_type.simpleString()}"
    )
    return coalesce(value.cast(decimal_type), when(value.isNotNull(), cast_error))


def to_money(amount: Column) -> Column:
    """Round to 8 decimal places, ties away from zero. Nulls are preserved; NaN and overflow raise an error."""
    return _to_decimal(amount, MONEY)


def to_rate(rate: Column) -> Column:
    """Round an exchange rate like :func:`to_money`."""
    return _to_decimal(rate, RATE)


def zero_money() -> Column:
    return lit(0).cast(MONEY)


def money_or_zero(amount: Column) -> Column:
    """Apply :func:`to_money`, replacing null with 0."""
    return coalesce(to_money(amount), zero_money())


def sum_money(amount: Column) -> Column:
    """Return the exact sum of a decimal column, or 0 if it has no non-null values."""
    return money_or_zero(F.sum(amount))


def to_roubles(amount: Column, rate: Column) -> Column:
    """Convert to roubles by multiplying the rounded amount and rate, then rounding the exact product once."""
    return to_money(amount.cast(MONEY) * rate.cast(RATE))
