"""Strict parsers for raw string columns. Each returns null for invalid input.

Spark's casts alone are too lenient for ledger data: they parse ``30102`` as a year and ``NaN`` or
``1d`` as doubles. The format is validated first, which also avoids exceptions inside the cast.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, trim, try_to_date, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

from ledgermill.schemas import BIGINT, DOUBLE, MONEY

# Date and number formats used by the source systems.
DATE_FORMATS = ("dd.MM.yyyy", "yyyy-MM-dd")
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
AMOUNT_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Below these magnitudes, double precision is enough to tell that an amount fits MONEY or rounds to zero.
_MAX_SAFE_AMOUNT = 9e14
_ZERO_THRESHOLD = 1e-9


def _date_pattern(date_format: str) -> str:
    pattern = re.escape(date_format).replace("yyyy", "(?!0000)[0-9]{4}")
    return r"\A" + re.sub("[yMd]", "[0-9]", pattern) + r"\z"


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid date that exactly matches one of the numeric ``formats``, ignoring surrounding spaces."""
    text = trim(text)
    return coalesce(
        *(
            when(text.rlike(_date_pattern(fmt)), try_to_date(text, fmt))
            for fmt in formats
        )
    )


def parse_integer(text: Column, integer_type: DataType = BIGINT) -> Column:
    """Parse ASCII digits with an optional sign. The value must be within the range of ``integer_type``."""
    text = trim(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(integer_type))


def parse_amount(text: Column, amount_type: DataType = DOUBLE) -> Column:
    """Parse a decimal number with an optional exponent. The rounded value must fit the money type."""
    text = trim(text)
    as_double = when(text.rlike(AMOUNT_PATTERN), text.try_cast(DOUBLE))
    magnitude = F.abs(as_double)
    as_decimal = text.try_cast(MONEY)
    may_fit = magnitude < 2 * _MAX_SAFE_AMOUNT
    if amount_type == DOUBLE:
        return when(magnitude < _MAX_SAFE_AMOUNT, as_double).when(
            may_fit, when(as_decimal.isNotNull(), as_double)
        )
    return when(magnitude < _ZERO_THRESHOLD, 0).when(may_fit, as_decimal)


def parse_value(text: Column, value_type: DataType) -> Column:
    """Parse ``text`` as ``value_type``. Strings pass through unchanged, except that empty strings become null."""
    if isinstance(value_type, StringType):
        return nullif(text, lit(""))
    if isinstance(value_type, DateType):
        return parse_date(text)
    if isinstance(value_type, IntegralType):
        return parse_integer(text, value_type)
    if isinstance(value_type, FractionalType):
        return parse_amount(text, value_type)
    return text.try_cast(value_type)
