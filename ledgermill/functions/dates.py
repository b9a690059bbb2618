"""Column expressions for dates and periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, last_day, struct, trunc

from ledgermill.periods import Period


def date_literal(day: date) -> Column:
    """Return a date literal that, unlike ``F.lit``, is correct for every year from 1 to 9999."""
    return expr(f"DATE '{day.isoformat()}'")


def in_period(day: Column, period: Period) -> Column:
    """Return whether ``day`` falls within ``period``, inclusive of both bounds."""
    return day.between(date_literal(period.start), date_literal(period.end))


def month_start(day: Column) -> Column:
    return trunc(day, "month")


def period_bounds(day: Column) -> Column:
    """Return a struct with the first and last day of ``day``'s month and the last day of the previous month."""
    first_day = month_start(day)
    return struct(
        first_day.alias("from_date"),
        last_day(day).alias("to_date"),
        date_sub(first_day, 1).alias("opening_date"),
    )
