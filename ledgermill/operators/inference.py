"""Type inference for untyped string columns, based on all of their values.

The input is in long format: one row per value, with the text in ``value`` and the ``by`` columns
identifying its source column. This lets a single aggregation handle any number of files and headers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from ledgermill.functions import DATE_FORMATS, parse_amount, parse_date
from ledgermill.functions.text import INTEGER_PATTERN

_LEADING_ZERO = r"\A[+-]?0[0-9]"


def unpivot_text(df: DataFrame) -> DataFrame:
    """Unpivot a DataFrame of string columns into rows of ``column_name`` and ``value``."""
    return df.unpivot([], df.columns, "column_name", "value")


def _trim_values(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return values.select(*by, nullif(trim("value"), lit("")).alias("value"))


def infer_column_types(
    values: DataFrame, by: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Return ``n_values``, ``n_nulls`` and ``inferred_type`` (bigint, double, date or string) per column.

    Integers that have a leading zero or overflow 64 bits are treated as codes, so their column stays a string.
    """
    value = col("value")
    is_code = value.rlike(_LEADING_ZERO) | value.try_cast("bigint").isNull()
    value_type = (
        when(value.rlike(INTEGER_PATTERN), when(is_code, "string").otherwise("bigint"))
        .when(parse_amount(value).isNotNull(), "double")
        .when(parse_date(value).isNotNull(), "date")
        .when(value.isNotNull(), "string")
    )
    n_values = count("kind")

    def has_only_types(*type_names: str) -> Column:
        return count_if(col("kind").isin(*type_names)) == n_values

    inferred_type = (
        when(n_values == 0, "string")
        .when(has_only_types("bigint"), "bigint")
        .when(has_only_types("bigint", "double"), "double")
        .when(has_only_types("date"), "date")
        .otherwise("string")
    )
    return (
        _trim_values(values, by)
        .withColumn("kind", value_type)
        .groupBy(*by)
        .agg(
            n_values.alias("n_values"),
            count_if(isnull("kind")).alias("n_nulls"),
            inferred_type.alias("inferred_type"),
        )
    )


def detect_date_columns(
    values: DataFrame,
    by: Sequence[str] = ("column_name",),
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Find columns whose non-blank values are all dates, and return the count and date range for each format used."""
    format_by_col = {f"_day{index}": fmt for index, fmt in enumerate(formats)}
    parsed = _trim_values(values, by).withColumns(
        {name: parse_date(col("value"), [fmt]) for name, fmt in format_by_col.items()}
    )
    format_stats = (
        struct(
            lit(fmt).alias("date_format"),
            count(name).alias("n_values"),
            F.min(name).alias("min_date"),
            F.max(name).alias("max_date"),
        )
        for name, fmt in format_by_col.items()
    )
    column_stats = parsed.groupBy(*by).agg(
        (count("value") == count(coalesce(*format_by_col))).alias("all_dates"),
        array(*format_stats).alias("forms"),
    )
    return (
        column_stats.where("all_dates")
        .select(*by, inline("forms"))
        .where(col("n_values") > 0)
    )
