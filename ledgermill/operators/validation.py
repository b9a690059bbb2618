"""Validation of table constraints, which Parquet itself doesn't enforce.

Checks never drop rows. Each one sets ``<column>_fault`` for invalid values and preserves
existing errors, so checks can be chained. :func:`validate` runs the full chain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    char_length,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    rpad,
    rtrim,
    struct,
    substring,
    to_json,
    trim,
    when,
)

from ledgermill.functions import compiled_apart, computed_once, parse_value
from ledgermill.schemas import TEXT, Feed, Field, TableSpec

MISSING = "missing"
UNREADABLE = "unreadable"
TOO_LONG = "too_long"
# Array of the table columns absent from a row's source. An omitted column is distinct from an explicit null.
OMITTED = "omitted"


def fault_column(name: str) -> str:
    return f"{name}_fault"


def default_value(field: Field) -> Column:
    return expr(field.default or "NULL").cast(field.type)


def _with_validation_errors(df: DataFrame, errors: Mapping[str, Column]) -> DataFrame:
    existing_columns = set(df.columns)
    merged_errors = {}
    for name, error in errors.items():
        column = fault_column(name)
        merged_errors[column] = (
            coalesce(column, error) if column in existing_columns else error
        )
    return df.withColumns(merged_errors)


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform ``df`` to the columns and types of ``spec``, and flag values that fail to parse.

    Columns are matched by name, ignoring case and surrounding spaces. Columns missing from ``df``
    are set to null and listed in ``omitted``. Extra columns are passed through.
    """
    input_fields = {field.name.strip(" ").lower(): field for field in df.schema}
    extra_cols = [
        col(f"`{field.name}`")
        for name, field in input_fields.items()
        if name not in spec.columns
    ]
    if OMITTED not in input_fields:
        omitted = [lit(name) for name in spec.columns if name not in input_fields]
        extra_cols.append(array(*omitted).cast("array<string>").alias(OMITTED))
    typed_cols, raw_cols = [], {}
    for field in spec.fields:
        input_field = input_fields.get(field.name)
        value = (
            col(f"`{input_field.name}`") if input_field else lit(None).cast(field.type)
        )
        if input_field and (input_field.dataType != field.type or field.type == TEXT):
            text = value.cast(TEXT)
            value = parse_value(text, field.type)
            if field.type != TEXT:
                # Marking one column is enough to compile the whole projection, including all parsing, separately.
                raw_cols[field.name] = text if raw_cols else compiled_apart(text)
        typed_cols.append(value.alias(field.name))
    typed_df = df.select(
        *typed_cols,
        *extra_cols,
        *(text.alias(f"_text_{name}") for name, text in raw_cols.items()),
    )
    errors = {
        name: when(isnull(name) & (trim(f"_text_{name}") != ""), UNREADABLE)
        for name in raw_cols
    }
    return _with_validation_errors(typed_df, errors).drop(
        *(f"_text_{name}" for name in raw_cols)
    )


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill omitted columns that have a default value. Explicit nulls are preserved."""
    input_columns = {name.strip(" ").lower() for name in df.columns}
    defaults = {}
    for field in spec.fields:
        if field.default is None:
            continue
        if field.name not in input_columns:
            defaults[field.name] = default_value(field)
        elif OMITTED in input_columns:
            is_omitted = array_contains(OMITTED, field.name)
            defaults[field.name] = when(is_omitted, default_value(field)).otherwise(
                col(field.name)
            )
    return df.withColumns(defaults)


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Flag nulls in required and key columns. A generated id may be omitted, but not explicitly null."""
    errors = {}
    for field in spec.fields:
        if field.required or field.name in spec.key:
            is_missing = isnull(field.name)
            if field.name == spec.serial and OMITTED in df.columns:
                is_missing &= ~array_contains(OMITTED, field.name)
            errors[field.name] = when(is_missing, MISSING)
    return _with_validation_errors(df, errors)


def check_text_length(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Flag text longer than its column width, truncate excess trailing spaces, and pad fixed-width columns."""
    errors, resized_cols = {}, {}
    for field in spec.fields:
        if field.width:
            too_long = char_length(rtrim(field.name)) > field.width
            resized = (
                rpad(field.name, field.width, " ")
                if field.padded
                else substring(field.name, 1, field.width)
            )
            errors[field.name] = when(too_long, TOO_LONG)
            resized_cols[field.name] = when(too_long, col(field.name)).otherwise(
                resized
            )
    return _with_validation_errors(df, errors).withColumns(resized_cols)


def check_unique_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate values of ``key``, with their counts in ``n_rows``."""
    return df.groupBy(*key).agg(count(lit(1)).alias("n_rows")).where(col("n_rows") > 1)


def validate(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast and validate ``df``. ``reason`` and ``column_name`` report each row's first error, if any."""
    validated_df = check_text_length(
        check_not_null(apply_defaults(conform_to_schema(df, spec), spec), spec), spec
    )
    checked_columns = [
        name for name in spec.columns if fault_column(name) in validated_df.columns
    ]
    first_error = coalesce(*(fault_column(name) for name in checked_columns))
    first_error_column = coalesce(
        *(when(isnotnull(fault_column(name)), name) for name in checked_columns)
    )
    return validated_df.select(
        "*",
        computed_once(first_error).alias("reason"),
        first_error_column.alias("column_name"),
    )


def validate_feed(df: DataFrame, feed: Feed, has_copies: bool = True) -> DataFrame:
    """Run :func:`validate` on a feed. If ``has_copies`` is set, deduplicate on ``seq``, which requires a shuffle.

    ``delivered`` preserves the raw text. ``source``, ``position`` and, for invalid rows, ``line``
    are added for the quarantine table.
    """
    feed_df = df.dropDuplicates(["seq"]) if has_copies else df
    feed_df = feed_df.withColumn("delivered", struct(*feed.text_columns))
    raw_json = to_json("delivered", {"ignoreNullFields": "false"})
    return validate(feed_df, feed.target).withColumns(
        {
            "source": lit(feed.name),
            "position": col("seq"),
            "line": when(isnotnull("reason"), raw_json),
        }
    )


def row_counts() -> Column:
    """Return an aggregate over validated rows: a struct of the total and invalid row counts."""
    return struct(count(lit(1)).alias("n_rows"), count("reason").alias("n_bad"))


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed :func:`validate`."""
    return validated_df.where(isnull("reason"))


def filter_invalid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed :func:`validate`."""
    return validated_df.where(isnotnull("reason"))
