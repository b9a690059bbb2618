"""Tests for column functions. Account numbers and strings are synthetic, and some are intentionally malformed."""

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from ledgermill import Period
from ledgermill.functions import (
    is_rouble,
    ledger_prefix,
    parse_amount,
    parse_date,
    parse_integer,
    period_bounds,
    signed_by_type,
    to_money,
    to_rate,
    to_roubles,
)
from ledgermill.schemas import INT, MONEY
from tests import helpers
from tests.helpers import make_df


def evaluate(spark, function, input_type, inputs):
    df = make_df(spark, f"x {input_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(function(col("x"))).collect()]


def assert_outputs(spark, function, input_type, expected):
    assert (
        dict(zip(expected, evaluate(spark, function, input_type, expected))) == expected
    )


def round_money(value) -> Decimal:
    return Decimal(str(value)).quantize(
        Decimal("1e-8"), ROUND_HALF_UP, Context(prec=50)
    )


def test_to_money_rounds_half_away_from_zero(spark):
    unit = Decimal("1e-8")
    assert_outputs(
        spark,
        to_money,
        "double",
        {5e-9: unit, -5e-9: -unit, 4.9e-9: 0, 1.000000015: 1 + 2 * unit, None: None},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("amount", [1e15, float("nan"), float("-inf")])
def test_to_money_raises_on_overflow_or_non_finite_amount(spark, amount, ansi):
    with helpers.settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException
    ):
        evaluate(spark, to_money, "double", [amount])


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    pairs=st.lists(
        st.tuples(st.floats(-1e7, 1e7), st.floats(0, 1e5)), min_size=50, max_size=50
    )
)
def test_to_roubles_matches_exact_decimal_arithmetic(spark, pairs):
    product = to_roubles(to_money(col("amount")), to_rate(col("rate")))
    converted = [
        row[0]
        for row in make_df(spark, "amount double, rate double", pairs)
        .select(product)
        .collect()
    ]
    assert converted == [
        round_money(Context(prec=50).multiply(round_money(amount), round_money(rate)))
        for amount, rate in pairs
    ]


def test_parse_date_accepts_only_supported_formats(spark):
    invalid = [
        "31.02.2018",
        "7.3.2018",
        "30102",
        "0000-01-01",
        "2018-01-01 00:00",
        "2018-01-01\n",
    ]
    invalid += ["01-01-2018", "", None]
    valid = {
        " 31.12.2017 ": date(2017, 12, 31),
        "0001-01-01": date.min,
        "31.12.9999": date.max,
    }
    assert_outputs(spark, parse_date, "string", valid | dict.fromkeys(invalid))


def test_parse_integer_requires_ascii_digits_within_type_range(spark):
    invalid = [str(2**63), "1.0", "1e3", "١٢", "\t7", "1 2", "+"]
    assert_outputs(
        spark,
        parse_integer,
        "string",
        {" +007 ": 7, str(-(2**63)): -(2**63)} | dict.fromkeys(invalid),
    )
    assert_outputs(
        spark,
        lambda text: parse_integer(text, INT),
        "string",
        {str(2**31 - 1): 2**31 - 1, str(2**31): None},
    )


def test_parse_amount_rejects_malformed_and_out_of_range_values(spark):
    max_amount = "999999999999999.99999999"
    invalid = dict.fromkeys(
        [
            "1,5",
            "1.",
            ".5",
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            "1e15",
            "1e999999999",
            max_amount + "5",
        ]
    )
    assert_outputs(
        spark,
        parse_amount,
        "string",
        {"-1.5E2": -150.0, "0e999": 0.0, "0.123456789": 0.123456789} | invalid,
    )
    decimal_cases = {
        max_amount + "4": Decimal(max_amount),
        "5e-9": Decimal("1e-8"),
        "1e-999999999": 0,
    }
    assert_outputs(
        spark, lambda text: parse_amount(text, MONEY), "string", decimal_cases | invalid
    )


def test_signed_by_type_recognises_only_uppercase_cyrillic_types(spark):
    assert_outputs(
        spark,
        lambda char_type: signed_by_type(char_type, lit(5)),
        "string",
        {"А": 5, "П": -5, "A": 0, "п": 0, None: 0},
    )


def test_rouble_codes_and_ledger_prefixes(spark):
    assert_outputs(
        spark,
        is_rouble,
        "string",
        {"643": True, "810": True, "840": False, " 643": False},
    )
    assert_outputs(
        spark, ledger_prefix, "string", {"30102810000000000001": "30102", "301": "301"}
    )


def test_period_bounds_in_leap_year(spark):
    expected = (date(2020, 2, 1), date(2020, 2, 29), date(2020, 1, 31))
    assert_outputs(spark, period_bounds, "date", {date(2020, 2, 10): expected})


def test_period_parsing_and_month_splitting():
    period = Period.parse("2017-12-30..2018-02")
    assert [str(month) for month in period.months()] == [
        "2017-12-30..2017-12-31",
        "2018-01-01..2018-01-31",
        "2018-02-01..2018-02-28",
    ]
    assert (len(period), period.opening_date in period) == (61, False)
    with pytest.raises(ValueError, match="before its start"):
        Period.parse("2018-02..2018-01")
