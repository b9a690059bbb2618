"""Every query expressible in SQL must return exactly the same result as its reference SQL."""

import pytest
from pyspark.sql.functions import col, expr

from ledgermill.queries import steps, steps_sql
from ledgermill.reports import (
    accounts,
    balances,
    feeds,
)
from tests.compare import assert_matches_sql


def test_sql_comparison_detects_difference_in_eighth_decimal_place(spark, untidy_books):
    perturbed_balance = (col("balance_out") + expr("0.00000001")).cast("decimal(23,8)")
    result = steps.opening_balances(spark, untidy_books).withColumn(
        "balance_out", perturbed_balance
    )
    with pytest.raises(AssertionError, match="unexpected"):
        assert_matches_sql(result, steps_sql.OPENING_BALANCES, untidy_books)
