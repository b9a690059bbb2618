from decimal import Decimal
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col

from ledgermill.operators import skew
from ledgermill.operators.ordering import (
    running_count,
    running_max_spec,
    running_sum,
    running_totals,
)
from ledgermill.operators.skew import hot_groups
from tests.helpers import make_df, jan, collect_sorted_rows

SCHEMA = "team string, day date, id bigint, amount decimal(23,8)"


@pytest.fixture(scope="module")
def rows():
    """Return rows with dense, sparse and negative IDs that cross block boundaries at every level."""
    rng = Random(5)
    ids = {
        boundary + offset
        for boundary in (-(2**40), 0, 2**16, 2**40)
        for offset in range(-20, 20)
    }
    ids |= {-(2**63), 2**63 - 1, *(rng.randrange(-(2**62), 2**62) for _ in range(60))}
    amounts = [None, Decimal("0.00000001"), Decimal("-123456789012.5")]
    teams = ["hot"] * 6 + [None, None, "a", "b"]
    return [
        (rng.choice(teams), jan(rng.randrange(3)), row_id, rng.choice(amounts))
        for row_id in ids
    ]


def expected_running_totals(rows, group_key, sort_key):
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (group_key(row), sort_key(row))), group_key
    ):
        amounts = []
        for row_number, row in enumerate(group_rows, 1):
            amounts += [] if row[3] is None else [row[3]]
            expected.append(
                (
                    row[2],
                    row_number,
                    sum(amounts) if amounts else None,
                    max(amounts, default=None),
                )
            )
    return sorted(expected)


def collect_running_totals(spark, rows, order_by, **options):
    totals = {
        "place": running_count(),
        "total": running_sum(col("amount")),
        "top": running_max_spec(col("amount")),
    }
    return collect_sorted_rows(
        running_totals(make_df(spark, SCHEMA, rows), order_by, totals, **options),
        "id",
        *totals,
    )


def test_running_totals_without_grouping(spark, rows):
    assert collect_running_totals(spark, rows, ["id"]) == expected_running_totals(
        rows, lambda row: 0, lambda row: row[2]
    )


@pytest.mark.parametrize("min_rows, n_hot", [(1, 4), (90, 1), (10**6, 0)])
def test_grouped_running_totals_are_independent_of_skew_threshold(
    spark, rows, monkeypatch, min_rows, n_hot
):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", min_rows)
    hot_keys = hot_groups(make_df(spark, SCHEMA, rows), ["team"])
    assert (0 if hot_keys is None else hot_keys.count()) == n_hot
    expected = expected_running_totals(
        rows, lambda row: row[0] or "", lambda row: row[1:3]
    )
    assert (
        collect_running_totals(spark, rows, ["day", "id"], group=["team"]) == expected
    )


def test_hot_group_count_is_not_capped(spark):
    assert hot_groups(spark.range(30_000), ["id"], min_rows=1).count() == 30_000


def test_running_totals_require_integer_order_column(spark, rows):
    with pytest.raises(ValueError, match="no integer"):
        collect_running_totals(spark, rows, ["day"])
