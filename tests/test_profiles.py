"""Compare approximate profiling statistics with exact SQL results."""

from bisect import bisect_left, bisect_right

import pytest

from ledgermill.operators.rules_sql import ACCOUNT_ON, LEGS, build_query
from ledgermill.reports import profiles
from tests.compare import connect
from tests.helpers import collect_sorted_rows


@pytest.fixture(params=["untidy_books", "sample_books"])
def books(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def test_active_accounts(spark, books):
    exact_sql = build_query(
        LEGS,
        "active AS (SELECT DISTINCT on_date, account_rk FROM legs)",
        """SELECT oper_date, count(*), (SELECT count(*) FROM active WHERE on_date = oper_date),
               (SELECT count(DISTINCT account_rk) FROM active WHERE on_date BETWEEN oper_date - 29 AND oper_date)
        FROM ft_posting_f GROUP BY oper_date ORDER BY oper_date""",
    )
    expected = [
        (day, n, approx_count(active_1d), approx_count(active_30d))
        for day, n, active_1d, active_30d in connect(books).sql(exact_sql).fetchall()
    ]
    assert (
        collect_sorted_rows(profiles.approx_active_accounts(spark, books)) == expected
    )


def test_amount_quantiles(spark, books):
    exact_sql = build_query(
        ACCOUNT_ON,
        """SELECT date_trunc('month', oper_date)::DATE, currency_rk, list(debet_amount ORDER BY debet_amount)
        FROM ft_posting_f JOIN account_on ON account_rk = debet_account_rk AND on_date = oper_date
        WHERE debet_amount IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    estimates = collect_sorted_rows(profiles.approx_amount_quantiles(spark, books))
    for estimate, (month, currency, amounts) in zip(
        estimates, connect(books).sql(exact_sql).fetchall(), strict=True
    ):
        assert estimate[:5] == (month, currency, len(amounts), amounts[0], amounts[-1])
        for value, quantile in zip(estimate[5:], profiles.QUANTILES.values()):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.002 * len(amounts) + 1
            assert (
                value in amounts
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_column_profiles(spark, books):
    connection = connect(books)
    column_profiles = profiles.profile_detail_tables(spark, books).collect()
    assert len(column_profiles) == 55
    for table, column, *stats in column_profiles:
        n_rows, n_nulls, max_length, n_distinct = connection.execute(
            f"""SELECT count(*), count(*) - count({column}),
                   max(length({column}::VARCHAR)) FILTER (typeof({column}) = 'VARCHAR'), count(DISTINCT {column})
            FROM {table}"""
        ).fetchone()
        assert stats == [
            n_rows,
            n_nulls,
            max_length,
            approx_count(n_distinct) if n_distinct else 0,
        ], (table, column)
