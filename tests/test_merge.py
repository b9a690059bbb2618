from random import Random

from ledgermill.operators.merge import append_with_ids, latest_per_key, upsert_by_key
from ledgermill.schemas import BALANCES
from tests.helpers import make_df, jan, collect_sorted_rows

BATCH_SCHEMA = "on_date date, account_rk bigint, currency_rk bigint, balance_out double, seq bigint, omitted array<string>"


def test_batch_upsert_matches_sequential_upserts(spark):
    rng = Random(3)
    expected = {
        account: {"currency_rk": 1, "balance_out": 1.0} for account in range(30)
    }
    target_rows = [
        (jan(1), account, *values.values()) for account, values in expected.items()
    ]
    batch_rows = []
    for seq in range(120):
        account = rng.randrange(15, 60)
        values = {
            "currency_rk": rng.choice([None, 1, 2]),
            "balance_out": rng.choice([None, 1.0, 2.0]),
        }
        omitted = [name for name in values if rng.random() < 0.4]
        batch_rows.append(
            (
                jan(1),
                account,
                *(None if name in omitted else values[name] for name in values),
                seq,
                omitted,
            )
        )
        expected.setdefault(account, dict.fromkeys(values)).update(
            {k: v for k, v in values.items() if k not in omitted}
        )
    rng.shuffle(batch_rows)

    merged_df = upsert_by_key(
        make_df(spark, BALANCES, target_rows),
        make_df(spark, BATCH_SCHEMA, batch_rows),
        BALANCES,
    )
    assert collect_sorted_rows(merged_df, *BALANCES.columns) == [
        (jan(1), key, *expected[key].values()) for key in sorted(expected)
    ]


def test_upsert_reports_action_per_row(spark):
    target_df = make_df(
        spark,
        BALANCES,
        [(jan(1), 1, 34, 1.0), (jan(1), 2, 34, None), (jan(1), 3, 34, 3.0)],
    )
    batch_rows = [
        (jan(1), 1, 5.0, 1),
        (jan(1), 1, None, 2),
        (jan(1), 2, None, 3),
        (jan(1), 4, 4.0, 4),
    ]
    batch_df = make_df(
        spark,
        "on_date date, account_rk bigint, balance_out double, seq bigint",
        batch_rows,
    )
    assert collect_sorted_rows(
        upsert_by_key(target_df, batch_df, BALANCES).drop("on_date")
    ) == [
        (1, 34, None, "updated", 2),
        (2, 34, None, "unchanged", 1),
        (3, 34, 3.0, "kept", None),
        (4, None, 4.0, "inserted", 1),
    ]


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "v string, k int, a int, b int",
        [("x", 1, 1, 9), (None, 1, 2, 0), ("y", None, 0, 0)],
    )
    assert collect_sorted_rows(latest_per_key(df, ["k"], ["a", "b"])) == [
        ("y", None, 0, 0),
        (None, 1, 2, 0),
    ]


def test_append_assigns_unique_ids_to_duplicate_rows(spark):
    batch_df = make_df(spark, "amount bigint", [(7,), (5,), (7,)])
    target_df = make_df(spark, "id bigint, amount bigint", [(40, 1)])
    assert collect_sorted_rows(append_with_ids(target_df, batch_df, ["amount"])) == [
        (40, 1),
        (41, 5),
        (42, 7),
        (43, 7),
    ]
    assert collect_sorted_rows(
        append_with_ids(target_df.where("false"), batch_df, ["amount"])
    ) == [(1, 5), (2, 7), (3, 7)]
