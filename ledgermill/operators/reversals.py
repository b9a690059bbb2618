"""Match postings with their reversals, which have the same debit and credit legs swapped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    timestamp_diff,
    when,
    xxhash64,
)

from ledgermill.functions import to_money
from ledgermill.operators.ordering import running_sum, running_totals
from ledgermill.operators.skew import prepare_for_skew_join

_LEG_COLUMNS = (
    "debet_account_rk",
    "debet_amount",
    "credit_account_rk",
    "credit_amount",
)
_REVERSED_LEG_COLUMNS = (*_LEG_COLUMNS[2:], *_LEG_COLUMNS[:2])
_MATCH_KEY = ["low_account", "low_amount", "high_account", "high_amount"]
# The smallest amount that is positive after rounding. Filtering on the raw double allows predicate pushdown.
_MIN_AMOUNT = 5e-9
ROWS_PER_LOT = 256


def filter_reversible_postings(postings: DataFrame) -> DataFrame:
    """Keep postings that transfer a positive amount between different accounts, and cast their amounts to money."""
    is_positive = (col("debet_amount") >= _MIN_AMOUNT) & (
        col("credit_amount") >= _MIN_AMOUNT
    )
    transfers = postings.where(
        is_positive & (col("debet_account_rk") != col("credit_account_rk"))
    )
    return transfers.withColumns(
        {name: to_money(col(name)) for name in ("debet_amount", "credit_amount")}
    )


def _with_match_key(postings: DataFrame) -> DataFrame:
    """Add a match key shared by a posting and its reversals, and a ``forward`` flag for the direction."""
    is_forward = col("debet_account_rk") < col("credit_account_rk")
    match_key = {
        name: when(is_forward, col(column)).otherwise(col(opposite))
        for name, column, opposite in zip(
            _MATCH_KEY, _LEG_COLUMNS, _REVERSED_LEG_COLUMNS
        )
    }
    return postings.withColumns({**match_key, "forward": is_forward})


def pair_reversals(postings: DataFrame) -> DataFrame:
    """Pair each posting with the reversal that has the same rank by date and id.

    Ranking each direction and grouping by rank matches them one to one and avoids a Cartesian
    product, however many postings share a match key.
    """
    forward = col("forward")
    keyed = _with_match_key(filter_reversible_postings(postings)).select(
        *_MATCH_KEY, "forward", "oper_date", "id"
    )
    ranks = {
        "n_forward": running_sum(forward.cast("long")),
        "n_back": running_sum((~forward).cast("long")),
    }
    ranked = running_totals(keyed, ["oper_date", "id"], ranks, group=_MATCH_KEY)
    rank = when(forward, col("n_forward")).otherwise(col("n_back"))

    def build_posting(is_forward: bool) -> Column:
        fields = (
            F.max(when(forward == is_forward, col(name))).alias(name)
            for name in ("oper_date", "id")
        )
        return struct(*fields, lit(is_forward).alias("forward"))

    pairs = (
        ranked.groupBy(*_MATCH_KEY, rank.alias("rank"))
        .agg(
            build_posting(True).alias("there"),
            build_posting(False).alias("back"),
            count(lit(1)).alias("n"),
        )
        .where(col("n") == 2)
        .withColumns(
            {"first": least("there", "back"), "second": greatest("there", "back")}
        )
    )

    def get_original_value(forward_column: str, backward_column: str) -> Column:
        return when(col("first.forward"), col(forward_column)).otherwise(
            col(backward_column)
        )

    return pairs.select(
        "first.id",
        col("second.id").alias("reversal_id"),
        "first.oper_date",
        get_original_value("low_account", "high_account").alias("debet_account_rk"),
        get_original_value("high_account", "low_account").alias("credit_account_rk"),
        get_original_value("low_amount", "high_amount").alias("debet_amount"),
        datediff("second.oper_date", "first.oper_date").alias("days_between"),
    )


def find_reversal_pairs_within(
    new: DataFrame, history: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Find reversal pairs received at most ``max_gap`` apart, with at least one row from ``new``.

    Both inputs hold feed rows from :func:`filter_reversible_postings`. The join key includes a time
    bucket of width ``max_gap``, so a row is compared only with reversals in the same or adjacent buckets.
    """
    epoch_seconds = timestamp_diff(
        "SECOND", expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), "received_at"
    )
    bucket = floor(epoch_seconds / max_gap.total_seconds())
    all_rows = new.withColumn("is_new", lit(True)).unionByName(
        history.withColumn("is_new", lit(False))
    )
    reversed_rows = all_rows.select(
        *(
            col(opposite).alias(column)
            for column, opposite in zip(_LEG_COLUMNS, _REVERSED_LEG_COLUMNS)
        ),
        bucket.alias("slot"),
        struct("seq", "received_at", "is_new").alias("mirror"),
    )
    candidates = _salted_join(
        new.withColumn("slot", explode(sequence(bucket - 1, bucket + 1))),
        reversed_rows,
        [*_LEG_COLUMNS, "slot"],
    )

    is_within_gap = F.abs(col("received_at") - col("mirror.received_at")) <= lit(
        max_gap
    )
    is_original = col("seq") < col("mirror.seq")
    # Two new rows match in both directions, so deduplicate by keeping the match from the lower seq.
    pairs = candidates.where(is_within_gap & (is_original | ~col("mirror.is_new")))
    original_legs = {
        column: when(is_original, col(column)).otherwise(col(opposite))
        for column, opposite in zip(_LEG_COLUMNS, _REVERSED_LEG_COLUMNS)
    }
    return pairs.withColumns(original_legs).select(
        least("seq", "mirror.seq").alias("seq"),
        greatest("seq", "mirror.seq").alias("reversal_seq"),
        "debet_account_rk",
        "credit_account_rk",
        "debet_amount",
    )


def _salted_join(rows: DataFrame, other: DataFrame, key: list[str]) -> DataFrame:
    """Inner join on ``key``, salting the hot keys of ``rows`` and replicating their matches in ``other`` per salt.

    Adaptive query execution detects skew by input size, so it would leave a key with few rows but a very
    large join output in one task. An explicit partition count stops it from coalescing the salted partitions.
    """
    salt_counts = rows.groupBy(*key).agg(
        ceil(count(lit(1)) / ROWS_PER_LOT).alias("n_lots")
    )
    hot_keys = prepare_for_skew_join(salt_counts.where("n_lots > 1"), key[-1])
    n_salts = nvl("n_lots", lit(1))
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, key, "left")
            .withColumn("lot", salt)
            .drop("n_lots")
            .repartition(n_partitions, *key, "lot")
        )

    all_salts = explode(sequence(lit(0), n_salts - 1))
    return add_salt(rows, pmod(xxhash64("seq"), n_salts)).join(
        add_salt(other, all_salts), [*key, "lot"]
    )
