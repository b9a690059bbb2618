"""Anomaly detection for postings, based on per-account profiles.

A profile describes an account's distribution of log rouble amounts, weekdays and counterparties.
Each posting is scored against the account's *other* postings (leave-one-out), so it cannot bias its
own baseline. Accounts with little history are smoothed towards a bank-wide prior. Each score is a
log-likelihood ratio, so the three can be summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log,
    log1p,
    max_by,
    struct,
    when,
)

from ledgermill.operators.lookups import join_account_version, join_exchange_rate
from ledgermill.operators.turnover import explode_posting_legs
from ledgermill.schemas import ACCOUNTS, POSTINGS, RATES
from ledgermill.sources.books import open_data_source
from ledgermill.sources.scratch import materialize, materialize_and_measure

# Weight of the bank-wide prior, as a pseudo-count of an account's own postings.
PRIOR_POSTINGS = 5.0
_WEEKDAY_COLUMNS = [f"on_weekday_{weekday}" for weekday in range(7)]
_SUM_COLUMNS = ["n_sides", "n_sizes", "size_sum", "size_squares", *_WEEKDAY_COLUMNS]
# Number of scored posting legs that one task can sort in memory.
_SIDES_PER_TASK = 1_000_000


def score_unusual_postings(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per posting with the ``score`` of its more anomalous leg.

    ``reason`` names the largest score component: amount, day or counterparty.
    """
    source = open_data_source(spark, path)
    return score_postings(
        source.read(POSTINGS), source.read(ACCOUNTS), source.read(RATES)
    )


def score_postings(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Fit account profiles on ``postings`` and score the same rows. See :func:`score_unusual_postings`."""
    with_currency = join_account_version(
        explode_posting_legs(postings), accounts, "on_date", ["currency_rk"]
    )
    legs = materialize(
        join_exchange_rate(with_currency, rates, "on_date").select(
            "id",
            "on_date",
            "is_debit",
            "account_rk",
            "other_account_rk",
            log1p(F.abs(col("raw_amount") * col("rate").cast("double"))).alias("size"),
        ),
        "legs",
    )
    pair_stats = materialize(
        legs.groupBy("account_rk", "other_account_rk").agg(
            count(lit(1)).alias("n_sides"),
            count("size").alias("n_sizes"),
            F.sum("size").alias("size_sum"),
            F.sum(col("size") ** 2).alias("size_squares"),
            *(
                count_if(F.weekday("on_date") == weekday).alias(name)
                for weekday, name in enumerate(_WEEKDAY_COLUMNS)
            ),
        ),
        "pair-habits",
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in _SUM_COLUMNS]
    account_stats, bank_stats = materialize_and_measure(
        pair_stats.groupBy("account_rk").agg(*sums, count(lit(1)).alias("n_partners")),
        "habits",
        struct(*sums),
    )

    join_keys = ["account_rk", "other_account_rk"]
    n_partitions = max(
        bank_stats.n_sides // _SIDES_PER_TASK + 1,
        postings.sparkSession.sparkContext.defaultParallelism,
    )
    profiles = pair_stats.select(
        *join_keys, col("n_sides").alias("n_with_partner")
    ).join(account_stats, "account_rk")
    terms = {
        "amount": _amount_score(bank_stats),
        "day": _day_score(bank_stats),
        "counterparty": _counterparty_score(),
    }
    scored = legs.join(profiles, join_keys).withColumns(
        {f"{name}_score": term for name, term in terms.items()}
    )
    scores = [f"{name}_score" for name in terms]
    # A posting's two legs are in different partitions, so partial aggregation before the shuffle only widens rows.
    scored = scored.select(
        "id", "on_date", "is_debit", *join_keys, *scores
    ).repartition(n_partitions, "id", "on_date")
    scored = scored.withColumn("score", sum(map(col, scores)))

    # Add a small epsilon to the debit leg to break ties deterministically.
    ranking_score = col("score") + when(col("is_debit"), 1e-9).otherwise(0.0)
    top_leg = max_by(struct(*join_keys, *scores, "score"), ranking_score).alias("side")
    result = (
        scored.groupBy("id", "on_date")
        .agg(top_leg)
        .select("id", col("on_date").alias("oper_date"), "side.*")
    )
    reason = coalesce(
        *(when(col(f"{name}_score") == greatest(*scores), name) for name in terms)
    )
    return result.withColumn("reason", reason)


def _amount_score(bank_stats: Row) -> Column:
    """Return half the squared z-score of the log amount, relative to the account's other postings."""
    prior_mean = bank_stats.size_sum / max(bank_stats.n_sizes, 1)
    prior_mean_square = bank_stats.size_squares / max(bank_stats.n_sizes, 1)
    log_amount = col("size")
    weight = col("n_sizes") - 1 + PRIOR_POSTINGS
    mean = (col("size_sum") - log_amount + PRIOR_POSTINGS * prior_mean) / weight
    variance = (
        col("size_squares") - log_amount**2 + PRIOR_POSTINGS * prior_mean_square
    ) / weight - mean**2
    return coalesce(
        (log_amount - mean) ** 2 / (2 * greatest(variance, lit(0.01))), lit(0.0)
    )


def _day_score(stats: Row) -> Column:
    """Score how rare the posting's weekday is relative to the account's most frequent weekday."""
    priors = [
        PRIOR_POSTINGS * (stats[name] + 1) / (stats.n_sides + len(_WEEKDAY_COLUMNS))
        for name in _WEEKDAY_COLUMNS
    ]
    weekday = F.weekday("on_date")
    weights = array(
        *(
            col(name) + priors[i] - (weekday == i).cast("int")
            for i, name in enumerate(_WEEKDAY_COLUMNS)
        )
    )
    return log(array_max(weights) / get(weights, weekday))


def _counterparty_score() -> Column:
    """Score how unlikely the account is to transact with a counterparty this infrequent.

    New counterparties score lower for accounts that regularly have new ones.
    """
    new_counterparty_rate = (col("n_partners") + PRIOR_POSTINGS) / (
        col("n_sides") + PRIOR_POSTINGS
    )
    return greatest(-log(new_counterparty_rate * col("n_with_partner")), lit(0.0))
