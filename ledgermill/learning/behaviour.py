"""Behavioural segmentation and account type prediction from posting activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    log,
    log1p,
    max_by,
    pmod,
    stddev_pop,
    struct,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from ledgermill.functions import ASSET, LIABILITY
from ledgermill.operators.turnover import explode_posting_legs
from ledgermill.schemas import ACCOUNTS, POSTINGS
from ledgermill.sources.books import open_data_source
from ledgermill.sources.scratch import materialize, materialize_and_count

SEGMENT_FEATURES = ("activity", "debit_share", "amount_size")
TYPE_FEATURES = (*SEGMENT_FEATURES, "debit_odds", "debit_value_share", "weekend_share")


def account_features(postings: DataFrame) -> DataFrame:
    """Return one row of activity features for each account that appears on either leg of a posting."""
    abs_amount = coalesce(F.abs("raw_amount"), lit(0.0))
    is_debit = col("is_debit")
    n_legs = count(lit(1))
    n_debits = count_if(is_debit)
    debit_value_share = try_divide(
        F.sum(when(is_debit, abs_amount).otherwise(0.0)), F.sum(abs_amount)
    )
    return (
        explode_posting_legs(postings)
        .groupBy("account_rk")
        .agg(
            log1p(n_legs).alias("activity"),
            (n_debits / n_legs).alias("debit_share"),
            log1p(avg(abs_amount)).alias("amount_size"),
            log((n_debits + 1) / (n_legs - n_debits + 1)).alias("debit_odds"),
            coalesce(debit_value_share, lit(0.5)).alias("debit_value_share"),
            (count_if(weekday("on_date") >= 5) / n_legs).alias("weekend_share"),
        )
    )


def _feature_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*features))


def segment_accounts(
    spark: SparkSession, path: str, segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster accounts with k-means on standardised activity, debit share and amount features."""
    postings = open_data_source(spark, path).read(POSTINGS)
    accounts, n_accounts = materialize_and_count(
        account_features(postings).select("account_rk", *SEGMENT_FEATURES),
        "account-features",
    )
    if not n_accounts:
        return accounts.withColumn("segment", lit(0))
    feature_stats = accounts.agg(
        *(struct(avg(name), stddev_pop(name)) for name in SEGMENT_FEATURES)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for name, (mean, stddev) in zip(SEGMENT_FEATURES, feature_stats)
    ]
    features_df = accounts.withColumn("features", _feature_vector(scaled_features))
    model = KMeans(
        k=segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def predict_account_type(spark: SparkSession, path: str, folds: int = 3) -> DataFrame:
    """Predict the probability ``p_asset`` that each account is an asset, using only posting features.

    Accounts are split into ``folds``, and each fold is scored by a logistic regression trained on the
    others. Out-of-fold predictions never depend on the account's own ``label``, so they can reveal mislabelling.
    """
    source = open_data_source(spark, path)
    latest_type = max_by("char_type", "data_actual_date")
    label = when(latest_type == ASSET, 1).when(latest_type == LIABILITY, 0)
    labels = source.read(ACCOUNTS).groupBy("account_rk").agg(label.alias("label"))
    features_df = account_features(source.read(POSTINGS)).join(
        labels, "account_rk", "left"
    )
    accounts = materialize(
        features_df.withColumn("fold", pmod(xxhash64("account_rk"), folds)),
        "account-features",
    )
    count_exprs = count("label").alias("known"), count_if(col("label") == 1).alias(
        "assets"
    )
    fold_stats = accounts.groupBy("fold").agg(*count_exprs).collect()

    def score_fold(fold: int) -> Column:
        n_labels, n_assets = (
            sum(row[name] for row in fold_stats if row.fold != fold)
            for name in ("known", "assets")
        )
        if n_assets in (0, n_labels):
            return lit((n_assets + 1) / (n_labels + 2))
        train_df = accounts.where(isnotnull("label") & (col("fold") != fold))
        model = LogisticRegression(regParam=0.01, tol=1e-3).fit(
            train_df.withColumn("features", _feature_vector(TYPE_FEATURES))
        )
        terms = (
            col(name) * float(weight)
            for name, weight in zip(TYPE_FEATURES, model.coefficients.toArray())
        )
        return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

    p_asset = coalesce(
        *(when(col("fold") == fold, score_fold(fold)) for fold in range(folds))
    )
    return accounts.select("account_rk", "label", p_asset.alias("p_asset"))
