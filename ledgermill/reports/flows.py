"""Graph reports on postings. Each posting is a directed edge from its debit account to its credit account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgermill.operators.circles import strongly_connected_components
from ledgermill.operators.graph import connected_components, page_rank
from ledgermill.operators.reach import find_temporally_reachable_nodes
from ledgermill.operators.skew import prepare_for_skew_join
from ledgermill.schemas import ACCOUNTS, POSTINGS
from ledgermill.sources.books import DataSource, open_data_source
from ledgermill.sources.scratch import materialize


def _build_weighted_edges(data_source: DataSource) -> DataFrame:
    pair_counts = (
        data_source.read(POSTINGS)
        .groupBy("debet_account_rk", "credit_account_rk")
        .count()
    )
    return materialize(pair_counts.toDF("src", "dst", "weight"), "links")


def _build_payment_edges(data_source: DataSource) -> DataFrame:
    payments = data_source.read(POSTINGS).where(col("debet_amount") > 0)
    return payments.select("oper_date", "debet_account_rk", "credit_account_rk").toDF(
        "day", "src", "dst"
    )


def linked_account_groups(spark: SparkSession, path: str) -> DataFrame:
    """Group accounts into connected components, each identified by its lowest account key."""
    edges = _build_weighted_edges(open_data_source(spark, path))
    components = connected_components(edges)
    debit_counts = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("n_debits")
    )
    component_stats = (
        components.join(debit_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            count(lit(1)).alias("group_size"),
            F.sum("n_debits").alias("group_postings"),
        )
    )
    enriched = components.join(
        prepare_for_skew_join(component_stats, "component"), "component"
    )
    return enriched.drop("component").withColumnRenamed("node", "account_rk")


def trace_funds(spark: SparkSession, path: str) -> DataFrame:
    """Find which known accounts funds could have reached, and how soon, from payers not in the account dimension."""
    data_source = open_data_source(spark, path)
    payments = materialize(_build_payment_edges(data_source).distinct(), "payments")
    payers = payments.select(col("src").alias("account_rk")).distinct()
    known_accounts = data_source.read(ACCOUNTS).select("account_rk")
    source_nodes = materialize(
        payers.join(known_accounts, "account_rk", "left_anti").toDF("node"), "sources"
    )
    reachable = find_temporally_reachable_nodes(
        payments, source_nodes
    ).withColumnRenamed("node", "account_rk")
    return reachable.join(known_accounts, "account_rk", "left_semi")


def circular_flows(spark: SparkSession, path: str) -> DataFrame:
    """Find same-day payment cycles, which inflate turnover, as strongly connected components of accounts."""
    payments = _build_payment_edges(open_data_source(spark, path)).withColumnRenamed(
        "day", "graph"
    )
    return strongly_connected_components(payments).toDF(
        "on_date", "account_rk", "circle_id", "circle_size"
    )


def account_flow_rank(
    spark: SparkSession, path: str, iterations: int = 20
) -> DataFrame:
    """Compute each account's PageRank centrality, with edges weighted by posting count."""
    return page_rank(
        _build_weighted_edges(open_data_source(spark, path)), iterations
    ).toDF("account_rk", "score")
