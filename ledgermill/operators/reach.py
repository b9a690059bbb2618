"""Temporal graph reachability over paths with non-decreasing edge dates, computed with iterative joins."""

from __future__ import annotations

from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from ledgermill.functions import date_literal
from ledgermill.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

# How often, in iterations, to prune routes that can no longer improve the result.
PRUNE_INTERVAL = 4


def find_temporally_reachable_nodes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nodes reachable from ``sources`` via ``edges``, which has columns ``src``, ``dst`` and ``day``.

    Returns each non-source ``node`` with its ``earliest_date`` of arrival and its ``min_hops``.

    Each iteration expands the frontier of nodes whose arrival date or hop count just improved, until
    the frontier is empty. Chains of nodes with in-degree 1 are contracted into single routes, so a
    chain takes a logarithmic number of steps rather than one per hop.
    """
    routes = _build_routes(
        edges.where("src != dst").join(sources, col("dst") == col("node"), "left_anti")
    )
    visited = frontier = sources.select(
        "node", date_literal(date.min).alias("arrival"), lit(0).alias("hops")
    )
    for iteration in count(1):
        outgoing = routes.join(
            frontier, (col("src") == col("node")) & (col("arrival") <= col("first_day"))
        )
        candidates = outgoing.groupBy(
            "dst", (col("hops") + col("length")).alias("length")
        ).agg(F.min("day").alias("day"))
        improved = candidates.join(
            visited, _is_dominated(col("length")), "left_anti"
        ).select("dst", "day", "length")
        frontier, frontier_size = materialize_and_count(
            improved.toDF(*visited.columns), "reach"
        )
        if not frontier_size:
            break
        visited = visited.union(frontier)
        if iteration % PRUNE_INTERVAL == 0:
            visited = materialize(visited, "reach")
            routes = materialize(
                routes.join(
                    visited, _is_dominated(col("length") + iteration), "left_anti"
                ),
                "routes",
            )
    reachable = visited.groupBy("node").agg(
        F.min("arrival").alias("earliest_date"), F.min("hops").alias("min_hops")
    )
    return reachable.where("min_hops > 0")


def _is_dominated(n_hops: Column) -> Column:
    """Build a join condition that is true if ``dst`` was already reached by ``day`` in at most ``n_hops``."""
    return (
        (col("dst") == col("node"))
        & (col("arrival") <= col("day"))
        & (col("hops") <= n_hops)
    )


def _build_routes(edges: DataFrame) -> DataFrame:
    """Build routes by extending each edge backwards while its start node has in-degree 1.

    A route leaves ``src`` on ``first_day`` and reaches ``dst`` on ``day`` after ``length`` edges. Chains of
    nodes with in-degree 1 are contracted first by pointer jumping, which doubles their length at each step.
    """
    routes = edges.selectExpr("dst", "src", "day AS first_day", "day", "1 AS length")
    incoming = routes.groupBy("dst").agg(
        F.count("src").alias("n"), *(F.min(c).alias(c) for c in routes.columns[1:])
    )
    chains, n_extended = materialize_and_count(
        incoming.where("n = 1").drop("n"), "only-ways"
    )
    while n_extended:
        n_previous = n_extended
        extended = _extend_routes(chains, chains)
        chains, n_extended = materialize_and_measure(
            extended, "only-ways", count_if("has_grown")
        )
        if n_extended == n_previous:
            # If no chain terminated in this step, those still growing start in cycles unreachable from outside.
            chains = chains.where("NOT has_grown")
            n_extended = 0
    return materialize(_extend_routes(routes, chains).drop("has_grown"), "routes")


def _extend_routes(routes: DataFrame, chains: DataFrame) -> DataFrame:
    """Prepend the chain ending at each route's start node, if any. Drop routes whose dates would then decrease."""
    predecessors = chains.select(
        col("dst").alias("src"),
        struct("src", "first_day", "day", "length").alias("way"),
    )
    joined = routes.join(predecessors, "src", "left").where(
        "way IS NULL OR way.day <= first_day"
    )
    return joined.selectExpr(
        "coalesce(way.src, src) AS src",
        "dst",
        "coalesce(way.first_day, first_day) AS first_day",
        "day",
        "length + coalesce(way.length, 0) AS length",
        "way IS NOT NULL AS has_grown",
    )
