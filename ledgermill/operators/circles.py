"""Join-based strongly connected components for many independent graphs of any size.

Nodes with no incoming or no outgoing edges are trimmed first. Each remaining node is then labelled
with the lowest-ranked node that reaches it and the lowest-ranked node that it reaches. The nodes
with the same node as both labels form exactly that node's component. Nodes within any other component
share the same label pair, so edges between differently labelled nodes are dropped, and the remaining
subgraph is searched again with a new ranking.

High-degree nodes rank lowest. The highest-degree node is nearly always in its graph's largest component
and a few hops from the rest of it, so the first search resolves that component. See Slota, Rajamanickam and
Madduri, "BFS and coloring-based parallel algorithms for strongly connected components" (2014).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    when,
    xxhash64,
)

from ledgermill.operators.skew import broadcast_if_small, prepare_for_skew_join
from ledgermill.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

# Trimming continues while each pass retains less than this fraction of the edges.
_TRIM_THRESHOLD = 0.5
# A rank stores a unique node id in this many low bits, and the node's degree bucket in the high bits.
_NUMBER_BITS = 56


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the nodes that lie on a cycle: ``graph``, ``node``, ``component`` (its lowest node) and ``size``.

    ``edges`` has the columns ``graph``, ``src`` and ``dst``.
    """
    remaining = (
        edges.where(col("src") != col("dst")).select("graph", "src", "dst").distinct()
    )
    (remaining, n_remaining), results = (
        materialize_and_count(remaining, "circle-edges"),
        [],
    )
    while n_remaining or not results:
        nodes, ranked_edges = _rank_nodes(
            _trim_edges(remaining, n_remaining), seed=len(results)
        )
        labels = materialize(
            _propagate_labels(ranked_edges).join(nodes, "rank"), "circle-labels"
        )
        results.append(
            labels.where("upstream = downstream").withColumn(
                "search", lit(len(results))
            )
        )
        unresolved = labels.where("upstream != downstream").select(
            "rank", "upstream", "downstream"
        )
        same_label_edges = ranked_edges.join(
            unresolved.withColumnRenamed("rank", "src_rank"), "src_rank"
        ).join(
            unresolved.withColumnRenamed("rank", "dst_rank"),
            ["dst_rank", "upstream", "downstream"],
            "left_semi",
        )
        remaining, n_remaining = materialize_and_count(
            same_label_edges.select("graph", "src", "dst"), "circle-edges"
        )

    resolved = reduce(DataFrame.unionByName, results)
    component_key = ["search", "upstream"]
    components = resolved.groupBy(*component_key).agg(
        F.min("node").alias("component"), count(lit(1)).alias("size")
    )
    cycle_nodes = resolved.join(
        prepare_for_skew_join(components.where(col("size") > 1), "upstream"),
        component_key,
    )
    return cycle_nodes.select("graph", "node", "component", "size")


def _find_transit_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with both incoming and outgoing edges, with ``busyness`` = floor(log2(in-degree * out-degree))."""
    endpoints = edges.select(
        "graph", posexplode(array("src", "dst")).alias("side", "node")
    )
    degrees = endpoints.groupBy("graph", "node").agg(
        *map(expr, ("sum(side) AS n_in", "sum(1 - side) AS n_out"))
    )
    degree_bucket = floor(log2("n_in") + log2("n_out")).alias("busyness")
    return degrees.where("n_in > 0 AND n_out > 0").select(
        "graph", "node", degree_bucket
    )


def _trim_edges(edges: DataFrame, n_edges: int) -> DataFrame:
    """Drop the edges of nodes with zero in-degree or out-degree, repeating while the graph shrinks quickly."""
    while True:
        transit_nodes = prepare_for_skew_join(_find_transit_nodes(edges), "node")
        for endpoint in ("src", "dst"):
            edges = edges.join(
                transit_nodes.withColumnRenamed("node", endpoint),
                ["graph", endpoint],
                "left_semi",
            )
        n_before, (edges, n_edges) = n_edges, materialize_and_count(
            edges, "circle-trim"
        )
        if not 0 < n_edges < _TRIM_THRESHOLD * n_before:
            return edges


def _rank_nodes(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the transit nodes with their ``rank``, and the edges between them with ``src_rank`` and ``dst_rank``.

    Ranks are unique across all graphs. Nodes in the same degree bucket are ordered randomly.
    """
    randomized = _find_transit_nodes(edges).sortWithinPartitions(
        xxhash64(lit(seed), "graph", "node")
    )
    rank = monotonically_increasing_id() - shiftleft("busyness", _NUMBER_BITS)
    nodes = materialize(
        randomized.select("graph", "node", rank.alias("rank")), "circle-nodes"
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            nodes.toDF("graph", endpoint, f"{endpoint}_rank"), ["graph", endpoint]
        )
    return nodes, materialize(edges, "circle-core")


def _propagate_labels(edges: DataFrame) -> DataFrame:
    """Label each ``rank`` with the minimum rank ``upstream`` and ``downstream`` of it, including itself.

    Both directions are propagated in one DataFrame. Only labels that just changed are sent along the edges,
    and once there are few enough to broadcast, the edges are no longer shuffled. Each node also receives its
    label's label, changed or not. This pointer jumping covers a long path in logarithmically many iterations.
    """
    adjacency = edges.selectExpr(
        "stack(2, true, src_rank, dst_rank, false, dst_rank, src_rank) AS (forward, giver, rank)"
    )
    endpoints = adjacency.selectExpr(
        "forward", "explode(array(giver, rank)) AS rank", "giver"
    )
    initial_labels = endpoints.groupBy("forward", "rank").agg(
        expr("least(min(giver), rank) AS label")
    )
    labels = initial_labels.withColumn("moved", expr("label < rank"))
    n_changed_expr = count_if("moved")
    min_label_aggs = [
        expr("min(label) AS label"),
        expr("min(label) < min(old_label) AS moved"),
    ]
    while True:
        labels, n_changed = materialize_and_measure(
            labels, "circle-labels", n_changed_expr
        )
        if not n_changed:
            break
        non_roots = labels.where("label < rank")
        senders = non_roots.withColumnRenamed("rank", "giver")
        propagated = adjacency.join(
            broadcast_if_small(senders.where("moved"), n_changed), ["forward", "giver"]
        )
        pointer_jumps = non_roots.selectExpr("forward", "label AS giver", "rank").join(
            senders, ["forward", "giver"]
        )
        messages = propagated.union(pointer_jumps).drop("giver", "moved")
        current = labels.selectExpr("forward", "rank", "label", "label AS old_label")
        labels = (
            current.unionByName(messages, allowMissingColumns=True)
            .groupBy("forward", "rank")
            .agg(*min_label_aggs)
        )

    upstream, downstream = (
        F.min(when(col("forward") == is_forward, col("label")))
        for is_forward in (True, False)
    )
    return labels.groupBy("rank").agg(
        upstream.alias("upstream"), downstream.alias("downstream")
    )
