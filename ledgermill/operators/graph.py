"""Graph algorithms on edge lists with integer ``src`` and ``dst`` columns.

Each iteration runs a few joins and aggregations and materializes its result in the shared scratch
directory, so losing an executor costs at most one iteration. Rows for high-degree nodes are always
reduced by map-side partial aggregation before the shuffle.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgermill.sources.scratch import (
    cached,
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``component`` label that identifies its connected component.

    Uses randomized contraction: in each iteration, every node selects the minimum of itself and its neighbours
    under a new random ordering, and nodes with the same representative are merged. The graph shrinks by a constant
    factor regardless of topology, so even a long chain takes logarithmically many iterations. See Bögeholz, Brand and
    Todor, "In-database connected component analysis" (2020).
    """
    mappings, remaining, n_remaining = [], edges, None
    while n_remaining != 0:
        rank = partial(xxhash64, lit(len(mappings)))
        min_endpoint = when(rank("src") < rank("dst"), col("src")).otherwise(col("dst"))
        endpoints = remaining.select(
            explode(array("src", "dst")).alias("node"), min_endpoint.alias("pick")
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(
                min_by("pick", rank("pick")).alias("component")
            ),
            "picks",
        )
        mappings.append(mapping)

        relabelled = remaining.join(mapping.toDF("src", "one"), "src").join(
            mapping.toDF("dst", "other"), "dst"
        )
        contracted = relabelled.select(
            least("one", "other").alias("src"), greatest("one", "other").alias("dst")
        )
        remaining, n_remaining = materialize_and_count(
            contracted.where(col("src") != col("dst")).distinct(), "edges"
        )

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = earlier.join(later.toDF("component", "final"), "component", "left")
        return materialize(
            joined.select("node", coalesce("final", "component").alias("component")),
            "components",
        )

    return reduce(compose_mappings, reversed(mappings))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after exactly ``iterations`` steps. Edges need a ``weight``.

    Dangling nodes distribute their score over all nodes, and self-loops are ignored. The edges are
    partitioned once and cached, so only scores are shuffled afterwards. Edges of nodes with a very
    high out-degree are salted into several buckets to limit skew.
    """
    is_link = col("src") != col("dst")
    endpoints = edges.select(explode(array("src", "dst")).alias("node"), "*")
    out_weight = when(is_link & (col("node") == col("src")), col("weight"))
    degrees = endpoints.groupBy("node").agg(
        F.sum(out_weight).alias("out_weight"), count(out_weight).alias("n_links")
    )
    nodes, (n_nodes, n_dangling, n_links) = materialize_and_measure(
        degrees,
        "rank-nodes",
        struct(count(lit(1)), count_if(isnull("out_weight")), F.sum("n_links")),
    )
    nodes = nodes.select(
        "node", "out_weight", ceil(col("n_links") / LINKS_PER_TASK).alias("n_lots")
    )
    scores = nodes.withColumn("score", lit(1 / max(n_nodes, 1)))
    if not n_nodes:
        return scores.select("node", "score")

    dangling_score_expr = coalesce(
        F.sum(when(isnull("out_weight"), col("score"))), lit(0.0)
    )
    dangling_score = n_dangling / n_nodes
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism, n_links // LINKS_PER_TASK
    )
    skewed_nodes = nodes.where(col("n_lots") > 1).select(
        col("node").alias("src"), "n_lots"
    )
    salt = pmod(xxhash64("dst"), coalesce("n_lots", lit(1)))
    salted_edges = (
        edges.where(is_link)
        .join(skewed_nodes, "src", "left")
        .select("src", salt.alias("lot"), "dst", "weight")
    )
    with cached(
        salted_edges.repartition(n_partitions, "src", "lot").sortWithinPartitions(
            "src", "lot"
        )
    ) as links:
        for _ in range(iterations):
            salted_scores = scores.where(col("n_lots") > 0).select(
                col("node").alias("src"),
                explode(sequence(lit(0), col("n_lots") - 1)).alias("lot"),
                (col("score") / col("out_weight")).alias("share"),
            )
            contributions = links.join(salted_scores, ["src", "lot"]).select(
                col("dst").alias("node"),
                (col("share") * col("weight")).alias("received"),
            )
            base_score = (1 - damping + damping * dangling_score) / n_nodes
            updated = (
                contributions.unionByName(
                    nodes.withColumn("received", lit(0.0)), allowMissingColumns=True
                )
                .groupBy("node")
                .agg(
                    F.max("out_weight").alias("out_weight"),
                    F.max("n_lots").alias("n_lots"),
                    (F.sum("received") * damping + base_score).alias("score"),
                )
            )
            scores, dangling_score = materialize_and_measure(
                updated, "rank-scores", dangling_score_expr
            )
    return scores.select("node", "score")
