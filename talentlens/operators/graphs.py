"""Connected components and PageRank over edge DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from talentlens.operators.skew import join_groups
from talentlens.scratch import (
    repartition_per_core,
    materialize,
    materialize_with_metrics,
    materialize_narrow,
)

# PageRank materializes its scores and checks for convergence after this many iterations.
_ITERATIONS_PER_CHECK = 8


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes with degree > 1 whose ``lowest`` neighbour is smaller than the node itself.

    ``low`` holds the node and ``members`` its degree. If there are none, every component is a star.
    """
    endpoints = edges.unpivot(
        [col("low").alias("other")], ["high", "low"], "end", "node"
    )
    nodes = endpoints.groupBy(col("node").alias("low")).agg(
        F.min("other").alias("lowest"), count("*").alias("members")
    )
    return nodes.filter("lowest < low AND members > 1")


def _contract_edges(edges: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step."""
    large_star = join_groups(edges, inner_nodes, "low", "high", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )
    branch_nodes = large_star.groupBy("high").agg(
        F.min("low").alias("lowest"), count("*").alias("members")
    )
    branch_nodes = materialize_narrow(branch_nodes.filter("members > 1"))
    joined = join_groups(large_star, branch_nodes, "high", "low", "left")
    min_neighbour = coalesce("lowest", "low")
    new_high = when(col("low") == min_neighbour, col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), min_neighbour.alias("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's smallest node.

    ``edges`` has two columns of the same orderable type. The smallest node of each component gets
    no row. Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014), which
    converges in few iterations even for long chains. Edges of high-degree nodes span several tasks.
    """
    endpoint_columns = edges.columns
    ordered = edges.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    graph = materialize_narrow(ordered.filter(col("high") != col("low")).distinct())
    while True:
        inner_nodes, metrics = materialize_with_metrics(
            repartition_per_core(_find_inner_nodes(graph)), nodes=count("*")
        )
        if not metrics["nodes"]:
            return graph.toDF("node", "component")
        graph = materialize_narrow(_contract_edges(graph, inner_nodes))


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` to within ``tolerance``.

    ``edges`` has ``source``, ``target`` and ``weight``, and is read twice. Dangling nodes
    distribute their score uniformly, which is equivalent to dropping it and renormalising at the
    end. Each iteration is one join and one aggregation, and multiplies the error by at most
    ``damping``, so the change in scores bounds the remaining error.
    """
    num_nodes = nodes.count()
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0))
    out_weights = edges.groupBy("source").agg(
        F.sum("weight").alias("outgoing"), count("*").alias("members")
    )
    transition_weight = (damping * col("weight") / col("outgoing")).alias("share")
    transitions = join_groups(edges, materialize(out_weights), "source", "target")
    transitions = materialize(
        transitions.select(col("source").alias("node"), "target", transition_weight)
    )
    teleport = nodes.select("node", lit((1 - damping) / num_nodes).alias("score"))

    def run_iteration(scores: DataFrame) -> DataFrame:
        contributions = transitions.join(scores, "node").select(
            "target", col("score") * col("share")
        )
        return (
            teleport.union(contributions)
            .groupBy("node")
            .agg(F.sum("score").alias("score"))
        )

    contraction_factor = damping**_ITERATIONS_PER_CHECK
    scores, error_bound = nodes.select("node", lit(1 / num_nodes).alias("score")), 2.0
    while True:
        next_scores = scores
        for _ in range(_ITERATIONS_PER_CHECK):
            next_scores = run_iteration(next_scores)
        checkpoint, metrics = materialize_with_metrics(
            next_scores.join(scores.toDF("node", "earlier"), "node"),
            total=F.sum("score"),
            distance=F.sum(F.abs(col("score") - col("earlier"))),
        )
        scores = checkpoint.drop("earlier")
        error_bound = contraction_factor * min(
            error_bound, metrics["distance"] / (1 - contraction_factor)
        )
        if error_bound <= tolerance * metrics["total"]:
            return scores.withColumn("score", col("score") / metrics["total"])
