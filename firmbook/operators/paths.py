"""Multi-source shortest paths with no limit on path length.

Edges are (node, target, length) rows with non-negative lengths.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.operators.frames import run_concurrently, union_all
from firmbook.operators.joins import find_hot_keys, salted_join
from firmbook.sources.scratch import discard, materialize, materialize_observing

HOPS_PER_PASS = 4

# A search that hasn't converged after this many passes is on a long chain, so add shortcut edges.
PASSES_BEFORE_CONTRACTION = 6


def find_nearest_source(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, distance, source) for each node reachable from the (node, source) seeds.

    Each node gets its nearest source, with ties broken by the smallest source.
    """
    return _find_shortest_paths(
        seeds, edges, keys=["node"], rank=["distance", "source"]
    )


def compute_distances_per_source(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, source, distance) for each seed source and every node reachable from it."""
    return _find_shortest_paths(
        seeds, edges, keys=["node", "source"], rank=["distance"]
    )


def _find_shortest_paths(
    seeds: DataFrame, edges: DataFrame, keys: list[str], rank: list[str]
) -> DataFrame:
    initial_distances = seeds.selectExpr(
        "node", "source", "0 AS distance", "true AS on_frontier"
    )
    known, edges_with_loops = run_concurrently(
        seeds.sparkSession, materialize, [initial_distances, _add_self_loops(edges)]
    )
    return _relax(known, edges_with_loops, keys, rank).drop("on_frontier")


def _relax(
    known: DataFrame, edges: DataFrame, keys: list[str], rank: list[str]
) -> DataFrame:
    """Relax edges from the frontier (the entries improved by the last hop) until it is empty."""

    def keep_shortest(candidates: DataFrame) -> DataFrame:
        shortest = F.min(F.struct(*rank, "on_frontier")).alias("least")
        return candidates.groupBy(*keys).agg(shortest).select(*keys, "least.*")

    hot_nodes = find_hot_keys(edges, ["node"])
    contracted_edges = edges.filter("advances").drop("advances")
    for pass_number in itertools.count(1):
        reached = known.filter("on_frontier")
        for _ in range(HOPS_PER_PASS):
            reached = keep_shortest(
                salted_join(edges, reached, on=["node"], hot_keys=hot_nodes).selectExpr(
                    "target AS node",
                    "source",
                    "distance + length AS distance",
                    "advances AS on_frontier",
                )
            )
        previous = known
        known, frontier_size = materialize_observing(
            keep_shortest(
                previous.withColumn("on_frontier", F.lit(False)).unionByName(reached)
            ),
            F.count_if("on_frontier"),
        )
        discard(previous)
        if not frontier_size:
            return known
        if pass_number >= PASSES_BEFORE_CONTRACTION:
            contracted_edges = _contract_low_degree_nodes(
                contracted_edges, seed=pass_number
            )
            shortcuts = contracted_edges.withColumn("advances", F.lit(True))
            edges = materialize(edges.unionByName(shortcuts).distinct())


def _add_self_loops(edges: DataFrame) -> DataFrame:
    """Add a zero-length self-loop at each target to carry earlier hops to the end of a pass."""
    return edges.selectExpr(
        "stack(2, node, target, length, true, target, target, 0, false)"
        " AS (node, target, length, advances)"
    ).distinct()


def _contract_low_degree_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Replace some nodes with shortcut edges between their neighbours, preserving distances.

    Contracts an independent set of nodes whose removal doesn't increase the edge count. Each call
    removes about a third of a chain's nodes, so traversing it takes a logarithmic number of passes.
    """
    endpoints = edges.selectExpr(
        "stack(2, node, target, 1, target, node, 0) AS (via, other, leaves)"
    )
    out_degree = F.sum("leaves")
    in_degree = F.sum(1 - F.col("leaves"))
    is_local_min = F.xxhash64("via", F.lit(seed)) < F.min(
        F.xxhash64("other", F.lit(seed))
    )
    is_low_degree = (F.least(out_degree, in_degree) <= 1) | (
        F.greatest(out_degree, in_degree) <= 2
    )
    contracted_nodes = materialize(
        endpoints.groupBy("via")
        .agg((is_local_min & is_low_degree).alias("chosen"))
        .filter("chosen")
        .select("via")
    )
    incoming_edges = edges.toDF("node", "via", "first").join(contracted_nodes, "via")
    shortcuts = (
        incoming_edges.join(edges.toDF("via", "target", "second"), "via")
        .filter("node != target")
        .selectExpr("node", "target", "first + second AS length")
    )
    remaining_edges = edges.join(
        contracted_nodes.toDF("node"), "node", "left_anti"
    ).join(contracted_nodes.toDF("target"), "target", "left_anti")
    min_length = F.min("length").alias("length")
    return materialize(
        union_all([shortcuts, remaining_edges])
        .groupBy("node", "target")
        .agg(min_length)
    )
