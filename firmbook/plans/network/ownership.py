"""Analyses of the corporate ownership graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.operators.components import strongly_connected_components
from firmbook.operators.joins import find_hot_keys, salted_join
from firmbook.operators.pagerank import page_rank
from firmbook.operators.paths import compute_distances_per_source
from firmbook.plans.network.links import build_ownership_edges
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.tables import ROOT


def ultimate_owners(registry: Registry) -> DataFrame:
    """Find each owned company's top-level holding companies and the shortest distance to each."""
    edges = materialize(build_ownership_edges(registry).distinct())
    top_level_owners = (
        edges.select("target").distinct().subtract(edges.select("node").distinct())
    )
    seeds = top_level_owners.selectExpr("target AS node", "target AS source")
    reversed_edges = edges.selectExpr("target AS node", "node AS target", "1 AS length")
    return (
        compute_distances_per_source(seeds, reversed_edges)
        .filter("distance > 0")
        .selectExpr(f"node AS {ROOT}", "source AS owner_root", "distance")
    )


def ownership_cycles(registry: Registry) -> DataFrame:
    """Find companies in ownership cycles, with their component's minimum root and size."""
    cycle_edges = strongly_connected_components(build_ownership_edges(registry))
    members = cycle_edges.groupBy("component", F.col("node").alias(ROOT)).count()
    component_stats = members.groupBy("component").agg(
        F.min(ROOT).alias("ring_root"),
        F.count("*").alias("ring_size"),
        F.sum("count").alias("ring_links"),
    )
    hot_components = find_hot_keys(cycle_edges, ["component"])
    enriched = salted_join(
        members, component_stats, on=["component"], hot_keys=hot_components
    )
    return enriched.drop("component", "count")


def ownership_influence(
    registry: Registry, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank and direct holding count of each company in the ownership graph.

    Rank flows from the owned company to its owner.
    """
    edges = materialize(build_ownership_edges(registry).distinct())
    holding_counts = edges.groupBy(F.col("target").alias("node")).count()
    return (
        page_rank(edges, iterations, damping)
        .join(holding_counts, "node", "left")
        .selectExpr(f"node AS {ROOT}", "score", "zeroifnull(count) AS direct_holdings")
    )
