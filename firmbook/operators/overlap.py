"""Overlap between sets represented as materialized, distinct (node, member) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.operators.components import join_endpoint_attributes
from firmbook.operators.joins import salted_join
from firmbook.sources.scratch import materialize


def count_shared_members(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the (node, target) pairs whose sets overlap, with their intersection size
    (``shared``), smallest common member (``least_shared``) and union size (``either``).

    ``pairs`` must be materialized. The smaller set of each pair is looked up in the larger one,
    which avoids replicating very large sets.
    """
    set_sizes = memberships.groupBy("node").agg(F.count("*").alias("size"))
    oriented_pairs = join_endpoint_attributes(pairs, set_sizes).selectExpr(
        "node",
        "target",
        "size + target_size AS both_sizes",
        "if(size <= target_size, node, target) AS smaller",
        "if(size <= target_size, target, node) AS larger",
    )
    return (
        salted_join(
            memberships.toDF("smaller", "member"), oriented_pairs, on=["smaller"]
        )
        .join(memberships.toDF("larger", "member"), ["larger", "member"], "left_semi")
        .groupBy("node", "target", "both_sizes")
        .agg(F.count("*").alias("shared"), F.min("member").alias("least_shared"))
        .selectExpr(
            "node", "target", "shared", "least_shared", "both_sizes - shared AS either"
        )
    )


def find_overlapping_pairs(memberships: DataFrame) -> DataFrame:
    """Return all (node, target) pairs, with node < target, whose sets share at least two members.

    Two sets and two shared members form a 4-cycle. Each cycle is enumerated from its highest-degree
    vertex by visiting only lower-ranked vertices (Chiba and Nishizeki, 1985), so sets that share
    just one high-degree member are never paired.
    """
    edges = memberships
    for side in ("node", "member"):
        degrees = edges.groupBy(side).count().filter("count > 1")
        ranks = degrees.selectExpr(
            side, f"(count, '{side}' AS side, {side} AS id) AS {side}_rank"
        )
        edges = materialize(salted_join(edges, ranks, on=[side]))

    set_rooted_pairs = (
        _build_ranked_wedges(edges.select("node_rank", "member_rank"))
        .groupBy("top", "opposite")
        .count()
        .filter("count > 1")
        .selectExpr("least(top, opposite) AS node", "greatest(top, opposite) AS target")
    )
    # Self-join to pair up all sets that contain the same two members.
    member_wedges = materialize(
        _build_ranked_wedges(edges.select("member_rank", "node_rank"))
    )
    member_rooted_pairs = salted_join(
        member_wedges.withColumnRenamed("middle", "node"),
        member_wedges.withColumnRenamed("middle", "target"),
        on=["top", "opposite"],
    ).filter("node < target")
    return set_rooted_pairs.union(
        member_rooted_pairs.select("node", "target")
    ).distinct()


def _build_ranked_wedges(ranked_edges: DataFrame) -> DataFrame:
    """Return the two-edge paths (top, middle, opposite) in which ``top`` has the highest rank."""
    first_hop = ranked_edges.toDF("top", "middle").filter("top > middle")
    second_hop = ranked_edges.toDF("opposite", "middle")
    return (
        salted_join(second_hop, first_hop, on=["middle"])
        .filter("top > opposite")
        .selectExpr("top.id AS top", "middle.id AS middle", "opposite.id AS opposite")
    )
