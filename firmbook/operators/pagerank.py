"""PageRank with a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.operators.frames import union_all
from firmbook.operators.joins import find_hot_keys, salted_join
from firmbook.sources.scratch import materialize

STEPS_PER_PASS = 5


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute (node, score) by power iteration, starting from uniform scores.

    ``edges`` must be materialized and distinct.

    Dangling nodes distribute their score to all nodes, so each iteration adds the same teleport
    weight to every node. A score is then the sum over ``step`` of the teleport weight ``step``
    iterations ago times the weight of incoming walks of that length. Walk weights need no global
    aggregation between steps, and most walks terminate early.
    """
    walks = _compute_walk_weights(edges, iterations, damping)
    walk_totals = dict(walks.groupBy("step").agg(F.sum("weight")).collect())
    teleport_weights = F.lit(_compute_teleport_weights(walk_totals, iterations)[::-1])
    score = F.sum(F.col("weight") * F.get(teleport_weights, "step"))
    return walks.groupBy("node").agg(score.alias("score"))


def _compute_walk_weights(
    edges: DataFrame, max_steps: int, damping: float
) -> DataFrame:
    """Propagate unit node weights for 0 to ``max_steps`` hops and return (node, weight, step)."""
    transition_weights = edges.groupBy("node").agg(
        (damping / F.count("*")).alias("share")
    )
    weighted_edges = materialize(salted_join(edges, transition_weights, on=["node"]))
    hot_nodes = find_hot_keys(weighted_edges, ["node"])
    nodes = edges.selectExpr("explode(array(node, target)) AS node").distinct()

    pass_results = [materialize(nodes.selectExpr("node", "1D AS weight", "0 AS step"))]
    for start_step in range(0, max_steps, STEPS_PER_PASS):
        walks = [pass_results[-1].filter(F.col("step") == start_step)]
        for step in range(
            start_step + 1, min(start_step + STEPS_PER_PASS, max_steps) + 1
        ):
            # Add the null filter implied by the next join so both uses of a step share one shuffle.
            walks.append(
                salted_join(weighted_edges, walks[-1], on=["node"], hot_keys=hot_nodes)
                .groupBy(F.col("target").alias("node"))
                .agg(F.expr("sum(weight * share) AS weight"), F.expr(f"{step} AS step"))
                .filter("node IS NOT NULL")
            )
        pass_results.append(materialize(union_all(walks[1:])))
    return union_all(pass_results)


def _compute_teleport_weights(
    walk_totals: dict[int, float], iterations: int
) -> list[float]:
    """Return the weight added to every node initially and per iteration so that scores sum to 1."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * walk_totals.get(step, 0.0)
            for step, weight in enumerate(reversed(weights), 1)
        )
        weights.append((1 - propagated_mass) / walk_totals.get(0, 1.0))
    return weights
