"""Connected and strongly connected components of graphs given as (node, target) edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.operators.frames import run_concurrently, union_all
from firmbook.operators.joins import find_hot_keys, salted_join
from firmbook.operators.paths import find_nearest_source
from firmbook.sources.scratch import discard, materialize, materialize_observing

# Before each cycle search, trim nodes that lack an incoming or outgoing walk of this many edges.
TRIM_DEPTH = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for non-isolated nodes, using a member node as the component id.

    Each iteration contracts nodes into their lowest-hash neighbour and shrinks the graph by a
    constant factor, so the number of iterations is logarithmic regardless of path length.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, node, target, target, node) AS (node, target)"
    )
    edges, num_edges = _materialize_without_self_loops(symmetric_edges)
    mappings = []
    while num_edges:
        mappings.append(_merge_into_neighbours(edges))
        relabelled = join_endpoint_attributes(edges, mappings[-1]).select(
            "component", "target_component"
        )
        contracted, num_edges = _materialize_without_self_loops(
            relabelled.toDF("node", "target")
        )
        discard(edges)
        edges = contracted

    components = edges.toDF("node", "component").limit(0)
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = salted_join(
            mapping, final_labels, on=["component"], how="left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return materialize(components)


def join_endpoint_attributes(edges: DataFrame, node_attrs: DataFrame) -> DataFrame:
    """Join materialized edges to both endpoints' attributes, prefixing the target's ``target_``."""
    target_attrs = node_attrs.toDF(
        *(
            "target" if name == "node" else f"target_{name}"
            for name in node_attrs.columns
        )
    )
    return salted_join(
        salted_join(edges, node_attrs, on=["node"]),
        target_attrs,
        on=["target"],
        hot_keys=find_hot_keys(edges, ["target"]),
    )


def _materialize_without_self_loops(edges: DataFrame) -> tuple[DataFrame, int]:
    return materialize_observing(
        edges.filter("node != target").distinct(), F.count("*")
    )


def _merge_into_neighbours(edges: DataFrame) -> DataFrame:
    """Map each node to its lowest-hash neighbour (or itself), then do one pointer-jumping step."""
    min_neighbour = F.expr(
        "least(min((xxhash64(target) AS rank, target AS id)), (xxhash64(node) AS rank, node AS id))"
    )
    parents = edges.groupBy("node").agg(min_neighbour["id"].alias("via"))
    hot_keys = find_hot_keys(edges, ["target"])
    mapping = salted_join(
        parents, parents.toDF("via", "component"), on=["via"], hot_keys=hot_keys
    )
    return materialize(mapping.select("node", "component"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the distinct edges that lie on a directed cycle, as (node, target, component).

    Each node is labelled with its lowest-hash ancestor and descendant, including itself. If the
    two labels are equal, they identify its component. Edges whose endpoints have different labels
    cannot be on a cycle and are dropped. The search repeats on the remaining graph.
    """
    edges, num_edges = _materialize_without_self_loops(edges)
    cycle_edge_dfs = [edges.withColumn("component", F.col("node")).limit(0)]
    is_resolved = F.col("behind") == F.col("ahead")
    while num_edges:
        edges, num_edges = materialize_observing(_trim_dead_ends(edges), F.count("*"))
        if not num_edges:
            break
        candidates, num_edges = materialize_observing(
            _filter_same_label_edges(edges), F.count_if(~is_resolved)
        )
        resolved_edges = candidates.filter(is_resolved)
        cycle_edge_dfs.append(
            resolved_edges.selectExpr("node", "target", "ahead.id AS component")
        )
        edges = candidates.filter(~is_resolved).select("node", "target")
    return union_all(cycle_edge_dfs)


def _filter_same_label_edges(edges: DataFrame) -> DataFrame:
    """Keep edges whose endpoints share ancestor (``behind``) and descendant (``ahead``) labels."""
    directions = [edges, edges.toDF("target", "node")]
    ancestors, descendants = run_concurrently(
        edges.sparkSession, _find_min_ancestor, directions
    )
    labels = ancestors.toDF("node", "behind").join(
        descendants.toDF("node", "ahead"), "node"
    )
    return join_endpoint_attributes(edges, labels).filter(
        "behind = target_behind AND ahead = target_ahead"
    )


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges whose forward or backward walks all terminate within ``TRIM_DEPTH`` steps."""
    trimmed = edges
    for src, dst in (("node", "target"), ("target", "node")):
        hot_keys = find_hot_keys(edges, [dst])
        active_nodes = edges.select(src).distinct().toDF(dst)
        for _ in range(TRIM_DEPTH - 1):
            active_edges = salted_join(
                edges, active_nodes, on=[dst], how="left_semi", hot_keys=hot_keys
            )
            active_nodes = active_edges.select(src).distinct().toDF(dst)
        trimmed = salted_join(
            trimmed, active_nodes, on=[dst], how="left_semi", hot_keys=hot_keys
        )
    return trimmed.select("node", "target")


def _find_min_ancestor(edges: DataFrame) -> DataFrame:
    nodes = edges.selectExpr("explode(array(node, target)) AS node").distinct()
    seeds = nodes.selectExpr("node", "(xxhash64(node) AS rank, node AS id) AS source")
    return find_nearest_source(seeds, edges.withColumn("length", F.lit(0))).select(
        "node", "source"
    )
