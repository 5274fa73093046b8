"""Shared helpers for similarity joins: bounded-size tiles and connected components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from firmbook.operators.components import connected_components
from firmbook.operators.joins import lookup_join
from firmbook.sources.scratch import materialize


def group_into_tiles(
    df: DataFrame, join_keys: Sequence[str], max_residents: int, max_visitors: int
) -> GroupedData:
    """Group rows so that each build/probe pair with the same join key shares exactly one group.

    Rows need a ``node`` column and a ``resident`` flag, which is true on the build side. A skewed
    key is split into a grid of tiles of up to roughly ``max_residents`` build rows and
    ``max_visitors`` probe rows, which bounds the work per task.
    """
    is_build = F.col("resident")
    grid_sizes = df.groupBy(*join_keys).agg(
        F.ceil(F.count_if(is_build) / max_residents).alias("height"),
        F.ceil(F.count_if(~is_build) / max_visitors).alias("width"),
    )
    skewed_keys = materialize(grid_sizes.filter("height > 1 OR width > 1"))
    salt = F.pmod(
        F.xxhash64("node"), F.when(is_build, F.col("height")).otherwise(F.col("width"))
    )
    num_replicas = F.when(is_build, F.col("width")).otherwise(F.col("height"))
    return (
        lookup_join(df, skewed_keys, on=join_keys, how="left")
        .withColumns({dim: F.greatest(dim, F.lit(1)) for dim in ("height", "width")})
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .withColumn("own", salt)
        .withColumn(
            "tile", F.expr("if(resident, own * width + other, other * width + own)")
        )
        .drop("height", "width", "own", "other")
        .groupBy(*join_keys, "tile")
    )


class UnionFind:
    """Union-find over a tile's rows, so the tile can emit one edge per row instead of all pairs."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing the two rows of each (left, right) pair."""
        while len(left):
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, component_id) for each linked node, given unique (node, first_id) rows.

    ``component_id`` is the smallest ``first_id`` reachable through undirected (node, target) edges.
    """
    components = connected_components(edges)
    min_id = F.min("first_id").alias("component_id")
    component_ids = materialize(
        components.join(nodes, "node").groupBy("component").agg(min_id)
    )
    return lookup_join(components, component_ids, on=["component"]).select(
        "node", "component_id"
    )
