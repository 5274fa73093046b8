"""Tests for the tiling and union-find helpers shared by both similarity joins."""

import random

import numpy as np
from pyspark.sql import functions as F

from firmbook.llm.linking import UnionFind, group_into_tiles
from tests.llm.support import find_connected_components


def test_skewed_cell_splits_into_bounded_tiles_covering_each_pair_once(
    spark, as_if_large
):
    input_df = spark.range(6000).selectExpr(
        "id AS node", "if(id < 2000, 0, id DIV 10) AS cell", "id % 2 = 0 AS resident"
    )
    tiles_df = group_into_tiles(
        input_df, ["cell"], max_residents=100, max_visitors=250
    ).agg(
        F.count_if("resident").alias("residents"),
        F.count_if(~F.col("resident")).alias("visitors"),
    )
    sizes = np.array(tiles_df.select("residents", "visitors").collect())
    assert sizes.prod(axis=1).sum() == 1000 * 1000 + 400 * 5 * 5
    assert (sizes < [140, 310]).all()


def test_union_find_root_is_smallest_node_in_component():
    rng = random.Random(0)
    edges = [(rng.randrange(500), rng.randrange(500)) for _ in range(300)]
    edges += [(node, node + 1) for node in range(500, 999)]
    rng.shuffle(edges)
    union_find = UnionFind(1000)
    for batch in np.array_split(np.array(edges), 3):
        union_find.join(*batch.T)
    assert dict(enumerate(union_find.roots)) == find_connected_components(
        range(1000), edges
    )
