"""Tests for graph and matching operators against brute-force implementations."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from firmbook.operators import paths
from firmbook.operators.components import (
    connected_components,
    strongly_connected_components,
)
from firmbook.operators.edits import find_pairs_within_edit_distance
from firmbook.operators.frames import create_small_dataframe
from firmbook.operators.overlap import find_overlapping_pairs
from firmbook.operators.similarity import LshBanding, find_similar_pairs
from firmbook.sources.scratch import materialize


def make_edges_df(spark, edges):
    return create_small_dataframe(spark, edges, "node int, target int")


def compute_distances(edges, source) -> dict:
    adjacency = defaultdict(list)
    for node, target in edges:
        adjacency[node].append(target)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def random_edges(num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(num_nodes)
    return [tuple(rng.sample(range(num_nodes), 2)) for _ in range(num_edges)]


def chain_edges(first: int, last: int) -> list[tuple[int, int]]:
    return list(itertools.pairwise(range(first, last + 1)))


def collect_components(df) -> set[frozenset]:
    components_df = df.groupBy("component").agg(F.collect_set("node"))
    return {frozenset(nodes) for _, nodes in components_df.collect()}


def test_connected_components_of_chain_star_and_random_graphs(spark):
    random_graph = random_edges(200, 110)
    edges = (
        random_graph
        + chain_edges(1000, 3000)
        + [(5000, leaf) for leaf in range(5001, 6000)]
        + [(-1, -1)]
    )
    undirected_edges = edges + [edge[::-1] for edge in edges]
    sources = {1000, 5000, *itertools.chain(*random_graph)}
    expected = {
        frozenset(compute_distances(undirected_edges, source)) for source in sources
    }
    assert (
        collect_components(connected_components(make_edges_df(spark, edges)))
        == expected
    )


def test_shortest_paths_converge_in_few_iterations_on_long_chain(spark, monkeypatch):
    materialize_calls = []
    original_materialize = paths.materialize_observing
    monkeypatch.setattr(
        paths,
        "materialize_observing",
        lambda *args: materialize_calls.append(1) or original_materialize(*args),
    )
    edges = (
        chain_edges(0, 600)
        + [(node, node + 1000) for node in range(0, 600, 5)]
        + [(200, 260)]
    )
    seeds_df = create_small_dataframe(
        spark, [(0, 0), (550, 550)], "node int, source int"
    )
    edges_df = make_edges_df(spark, edges).withColumn("length", F.lit(1))

    result_df = paths.compute_distances_per_source(seeds_df, edges_df)

    expected = {
        (n, source, d)
        for source in (0, 550)
        for n, d in compute_distances(edges, source).items()
    }
    assert set(map(tuple, result_df.collect())) == expected
    assert len(materialize_calls) <= 25


def test_strongly_connected_components_exclude_paths_between_cycles(spark):
    cycles = chain_edges(100, 112) + [(112, 100)] + [(200, 201), (201, 200)]
    edges = (
        random_edges(40, 55)
        + cycles
        + [(105, 150), *chain_edges(150, 153), (153, 200), (7, 7)]
    )
    reachable = {
        node: compute_distances(edges, node) for node in set(itertools.chain(*edges))
    }

    result_df = strongly_connected_components(make_edges_df(spark, edges))

    cycle_edges = {
        (src, dst) for src, dst in edges if src in reachable[dst] and src != dst
    }
    assert sorted((row.node, row.target) for row in result_df.collect()) == sorted(
        cycle_edges
    )
    assert collect_components(result_df) == {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node, _ in cycle_edges
    }


def test_sets_sharing_only_one_frequent_member_are_not_paired(spark):
    memberships_df = spark.range(30_000).selectExpr(
        "string(id) AS node",
        "explode(array('popular', string(id DIV 2 * 2 + 100))) AS member",
    )
    result_df = find_overlapping_pairs(materialize(memberships_df))
    expected = {
        tuple(sorted((str(even_id), str(even_id + 1))))
        for even_id in range(0, 30_000, 2)
    }
    assert set(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize("hashes_per_band", [5, 6, 8])
def test_lsh_finds_pairs_at_threshold_across_band_sizes(spark, hashes_per_band):
    # Each even-ID set shares 15 of its 20 tokens with the next set (Jaccard similarity 0.6).
    tokens_expr = (
        "transform(sequence(id % 2 * 5, id % 2 * 5 + 19), at -> xxhash64(id DIV 2, at))"
    )
    token_sets_df = materialize(
        spark.range(4000).selectExpr("id", f"{tokens_expr} AS tokens")
    )
    actual = find_similar_pairs(
        token_sets_df, LshBanding(0.6, hashes_per_band)
    ).collect()
    assert all(row.id_a + 1 == row.id_b and row.similarity == 0.6 for row in actual)
    assert len(actual) >= 0.96 * 2000


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("crowded_block", [0, 1000])
def test_edit_distance_pairs_match_brute_force(spark, crowded_block):
    rng = random.Random(5)
    texts = {"".join(rng.choices("AB", k=rng.randrange(14))) for _ in range(250)}
    rows = [("x", text) for text in texts] + [("y", "A")]
    input_df = create_small_dataframe(spark, rows, "block string, text string")

    actual = find_pairs_within_edit_distance(
        materialize(input_df), crowded_block
    ).collect()

    pairs = itertools.combinations(texts, 2)
    expected = {frozenset(pair) for pair in pairs if edit_distance(*pair) <= 2}
    assert {frozenset((row.text, row.other)) for row in actual} == expected
    assert len(actual) == len(expected)
