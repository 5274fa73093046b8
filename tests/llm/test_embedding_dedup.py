"""Tests for the vector range join, checked against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from firmbook.llm.embedding_dedup import find_near_duplicate_vectors, zones
from tests.llm.support import find_connected_components, table

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def results(df) -> dict:
    return {row.vec_id: tuple(row[1:]) for row in df.collect()}


@pytest.mark.parametrize(
    "dimension, cell_rows, tile_rows",
    [
        (3, 16, 32),
        (6, 32, 64),
        (32, 24, 48),
        (6, 16, 100),
        (6, 8, 9999),
        (6, 1024, 2048),
    ],
)
def test_near_duplicates_match_brute_force(spark, dimension, cell_rows, tile_rows):
    rng = np.random.default_rng(dimension)
    base_vectors = rng.normal(size=(500, dimension))
    near_duplicates = (
        base_vectors[0] + rng.normal(size=(250, dimension)) * rng.random((250, 1)) / 2
    )
    vectors = np.vstack(
        [base_vectors, near_duplicates, base_vectors[:40], 3 * base_vectors[:10]]
    )
    labels = np.where(np.arange(len(vectors)) % 7 == 1, 1, 0)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())

    size_options = {"cell_rows": cell_rows, "tile_bytes": tile_rows * dimension * 8}
    result_df = find_near_duplicate_vectors(table(spark, rows, SCHEMA), **size_options)

    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = find_connected_components(
        range(len(vectors)), zip(*adjacency.nonzero())
    )
    expected = {
        i: (adjacency[i].sum() - 1, root, i == root) for i, root in components.items()
    }
    assert results(result_df) == expected


def test_clustered_vectors_are_not_replicated_to_other_zones():
    rng = np.random.default_rng(0)
    pivots = normalize_vectors(rng.normal(size=(20, 64)))
    vectors = normalize_vectors(
        np.repeat(pivots, 10, axis=0) + rng.normal(size=(200, 64)) / 100
    )
    primary_zones, replicas = zones(vectors, pivots, radius=0.37)
    assert primary_zones.tolist() == np.repeat(2 * np.arange(20) + 1, 10).tolist()
    assert not replicas.any()


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 0)]
    rows += [(30, [1.0, 0.0], 0)] * 2 + [(31, [1e200, 1.0], 0), (None, [1.0, 0.0], 0)]

    actual = results(find_near_duplicate_vectors(table(spark, rows, SCHEMA)))

    singletons = {i: (0, i, True) for i in [*range(12), 20, 21, 22]}
    assert actual == singletons | {30: (1, 30, True), 31: (1, 30, False)}


def test_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []
