"""Tests for SimHash fingerprints and the Hamming join against reference implementations."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from firmbook.llm.pigeonhole import allocate_thresholds, group_bits, find_hamming_links
from firmbook.llm.simhash import drop_near_duplicates, find_near_duplicate_documents
from firmbook.operators.frames import create_small_dataframe
from firmbook.sources.scratch import materialize
from tests.llm.support import documents, generate_text, find_connected_components, table


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: dict, max_distance: int = 4
) -> list[tuple]:
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_and_components_match_brute_force(spark):
    texts = [
        generate_text(400, seed % 20) + " " + generate_text(seed // 20, seed)
        for seed in range(140)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "a b c",
        "É é\x0bx\x1fy z\xa0w v",
        "x " * 70_000,
    ]
    texts += [
        generate_text(30_000, 1),
        "y" * 70_000 + " " * 140_000 + "a b",
        texts[0].upper(),
    ]

    actual = find_near_duplicate_documents(documents(spark, texts)).collect()

    expected = dict(enumerate(map(fingerprint, texts)))
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == expected
    component_ids = find_connected_components(
        expected, find_pairs_within_distance(expected)
    )
    assert {row.doc_id: row.component_id for row in actual} == component_ids
    assert 20 < len(set(component_ids.values())) < 60


@pytest.mark.parametrize("parts, distance", [(3, 4), (2, 3), (6, 4), (3, 0)])
def test_hamming_join_is_exact_with_skewed_bits_and_hot_buckets(spark, parts, distance):
    rng = random.Random(parts)
    fingerprints = [rng.getrandbits(64) for _ in range(50)]
    fingerprints += [rng.getrandbits(22) << 20 for _ in range(300)]
    for _ in range(500):
        bits_to_flip = rng.sample(range(64), rng.randint(3, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    nodes = {value - 2**63: value for value in fingerprints}
    nodes_df = materialize(create_small_dataframe(spark, zip(nodes), "node bigint"))

    edges = find_hamming_links(nodes_df, distance, parts, cell_rows=16).collect()

    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_pairs_within_distance(nodes, distance)
    )


def test_thresholds_cover_distance_at_minimum_cost():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        total_costs = [
            costs[range(3), allocation, row].sum() for allocation in allocations
        ]
        assert tuple(thresholds + 1) == allocations[np.argmin(total_costs)]


def test_correlated_bits_are_grouped_together():
    correlation = np.eye(64)
    correlation[np.ix_([3, 30, 60], [3, 30, 60])] = 0.9
    bit_groups = group_bits(correlation, 3)
    assert {3, 30, 60} <= set(bit_groups[0])
    assert sorted(np.concatenate(bit_groups)) == list(range(64))


def test_deduplication_keeps_one_row_per_component(spark, as_if_large):
    rows = [(doc_id, generate_text(50, 0)) for doc_id in range(5, 40)] + [
        (5, generate_text(50, 0)),
        (None, "lost"),
    ]
    rows += [(1, None), (2, ""), (3, generate_text(50, 3))]
    input_df = table(spark, rows, "doc_id bigint, text string")
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 5]
    assert find_near_duplicate_documents(input_df).count() == len(rows)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
