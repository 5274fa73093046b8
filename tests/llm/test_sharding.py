"""Tests for shuffling rows into shards: exact sizes, uniform sampling and determinism."""

import math
from collections import Counter

import numpy as np
import pytest

from firmbook.llm import sharding
from firmbook.llm.sharding import (
    draw_without_replacement,
    sample_block_shard_counts,
    shuffle_into_shards,
)
from firmbook.session import clone_session
from firmbook.sources.scratch import materialize, reopen
from tests.llm.support import table
from tests.support import force_large_input_paths, collect_sorted_tuples


def assert_shards_balanced(rows: list, num_shards: int) -> None:
    expected = [(i % num_shards, i // num_shards) for i in range(len(rows))]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected)


def test_shards_are_balanced_and_uncorrelated_with_input_order(spark):
    rows = shuffle_into_shards(spark.range(8003), 16, block_rows=100).collect()
    assert_shards_balanced(rows, 16)
    assert sorted(row.id for row in rows) == list(range(8003))
    correlations = np.corrcoef(np.array(rows).T)
    assert np.abs(correlations[0, 1:]).max() < 0.05


def test_shuffle_depends_on_seed_but_not_partitioning(spark):
    input_df = materialize(spark.range(500, numPartitions=20))
    single_task_df = reopen(
        input_df, clone_session(spark, {"spark.sql.files.minPartitionNum": "1"})
    )
    baseline = collect_sorted_tuples(shuffle_into_shards(input_df, 4, block_rows=64))
    assert (
        collect_sorted_tuples(shuffle_into_shards(single_task_df, 4, block_rows=64))
        == baseline
    )
    assert (
        collect_sorted_tuples(shuffle_into_shards(input_df, 4, seed=1, block_rows=64))
        != baseline
    )


def test_large_input_path_matches_broadcast_path(spark, monkeypatch):
    input_df = materialize(
        spark.range(500, numPartitions=20).selectExpr("id", "map(id, 1) AS tags")
    )
    expected = collect_sorted_tuples(shuffle_into_shards(input_df, 4, block_rows=64))
    force_large_input_paths(monkeypatch)
    monkeypatch.setattr(sharding, "_FILES_PER_SUM", 3)
    assert (
        collect_sorted_tuples(shuffle_into_shards(input_df, 4, block_rows=64))
        == expected
    )


def test_shards_are_balanced_after_filter_and_explode(spark):
    input_df = materialize(spark.range(4, numPartitions=1))
    exploded_df = input_df.filter("id IN (0, 3)").selectExpr(
        "id", "explode(array(1, 2))"
    )
    assert_shards_balanced(shuffle_into_shards(exploded_df, 4).collect(), 4)


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    rows = [(None, None, "old"), (1, "", "old"), (2, "x" * 500_000, "old")] + [
        (3, "a", "old")
    ] * 40
    input_df = table(spark, rows, "doc_id bigint, text string, shard string")
    sharded_df = shuffle_into_shards(input_df.selectExpr("*", "1 AS _metadata"), 16)
    assert_shards_balanced(sharded_df.collect(), 16)
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot", "_metadata")
    ) == collect_sorted_tuples(input_df.drop("shard"))


@pytest.mark.parametrize("count", [0, 1, 5])
def test_fewer_rows_than_shards(spark, count):
    rows = shuffle_into_shards(spark.range(count), 16).collect()
    assert len(rows) == count
    assert_shards_balanced(rows, 16)


def test_block_shard_counts_sum_to_block_and_shard_sizes():
    matrix = np.array(
        [sample_block_shard_counts(block, 1003, 7, 100, seed=3) for block in range(11)]
    )
    assert matrix.sum(axis=1).tolist() == [100] * 10 + [3]
    assert matrix.sum(axis=0).tolist() == [144] * 2 + [143] * 5
    assert (
        sample_block_shard_counts(123_456, 50_000_000_000, 16, 32_768, seed=0).sum()
        == 32_768
    )


@pytest.mark.parametrize("largest_numpy_urn", [0, 10**9])
def test_block_shard_count_is_hypergeometric(monkeypatch, largest_numpy_urn):
    monkeypatch.setattr(sharding, "_LARGEST_NUMPY_URN", largest_numpy_urn)
    frequencies = Counter(
        sample_block_shard_counts(2, 12, 2, 4, seed)[0] for seed in range(3000)
    )
    for successes in range(5):
        probability = (
            math.comb(6, successes) * math.comb(6, 4 - successes) / math.comb(12, 4)
        )
        assert frequencies[successes] / 3000 == pytest.approx(probability, abs=0.03)


def test_large_population_samples_have_expected_mean_and_stddev():
    rng = np.random.default_rng(0)
    population_counts = np.array([10**10, 3 * 10**10])
    samples = [
        draw_without_replacement(rng, population_counts, 10_000)[0] for _ in range(1000)
    ]
    assert np.mean(samples) == pytest.approx(2500, abs=5)
    assert np.std(samples) == pytest.approx(math.sqrt(10_000 * 3 / 16), rel=0.1)
