"""Test that the skew-resistant operators match their built-in Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from firmbook.operators import bloom, joins
from firmbook.operators.frames import create_small_dataframe
from firmbook.operators.ordering import add_row_numbers
from firmbook.operators.running import (
    max_before,
    max_overall,
    sum_before,
    with_running_aggregates,
)
from firmbook.session import clone_session
from firmbook.sources.scratch import materialize
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    return clone_session(spark, settings)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffling, as_if_large, how):
    skewed_df = shuffling.range(300).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 50), 1) AS key", "id"
    )
    right_df = shuffling.range(60).selectExpr("id % 30 AS key", "id AS value")
    assert joins.find_hot_keys(skewed_df, ["key"])
    joined_df = joins.salted_join(skewed_df, right_df, on=["key"], how=how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(right_df, "key", how)
    )


def test_salted_join_supports_map_and_variant_columns(shuffling, as_if_large):
    unhashable_cols = "struct(map(id, 1)) AS tags", "parse_json('1') AS extra"
    skewed_df = shuffling.range(100).selectExpr("0L AS key", "id", *unhashable_cols)
    joined_df = joins.salted_join(skewed_df, shuffling.range(2).toDF("key"), on=["key"])
    assert sorted(row.id for row in joined_df.collect()) == list(range(100))


def test_salted_join_spreads_hot_key_across_partitions(shuffling):
    row_count = 1_500_000
    skewed_df = shuffling.range(row_count).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    joined_df = joins.salted_join(
        skewed_df, shuffling.range(1000).toDF("key"), on=["key"]
    )
    rows_per_partition = dict(
        joined_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(rows_per_partition.values()) == row_count
    assert max(rows_per_partition.values()) < row_count / 4


def test_all_hot_buckets_are_split_regardless_of_count(shuffling, as_if_large):
    df = shuffling.range(3000).selectExpr("id % 500 AS key", "id")
    hot_buckets = joins.find_hot_buckets(df, lambda sample: sample, ["key"])
    assert [row._slices for row in hot_buckets.slices.collect()] == [6] * 500


def test_broadcasts_only_dataframes_of_known_small_size(shuffling, monkeypatch, capsys):
    def is_broadcast(df) -> bool:
        shuffling.range(9).join(joins.broadcast_if_small(df), "id").explain()
        return "BroadcastHashJoin" in capsys.readouterr().out

    materialized_df = materialize(shuffling.range(9))
    assert is_broadcast(materialized_df)
    assert is_broadcast(materialize(shuffling.range(70, numPartitions=70)))
    assert not is_broadcast(shuffling.range(9))
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", 10)
    assert not is_broadcast(materialized_df)


@pytest.mark.parametrize("values", [[], [None], ["", "7", "7", None, "absent"]])
def test_restrict_to_large_key_set_matches_semi_join(shuffling, as_if_large, values):
    input_keys = [None, "", " 7", *["7"] * 20, *map(str, range(100))]
    df = materialize(create_small_dataframe(shuffling, zip(input_keys), "key string"))
    keys_df = materialize(create_small_dataframe(shuffling, zip(values), "key string"))
    assert collect_sorted_tuples(
        joins.restrict_to(df, keys_df)
    ) == collect_sorted_tuples(df.join(keys_df, "key", "semi"))


@pytest.mark.parametrize(
    "bits, key_type", [(512, "bigint"), (64, "bigint"), (512, "int")]
)
def test_restrict_to_is_exact_when_bloom_filter_is_saturated_or_skipped(
    shuffling, as_if_large, monkeypatch, bits, key_type
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BITS", bits)
    df = shuffling.range(2000)
    keys_df = materialize(shuffling.range(100).select(F.col("id").cast(key_type)))
    assert bloom.apply_bloom_filter(df, keys_df).count() > 100
    assert sorted(row.id for row in joins.restrict_to(df, keys_df).collect()) == list(
        range(100)
    )


def test_running_aggregates_match_window_functions(spark):
    df = spark.range(200).selectExpr(
        "id % 3 AS key", "id", "nullif(id * 7 % 11, 0) AS value"
    )
    value = F.col("value")
    actual_df = with_running_aggregates(
        df,
        keys=["key"],
        bucket=F.floor(F.col("id") / 16),
        order=["id"],
        total=sum_before(value),
        peak=max_before(value),
        top=max_overall(value),
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    total = F.zeroifnull(F.sum(value).over(preceding_window))
    expected_df = df.select(
        "*", total, F.max(value).over(preceding_window), F.max(value).over(key_window)
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_rows_are_numbered_across_partitions(shuffling):
    numbered_df, row_count = add_row_numbers(
        shuffling.range(500), [F.desc("id")], "number"
    )
    assert row_count == 500
    assert dict(numbered_df.collect()) == {value: 500 - value for value in range(500)}
