"""Jaccard similarity joins: MinHash LSH generates candidate pairs, which are verified exactly.

Inputs are materialized DataFrames with a unique ``id`` and ``tokens``, a non-empty array of
distinct hashes. Deduplicate identical sets beforehand, or they will collide in every band.

Frequent tokens make the candidate count quadratic in the number of sets, so candidates are never
shuffled or materialized. Instead, sets are hashed into blocks of bounded size. Each pair of blocks
forms a *tile*, whose task both generates and verifies its candidates. A set is shuffled once for
each block it is compared with. If that would exceed the number of bands, the sets are first
partitioned by band key.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from firmbook.operators.frames import union_all
from firmbook.operators.joins import lookup_join
from firmbook.operators.minhash import LshBanding, MinHashSets
from firmbook.sources.scratch import materialize, materialize_observing

# Target number of tokens and band keys per block. Each task holds two blocks in memory.
BLOCK_VALUES = 12_000_000


def find_similar_pairs(
    sets: DataFrame, banding: LshBanding, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return (id_a, id_b, similarity), id_a < id_b, for similar sets with equal ``group_cols``."""

    def find_tile_pairs(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        band, left_block, right_block = (value.as_py() for value in key[:3])
        tile = pa.Table.from_batches(batches).sort_by("id")
        ids, (minhash_sets, left_idx, right_idx) = tile[
            "id"
        ].combine_chunks(), _unpack_tile(tile, banding, band)
        is_self_join = left_block == right_block
        thresholds = np.full(len(ids), banding.threshold, float)
        for a, b, similarity in minhash_sets.similar(
            left_idx, left_idx if is_self_join else right_idx, thresholds
        ):
            pair_ids = ids.take(np.minimum(a, b)), ids.take(np.maximum(a, b))
            pairs = pa.record_batch(
                [*pair_ids, similarity], ["id_a", "id_b", "similarity"]
            )
            yield pairs.filter(a < b) if is_self_join else pairs

    rows = sets.select(
        *group_cols, "id", "tokens", F.lit(True).alias("is_left")
    ).dropna()
    block = F.col("block")
    other_block = F.col("other")
    blocks = _assign_blocks(rows, banding, group_cols).withColumn(
        "other", _explode_block_ids(F.col("left_blocks"))
    )
    tiles = _group_by_tile(
        blocks.withColumn("is_left", block <= other_block), group_cols
    )
    return tiles.applyInArrow(find_tile_pairs, _pair_schema(sets, sets))


def find_best_matches(
    left: DataFrame, right: DataFrame, banding: LshBanding
) -> DataFrame:
    """Return each left set's best match as (id_a, id_b, similarity), breaking ties by lowest id."""

    def find_tile_matches(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        tile = tile.take(pc.sort_indices(pc.struct_field(tile["id"], "b")))
        minhash_sets, left_idx, right_idx = _unpack_tile(tile, banding, key[0].as_py())
        no_match = len(tile)
        best_similarity = np.full(no_match, banding.threshold, float)
        best_match = np.full(no_match, no_match)
        for a, b, similarity in minhash_sets.similar(
            left_idx, right_idx, best_similarity
        ):
            best_match[a[similarity > best_similarity[a]]] = no_match
            np.maximum.at(best_similarity, a, similarity)
            is_best = similarity == best_similarity[a]
            np.minimum.at(best_match, a[is_best], b[is_best])
        a = np.flatnonzero(best_match != no_match)
        ids = tile["id"].combine_chunks()
        matches = [
            ids.field("a").take(a),
            ids.field("b").take(best_match[a]),
            best_similarity[a],
        ]
        yield pa.record_batch(matches, ["id_a", "id_b", "similarity"])

    # An exact match has the maximum similarity, so sets that have one skip the LSH search.
    identical_sets = lookup_join(
        right, left.selectExpr("id AS id_a", "tokens"), on=["tokens"]
    )
    exact_matches = materialize(
        identical_sets.selectExpr("id_a", "id AS id_b", "1D AS similarity")
    )
    unmatched = materialize(
        left.join(exact_matches.selectExpr("id_a AS id"), "id", "left_anti")
    )
    sides = [
        unmatched.selectExpr("id AS a", "tokens", "true AS is_left"),
        right.selectExpr("id AS b", "tokens", "false AS is_left"),
    ]
    rows = union_all(sides).selectExpr("struct(a, b) AS id", "tokens", "is_left")
    num_other_blocks = F.expr("if(is_left, right_blocks, left_blocks)")
    tiles = _group_by_tile(
        _assign_blocks(rows, banding).withColumn(
            "other", _explode_block_ids(num_other_blocks)
        )
    )
    return (
        exact_matches.union(
            tiles.applyInArrow(find_tile_matches, _pair_schema(left, right))
        )
        .groupBy("id_a")
        .agg(
            F.min_by("id_b", F.struct(-F.col("similarity"), "id_b")).alias("id_b"),
            F.max("similarity").alias("similarity"),
        )
    )


def _assign_blocks(
    rows: DataFrame, banding: LshBanding, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each set's ``block`` within its bucket, and the bucket's block count for each side.

    A bucket contains all sets with equal ``group_cols``. Oversized buckets are split further by
    ``band`` and by ``part``, the hash partition of the set's key in that band.
    """
    bucket_cols = [*group_cols, "band", "part"]
    count_cols = ("left_blocks", "right_blocks")
    num_values = (F.size("tokens") + banding.bands).cast("bigint")
    block_counts = [
        F.greatest(
            F.ceil(F.sum(F.when(side, num_values)) / BLOCK_VALUES), F.lit(1)
        ).alias(name)
        for name, side in zip(count_cols, (F.col("is_left"), ~F.col("is_left")))
    ]

    def find_multi_block_buckets(sets: DataFrame) -> DataFrame:
        return (
            sets.groupBy(*bucket_cols)
            .agg(*block_counts)
            .filter(F.greatest(*count_cols) > 1)
        )

    rows = rows.withColumns({"band": F.lit(-1), "part": F.lit(0).cast("bigint")})
    is_oversized = F.zeroifnull("left_blocks") > banding.bands
    bucket_sizes, num_oversized = materialize_observing(
        find_multi_block_buckets(rows), F.count_if(is_oversized)
    )
    with_counts = lookup_join(rows, bucket_sizes, on=bucket_cols, how="left")
    if num_oversized:
        keys = F.posexplode_outer(_band_keys(banding)).alias("band", "key")
        keyed = with_counts.filter(is_oversized).drop("band").select("*", keys)
        partitioned = keyed.withColumn(
            "part", F.pmod(F.xxhash64("key"), 2 * F.greatest(*count_cols))
        )
        rows = (
            with_counts.filter(~is_oversized)
            .select(rows.columns)
            .union(partitioned.select(rows.columns))
        )
        with_counts = lookup_join(
            rows,
            materialize(find_multi_block_buckets(rows)),
            on=bucket_cols,
            how="left",
        )
    num_blocks = F.expr("if(is_left, left_blocks, right_blocks)")
    return with_counts.fillna(1, list(count_cols)).withColumn(
        "block", F.pmod(F.xxhash64("id"), num_blocks)
    )


def _band_keys(banding: LshBanding) -> Column:
    @F.arrow_udf("array<bigint>")
    def band_keys(sets: pa.Array) -> pa.Array:
        sizes = sets.value_lengths().to_numpy()
        keys = banding.keys(sets.flatten().to_numpy(), np.cumsum(sizes) - sizes)
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * banding.bands
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    return band_keys("tokens")


def _explode_block_ids(num_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_blocks - 1))


def _group_by_tile(
    replicated: DataFrame, group_cols: Sequence[str] = ()
) -> GroupedData:
    """Group replicated sets by the tile that pairs their ``block`` with the ``other`` block."""
    block_columns = {
        "left_block": F.expr("if(is_left, block, other)"),
        "right_block": F.expr("if(is_left, other, block)"),
    }
    tile_key = ["band", *block_columns, "part", *group_cols]
    return (
        replicated.withColumns(block_columns)
        .select(*tile_key, "is_left", "id", "tokens")
        .groupBy(*tile_key)
    )


def _unpack_tile(
    tile: pa.Table, banding: LshBanding, band: int
) -> tuple[MinHashSets, np.ndarray, np.ndarray]:
    """Return a tile's sets and its left and right row indices. Band -1 means all bands."""
    is_left = tile["is_left"].to_numpy()
    minhash_sets = MinHashSets(
        tile["tokens"], banding, range(banding.bands) if band < 0 else [band]
    )
    return minhash_sets, np.flatnonzero(is_left), np.flatnonzero(~is_left)


def _pair_schema(left: DataFrame, right: DataFrame) -> str:
    return f"id_a {dict(left.dtypes)['id']}, id_b {dict(right.dtypes)['id']}, similarity double"
