"""Join helpers that check input size before broadcasting and salt hot keys to handle skew."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from firmbook.operators.bloom import apply_bloom_filter
from firmbook.sources.files import input_bytes, row_group_sizes
from firmbook.sources.scratch import materialize

MAX_BROADCAST_FILE_BYTES = 8 * 1024 * 1024

# A key is hot if its row count, estimated by sampling, exceeds this and half a shuffle partition.
ROWS_PER_SLICE = 25_000
ROWS_PER_BUCKET_SLICE = 2_000
SAMPLE_FRACTION = 0.01

# Inputs with at most this many rows easily fit in one task and skip hot key detection.
SINGLE_TASK_ROWS = 100_000
_SINGLE_TASK_BYTES = 32 * 1024 * 1024

# Enough salts to balance all tasks; more would only increase replication of the other side.
_SALTS_PER_PARTITION = 16

_UNHASHABLE_TYPE = re.compile(r"\bmap<|\bvariant\b(?!:)")


@dataclass(frozen=True)
class HotKeys:
    """A materialized DataFrame of each hot key's hash (``_key``) and salt count (``_slices``)."""

    slices: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.slices is not None


@dataclass(frozen=True)
class KeySample:
    """Keys sampled from ``total`` rows, each with the random ``_draw`` used to select it."""

    drawn: DataFrame
    total: int

    def share(self, fraction: float) -> DataFrame:
        """Return the keys of about ``fraction`` of all input rows, capped at the sample size."""
        return self.drawn.filter(F.col("_draw") < fraction).drop("_draw")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's input files are small enough to broadcast.

    ``df`` must be no larger than its files, such as a projection, filter or aggregate of them.
    """
    return input_bytes(df) <= MAX_BROADCAST_FILE_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame ``is_broadcastable``; otherwise return it unchanged."""
    return F.broadcast(df) if is_broadcastable(df) else df


def sample_keys(keys: DataFrame) -> KeySample:
    """Count ``keys`` and materialize a sample in one scan. Small inputs are used in full."""
    keys_with_rand = keys.withColumn("_draw", F.rand(seed=0))
    if _fits_one_task(keys):
        return KeySample(keys_with_rand, keys.count())
    observation = Observation()
    observed_df = keys_with_rand.observe(observation, F.count("*").alias("total"))
    sample_df = materialize(observed_df.filter(F.col("_draw") < SAMPLE_FRACTION))
    return KeySample(sample_df, observation.get["total"])


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], sample: KeySample | None = None
) -> HotKeys:
    """Estimate which keys have too many rows for one task. This only affects partitioning.

    Without a ``sample``, runs a job over ``df``, which should be materialized or cheap to compute.
    """
    if _fits_one_task(df):
        return HotKeys()
    sample_df = (
        sample.share(SAMPLE_FRACTION) if sample else df.sample(SAMPLE_FRACTION, seed=0)
    )
    return _estimate_hot_keys(
        sample_df, keys, ROWS_PER_SLICE, least_share=0.5 / _get_shuffle_partitions(df)
    )


def find_hot_buckets(
    stored: DataFrame, to_buckets: Callable[[DataFrame], DataFrame], keys: Sequence[str]
) -> HotKeys:
    """Estimate the hot keys for a self-join on the output of ``to_buckets``.

    The work per bucket is quadratic in its row count, so each salt gets far fewer rows.
    """
    if _fits_one_task(stored):
        return HotKeys()
    sample_df = to_buckets(stored.sample(SAMPLE_FRACTION, seed=0))
    return _estimate_hot_keys(sample_df, keys, ROWS_PER_BUCKET_SLICE, least_share=0)


def _fits_one_task(df: DataFrame) -> bool:
    row_groups = row_group_sizes(df, _SINGLE_TASK_BYTES)
    return row_groups is not None and sum(row_groups) <= SINGLE_TASK_ROWS


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_hot_keys(
    sample_df: DataFrame, keys: Sequence[str], rows_per_salt: int, least_share: float
) -> HotKeys:
    estimated_rows = (F.count("*") / SAMPLE_FRACTION).alias("rows")
    counts = sample_df.groupBy(F.xxhash64(*keys).alias("_key")).agg(estimated_rows)
    total_rows, max_rows = counts.agg(
        F.zeroifnull(F.sum("rows")), F.zeroifnull(F.max("rows"))
    ).first()
    threshold = max(rows_per_salt, total_rows * least_share)
    if max_rows <= threshold:
        return HotKeys()
    max_salts = F.lit(_SALTS_PER_PARTITION * _get_shuffle_partitions(sample_df))
    num_salts = (
        F.least(F.ceil(F.col("rows") / rows_per_salt), max_salts)
        .cast("int")
        .alias("_slices")
    )
    return HotKeys(
        materialize(counts.filter(F.col("rows") > threshold).select("_key", num_salts))
    )


def salted_join(
    skewed_df: DataFrame,
    *other_dfs: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``skewed_df`` to each of ``other_dfs``, salting hot keys without changing the result.

    Hot key rows in ``skewed_df`` are salted with a content hash, which is deterministic across
    task retries, and the matching rows on the other sides are replicated once per salt.
    Without hot keys the plan is a plain join. Supports inner and left (outer, semi, anti) joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join can't be salted")
    if hot_keys is None:
        hot_keys = find_hot_keys(skewed_df, on)
    join_keys = list(on)
    if hot_keys:
        salt_counts = broadcast_if_small(hot_keys.slices)

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = df.join(salt_counts, F.xxhash64(*on) == F.col("_key"), "left")
            return joined_df.withColumn("_slice", salt).drop("_key", "_slices")

        num_salts = F.coalesce("_slices", F.lit(1))
        skewed_df = add_salt(skewed_df, F.pmod(_content_hash(skewed_df), num_salts))
        other_dfs = [
            add_salt(other_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
            for other_df in other_dfs
        ]
        join_keys.append("_slice")
    for other_df in other_dfs:
        skewed_df = skewed_df.join(other_df, join_keys, how)
    return skewed_df.drop("_slice")


def _content_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark can't hash."""
    return F.hash(
        *(name for name, dtype in df.dtypes if not _UNHASHABLE_TYPE.search(dtype))
    )


def lookup_join(
    skewed_df: DataFrame, stored: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table, broadcasting it if small and salting otherwise."""
    if is_broadcastable(stored):
        return skewed_df.join(F.broadcast(stored), list(on), how)
    return salted_join(skewed_df, stored, on=on, how=how)


def restrict_to(
    df: DataFrame, keys: DataFrame, value: Column | None = None
) -> DataFrame:
    """Keep the rows whose ``value`` is in ``keys``, a materialized single-column DataFrame.

    ``value`` defaults to the column of the same name. If ``keys`` is too large to broadcast,
    rows are prefiltered with a Bloom filter before being shuffled for the exact semi-join.
    """
    (key_name,) = keys.columns
    value = F.col(key_name) if value is None else value
    distinct_keys = keys.toDF("_wanted").distinct()
    if is_broadcastable(keys):
        return df.join(
            F.broadcast(distinct_keys), value == F.col("_wanted"), "left_semi"
        )
    # Include the source partition ID so that exact duplicates can get different salts.
    keyed_df = df.withColumns({"_wanted": value, "_origin": F.spark_partition_id()})
    return salted_join(
        apply_bloom_filter(keyed_df, keys.toDF("_wanted")),
        distinct_keys,
        on=["_wanted"],
        how="left_semi",
        hot_keys=find_hot_keys(keyed_df, ["_wanted"]),
    ).drop("_wanted", "_origin")


def upsert_rows(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert materialized ``updates`` by key. Small updates avoid shuffling ``stored``."""
    unchanged_df = stored.join(
        broadcast_if_small(updates.select(key)), key, "left_anti"
    )
    return unchanged_df.unionByName(updates.select(*stored.columns))
