"""Uniform random shuffle into shards of exact sizes (Gustedt, SPAA 2003).

The input is split into blocks of consecutive rows. A block-by-shard matrix of row counts is sampled
from the distribution induced by a uniform permutation. Each block's rows are permuted and assigned
to shards according to that matrix, exchanged once, and permuted again within each shard. All
randomness derives from the seed and each row's storage position, so assignments are deterministic
across task retries and different input splits.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.operators.joins import lookup_join
from firmbook.operators.ordering import add_row_numbers
from firmbook.operators.running import sum_before, with_running_aggregates
from firmbook.sources.scratch import materialize, materialize_observing

# NumPy's hypergeometric sampler requires a population smaller than this.
_LARGEST_NUMPY_URN = 10**9

# Target number of rows sorted together during the within-shard permutation.
_ROWS_PER_RANGE = 65_536

_FILES_PER_SUM = 4096


def shuffle_into_shards(
    rows: DataFrame, num_shards: int, seed: int = 0, block_rows: int = 32_768
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a consecutive zero-based index within the shard.

    Shard sizes differ by at most one row, and every arrangement with those sizes is equally likely.
    The result is deterministic for the same files and seed. The input is materialized first unless
    it is a plain Parquet scan.

    Assignment is independent of row contents, so null, empty, long and duplicate rows get no
    special handling. Existing ``shard`` and ``slot`` columns are replaced and all others are
    preserved. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, total = _with_positions(rows.drop("shard", "slot"))
    # Make the shard non-nullable, or Spark would add a null filter and evaluate the UDF twice.
    assigned = numbered.withColumns(
        {
            "shard": F.coalesce(
                _assign_shard(total, num_shards, block_rows, seed), F.lit(0)
            ),
            "key": F.xxhash64("position", F.lit(seed)),
        }
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_per_shard = max(total // _ROWS_PER_RANGE, 8 * num_partitions) // num_shards
    permuted = with_running_aggregates(
        assigned,
        keys=["shard"],
        bucket=F.shiftright("key", 63 - ranges_per_shard.bit_length()),
        order=["key", "position"],
        slot=sum_before(F.lit(1)),
    )
    return permuted.select("row.*", "shard", "slot")


def _with_positions(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a (position, row) DataFrame numbered from 0 in storage order, and the row count.

    The prefix sum runs only over per-file row counts, so rows are not shuffled as long as the file
    list is small enough to broadcast.
    """
    indexed, file_sizes, total = _with_file_indices(rows) or _with_file_indices(
        materialize(rows)
    )
    file_offsets = with_running_aggregates(
        add_row_numbers(file_sizes, ["file"], "number").rows,
        keys=[],
        bucket=F.expr(f"number DIV {_FILES_PER_SUM}"),
        order=["number"],
        first=sum_before(F.col("size")),
    )
    numbered = lookup_join(
        indexed, materialize(file_offsets.select("file", "first")), on=["file"]
    )
    return numbered.selectExpr("first + index AS position", "row"), total


def _with_file_indices(rows: DataFrame) -> tuple[DataFrame, DataFrame, int] | None:
    """Return (file, index, row) and (file, size) DataFrames and the total row count.

    Returns None if row indices are unavailable, or are not unique and consecutive from 0 per file.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        location_cols = [
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("index"),
        ]
        indexed = rows.select(*location_cols, F.struct("*").alias("row"))
    except AnalysisException:
        return None
    row_count = F.count("*")
    is_contiguous = (row_count == F.count_distinct("index")) & (
        row_count == F.max("index") + 1
    )
    file_sizes, (total, num_invalid_files) = materialize_observing(
        indexed.groupBy("file").agg(
            row_count.alias("size"), is_contiguous.alias("is_whole")
        ),
        F.struct(F.zeroifnull(F.sum("size")), F.count_if(~F.col("is_whole"))),
    )
    return None if num_invalid_files else (indexed, file_sizes.drop("is_whole"), total)


def _assign_shard(total: int, num_shards: int, block_rows: int, seed: int) -> Column:
    """Return a column that maps each row's ``position`` to a shard id."""

    @F.arrow_udf("int")
    def compute_shard_ids(positions: pa.Array) -> pa.Array:
        block_ids, offsets = np.divmod(positions.to_numpy(), block_rows)
        shard_ids = np.empty(len(offsets), np.int32)
        for block_id in np.unique(block_ids).tolist():
            counts = sample_block_shard_counts(
                block_id, total, num_shards, block_rows, seed
            )
            rng = np.random.default_rng([seed, block_id, block_id + 1])
            permuted = rng.permutation(np.repeat(np.arange(num_shards), counts))
            shard_ids[block_ids == block_id] = permuted[offsets[block_ids == block_id]]
        return pa.array(shard_ids)

    return compute_shard_ids("position")


def sample_block_shard_counts(
    block_id: int, total: int, num_shards: int, block_rows: int, seed: int
) -> np.ndarray:
    """Sample the number of rows a block sends to each shard.

    Repeatedly bisects the block range, dividing the shard capacities between the two halves and
    descending into the half containing ``block_id``. Every task draws the same sample at each step,
    so the full matrix is never materialized.
    """
    capacities = total // num_shards + (np.arange(num_shards) < total % num_shards)
    low, high = 0, math.ceil(total / block_rows)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = draw_without_replacement(
            rng, capacities, (middle - low) * block_rows
        )
        if block_id < middle:
            capacities, high = left_counts, middle
        else:
            capacities, low = capacities - left_counts, middle
    return capacities


def draw_without_replacement(
    rng: np.random.Generator, category_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample multivariate hypergeometric counts per category from a population of any size."""
    if len(category_sizes) == 1:
        return np.array([sample_size])
    if category_sizes.sum() < _LARGEST_NUMPY_URN:
        return rng.multivariate_hypergeometric(category_sizes, sample_size)
    left, right = np.array_split(category_sizes, 2)
    left_count = _sample_hypergeometric(
        rng, int(left.sum()), int(right.sum()), sample_size
    )
    return np.concatenate(
        [
            draw_without_replacement(rng, left, left_count),
            draw_without_replacement(rng, right, sample_size - left_count),
        ]
    )


def _sample_hypergeometric(
    rng: np.random.Generator, num_good: int, num_bad: int, sample_size: int
) -> int:
    """Sample a hypergeometric variate by inverse CDF, truncating tails below double precision."""
    mean = sample_size * num_good // (num_good + num_bad)
    radius = 5 * math.isqrt(min(num_good, num_bad, sample_size)) + 50
    low = max(mean - radius, sample_size - num_bad, 0)
    high = min(mean + radius, num_good, sample_size)
    k = np.arange(low, high, dtype=np.float64)
    log_ratios = np.log(
        (num_good - k) * (sample_size - k) / ((k + 1) * (num_bad - sample_size + k + 1))
    )
    log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))
