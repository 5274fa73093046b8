"""Global ordering and row numbering without moving all rows to a single partition."""

import itertools
import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from firmbook.operators.joins import KeySample
from firmbook.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

ROWS_PER_RANGE = 250_000
_SAMPLES_PER_RANGE = 200

# One in this many keys is a candidate bound. The sample size per range matches Spark's own.
_KEYS_PER_CANDIDATE = 100
_CANDIDATES_PER_RANGE = 300


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> NumberedRows:
    """Add global row numbers, starting at 1, as column ``name``. ``order`` must have no ties.

    Rows are range-partitioned and numbered within each partition. Spark resamples range bounds
    on every action, so the sorted rows are materialized before partition sizes are computed.
    """
    index_in_partition = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            "*",
            F.spark_partition_id().alias("_range"),
            index_in_partition.alias("_index"),
        )
    )
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = F.lit(list(itertools.accumulate(ordered_sizes, initial=1)))
    numbered_df = sorted_df.withColumn(name, F.get(offsets, "_range") + F.col("_index"))
    return NumberedRows(numbered_df.drop("_range", "_index"), sum(sizes.values()))


def range_partition_from_sample(
    df: DataFrame, key: str, name: str, sample: KeySample
) -> DataFrame:
    """Range-partition wide rows by an ascending string key, using a ``sample`` of that key.

    Taking the bounds from the sample avoids the extra full scan that ``repartitionByRange`` runs.
    Grouping by the key and the new column ``name`` needs no further shuffle.
    """
    total_rows = sample.total
    if total_rows <= ROWS_PER_RANGE:
        return df.withColumn(name, F.lit(0)).repartitionByRange(key)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = num_cores * math.ceil(total_rows / ROWS_PER_RANGE / num_cores)
    sample_df = sample.share(_SAMPLES_PER_RANGE * num_ranges / total_rows)
    keys = sorted(value or "" for (value,) in sample_df.collect())
    bounds = sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys}
    )
    return _partition_by_bounds(df, F.col(key), F.lit(bounds), len(bounds), name)


def range_partition_single_pass(
    df: DataFrame, max_ranges: int, order: Sequence[str], key: str
) -> DataFrame:
    """Partition rows with a unique ``key`` into up to ``max_ranges`` ascending ranges of ``order``.

    ``repartitionByRange`` recomputes all rows to find its bounds. This instead samples by key
    hash, a filter that Spark pushes down below shuffles and aggregations on that key.
    """
    key_hash = F.xxhash64(key)
    candidates = df.filter(key_hash % _KEYS_PER_CANDIDATE == 0)
    sample_df = (
        candidates.orderBy(key_hash)
        .limit(_CANDIDATES_PER_RANGE * max_ranges)
        .select(*order)
    )
    rows = sorted(
        sample_df.collect(),
        key=lambda row: [(value is not None, value) for value in row],
    )
    bounds = dict.fromkeys(
        rows[len(rows) * i // max_ranges] for i in range(1, max_ranges) if rows
    )
    as_json = json.dumps([bound.asDict() for bound in bounds], default=str)
    typed_bounds = F.from_json(F.lit(as_json), ArrayType(sample_df.schema))
    return _partition_by_bounds(
        df, F.struct(*order), typed_bounds, len(bounds), "_range"
    ).drop("_range")


def _partition_by_bounds(
    df: DataFrame, value: Column, bounds: Column, count: int, name: str
) -> DataFrame:
    """Repartition rows using a binary search over ``count`` sorted bounds.

    The partition ID, added as column ``name``, is the number of bounds at or below ``value``.
    """
    result = df.withColumn(name, F.lit(0))
    for power in reversed(range(count.bit_length())):
        candidate_id = F.col(name) + 2**power
        meets_bound = F.get(bounds, candidate_id - 1) <= value
        result = result.withColumn(
            name, F.when(meets_bound, candidate_id).otherwise(F.col(name))
        )
    return result.repartitionById(count + 1, name)
