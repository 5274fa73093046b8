"""Running sums and maxima over groups that may be far too large for one task.

Each group is split into ordered buckets. One window runs within each bucket, and a second window
over one pre-aggregated row per bucket computes the carry-over from preceding buckets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value``. ``merge`` combines the carry-over with the partial result within
    the bucket. Without ``merge``, the aggregate covers the whole group."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column] | None = None


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the group's preceding rows, giving 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda carry, partial: F.zeroifnull(carry) + F.zeroifnull(partial)
    )


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum non-null value over the group's preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def max_overall(value: Column) -> RunningAggregate:
    """Take the maximum non-null value over the whole group."""
    return RunningAggregate(value, F.max)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each aggregate, partitioned by non-null ``keys`` and sorted by ``order``.

    ``bucket`` must be non-decreasing in that order. ``df`` is read twice.
    """
    bucketed_df = df.withColumn("_bucket", bucket)
    bucket_summary = bucketed_df.groupBy(*keys, "_bucket").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_buckets = group_window.orderBy("_bucket").rowsBetween(*frame_bounds)
    preceding_rows = (
        Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(*frame_bounds)
    )

    carry_columns = {
        name: spec.aggregate(F.col(name)).over(
            preceding_buckets if spec.merge else group_window
        )
        for name, spec in aggregates.items()
    }
    merged_columns = {
        name: spec.merge(F.col(name), spec.aggregate(spec.value).over(preceding_rows))
        for name, spec in aggregates.items()
        if spec.merge
    }
    joined_df = bucketed_df.join(
        bucket_summary.withColumns(carry_columns), [*keys, "_bucket"]
    )
    return joined_df.withColumns(merged_columns).drop("_bucket")
