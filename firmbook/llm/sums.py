"""Aggregate all rows of a DataFrame into a fixed-size array of sums."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.llm.arrays import to_binary_array

_STRIPE_BYTES = 32 * 1024


def sum_over_tasks(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Accumulate each task's batches into a zero-initialized array, then sum across tasks.

    ``accumulate`` must update the array in place. Partial sums are split into stripes and reduced
    on the executors, so the driver collects only one array regardless of the number of tasks.
    """
    schema = "stripe bigint, values binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(total, batch)
        if total.any():
            offsets = np.append(np.arange(0, total.nbytes, _STRIPE_BYTES), total.nbytes)
            stripes = to_binary_array(total.ravel().view(np.uint8), offsets)
            yield pa.record_batch(
                {"stripe": offsets[:-1] // total.itemsize, "values": stripes}
            )

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, values in zip(
                batch["stripe"].to_pylist(), batch["values"], strict=True
            ):
                partial_sum = np.frombuffer(values.as_buffer(), dtype)
                totals[stripe] = totals.get(stripe, 0) + partial_sum.astype(np.float64)
        for stripe, total in totals.items():
            yield pa.record_batch(
                {"stripe": [stripe], "values": [total.astype(dtype).tobytes()]}
            )

    stripes_df = df.mapInArrow(sum_partition, schema).repartition(F.col("stripe"))
    result = np.zeros(shape, dtype)
    for stripe, values in stripes_df.mapInArrow(sum_stripes, schema).collect():
        stripe_sum = np.frombuffer(values, dtype)
        result.ravel()[stripe : stripe + len(stripe_sum)] = stripe_sum
    return result
