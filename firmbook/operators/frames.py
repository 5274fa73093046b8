"""Small helpers for building, combining and running DataFrames."""

import functools
import operator
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 16


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow so the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, list(conditions) or [F.lit(False)])


def count_non_null(columns: Iterable[Column]) -> Column:
    """Count the non-null values across the given columns in each row."""
    return functools.reduce(
        operator.add, (column.isNotNull().cast("int") for column in columns)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``place``.

    Spark also applies the limit before the shuffle, so each task sends few rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs use cores large ones leave idle."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
