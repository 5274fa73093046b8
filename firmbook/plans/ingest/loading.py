"""Clean raw rows and load them into typed tables in the store."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmbook.operators.cleansing import (
    clean_rows,
    clean_column,
    deduplicate_by_key,
    find_hot_raw_roots,
)
from firmbook.operators.frames import run_concurrently, create_small_dataframe
from firmbook.operators.joins import sample_keys
from firmbook.operators.ordering import range_partition_from_sample
from firmbook.plans.storage.layout import key_order, write_by_place, write_key_ranges
from firmbook.registry import RawRegistry, StoredRegistry, open_registry
from firmbook.sources.store import TableStore
from firmbook.tables import CODE_LISTS, ESTABLISHMENTS, MAIN_TABLES, ROOT, TABLES, Table

logger = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Counts of rows read, dropped for a null key, dropped as duplicates, and written."""

    read: int
    keyless: int
    repeated: int
    stored: int


def _clean_and_range_partition(raw: DataFrame, table: Table) -> DataFrame:
    """Clean rows and range-partition them by key. ``copies`` is each row's source row count.

    If there are no hot roots, a single range shuffle on the CNPJ root also co-locates duplicate
    keys. One scan of the roots determines the hot keys, partition count and range boundaries.
    """
    root_sample = (
        sample_keys(raw.select(clean_column(table, ROOT)))
        if table in MAIN_TABLES
        else None
    )
    is_balanced = root_sample is not None and not find_hot_raw_roots(
        raw, table, root_sample
    )
    partition_by_root = (
        (lambda df: range_partition_from_sample(df, ROOT, "_range", root_sample))
        if is_balanced
        else None
    )
    partition_cols = ["_range"] if is_balanced else []
    rows = clean_rows(raw, table, keep=partition_cols, by_root=partition_by_root)
    if table.unique:
        rows = deduplicate_by_key(rows, table, table.columns, partition_cols)
        range_cols = key_order(table)
    else:
        rows = rows.drop(*partition_cols).withColumn("copies", F.lit(1))
        range_cols = [ROOT, F.xxhash64(*table.columns)]
    return (
        rows
        if is_balanced or table in CODE_LISTS
        else rows.repartitionByRange(*range_cols)
    )


def load_table(raw: DataFrame, table: Table, store: TableStore) -> LoadCounts:
    """Overwrite a stored table with the cleaned rows in key order and return the load counts."""
    rows = _clean_and_range_partition(raw, table)

    # Observe in the write stage so the counts stay exact when upstream stages are recomputed.
    has_key = F.col(table.key).isNotNull()
    observation = Observation()
    observed = rows.observe(
        observation,
        F.zeroifnull(F.sum("copies")).alias("read"),
        F.zeroifnull(F.sum(F.when(~has_key, F.col("copies")))).alias("keyless"),
        F.zeroifnull(F.sum(F.when(has_key, F.col("copies") - 1))).alias("repeated"),
        F.count(table.key).alias("stored"),
    )
    write_key_ranges(observed.filter(has_key).drop("copies"), table, store)
    counts = LoadCounts(**observation.get)
    logger.info(
        "%s: %d rows read, %d keyless, %d repeated, %d stored", table.name, *counts
    )
    return counts


def load_tables(
    read_raw: Callable[[Table], DataFrame],
    store: TableStore,
    tables: Sequence[Table] = TABLES,
) -> DataFrame:
    """Load tables concurrently, prepare them for search, and return the counts per ``tabela``."""

    def load(table: Table) -> tuple:
        counts = load_table(read_raw(table), table, store)
        if table is ESTABLISHMENTS:
            write_by_place(store)
        return table.name, *counts

    return create_small_dataframe(
        store.spark,
        run_concurrently(store.spark, load, tables),
        "tabela string, read bigint, keyless bigint, repeated bigint, stored bigint",
    )


def open_stored_registry(
    spark: SparkSession, folder: str, tables: Sequence[Table] = TABLES
) -> StoredRegistry:
    """Open a folder's store or, if it holds raw extracts, load ``tables`` into a temporary one."""
    registry = open_registry(spark, folder)
    if not isinstance(registry, RawRegistry):
        return registry
    store = TableStore.temporary(spark)
    load_tables(registry.raw, store, tables)
    return StoredRegistry(store)
