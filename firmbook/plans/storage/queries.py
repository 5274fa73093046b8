"""Storage jobs that read a data folder and write to the application's scratch space."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.functions.dates import print_date_unless_sentinel
from firmbook.plans.ingest.loading import load_tables
from firmbook.plans.storage import layout, null_free, sizes, statistics
from firmbook.registry import RawRegistry, open_registry
from firmbook.sources.extracts import repartition_for_parallelism
from firmbook.sources.store import TableStore
from firmbook.tables import COMPANIES, ESTABLISHMENTS


def establishment_layout_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write establishments partitioned by opening month and describe the resulting partitions."""
    establishments = open_registry(spark, folder).establishments()
    stored = layout.write_by_opening_month(establishments, TableStore.temporary(spark))
    return layout.describe_partitions(stored)


def column_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ten tables and store their column statistics alongside them."""
    return statistics.refresh_statistics(_load_store(spark, folder))


def storage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ten tables and report their row counts and storage sizes."""
    return sizes.storage_report(_load_store(spark, folder))


def store_establishments_without_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Write all establishment rows without nulls and return them with a formatted opening date."""
    raw = repartition_for_parallelism(RawRegistry(spark, folder).raw(ESTABLISHMENTS))
    stored = null_free.write_null_free(raw, ESTABLISHMENTS, TableStore.temporary(spark))
    return stored.withColumn(
        "data_inicio_text", print_date_unless_sentinel("data_inicio")
    )


def capital_in_cents(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw share capital as exact integer cents and as a display amount."""
    return null_free.capital_in_cents(RawRegistry(spark, folder).raw(COMPANIES))


def _load_store(spark: SparkSession, folder: str) -> TableStore:
    store = TableStore.temporary(spark)
    load_tables(RawRegistry(spark, folder).raw, store)
    return store
