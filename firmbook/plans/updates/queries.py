"""Update jobs that read a data folder and write any tables to the application's scratch space."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.plans.updates import dossiers, history, merge
from firmbook.plans.updates.deliveries import clean_deliveries, get_latest_deliveries
from firmbook.registry import open_registry
from firmbook.sources.extracts import (
    DELIVERIES,
    REQUESTS,
    read_extract,
    repartition_for_parallelism,
)
from firmbook.sources.store import TableStore
from firmbook.tables import ESTABLISHMENTS


def establishment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert deliveries into a stored establishment table and return it with merge outcomes."""
    store = TableStore.temporary(spark)
    baseline_df = store.replace(
        ESTABLISHMENTS.name, open_registry(spark, folder).establishments()
    )
    return merge.classify_merge_outcomes(
        baseline_df, merge.merge_deliveries(store, _load_deliveries(spark, folder))
    )


def establishment_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new value of every establishment field that changed between dumps."""
    return history.build_change_feed(
        open_registry(spark, folder), _load_deliveries(spark, folder)
    )


def establishment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the version history of each establishment's status, activity and city."""
    registry = open_registry(spark, folder)
    store = TableStore.temporary(spark)
    return history.write_history(registry, _load_deliveries(spark, folder), store)


def lookup_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status as of each lookup's request time and whether it has since changed."""
    registry = open_registry(spark, folder)
    requests = read_extract(spark, folder, REQUESTS)
    return history.lookups_as_of(registry, _load_deliveries(spark, folder), requests)


def dossier_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write all dossiers, then rebuild and return those that the deliveries insert or update."""
    registry = open_registry(spark, folder)
    store = TableStore.temporary(spark)
    dossiers.store_dossiers(registry, store)
    return dossiers.refresh_dossiers(
        registry, store, get_latest_deliveries(_load_deliveries(spark, folder))
    )


def _load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return clean_deliveries(
        repartition_for_parallelism(read_extract(spark, folder, DELIVERIES))
    )
